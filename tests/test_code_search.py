"""Neighbours found on codes, against the exact ones."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessitura.operators import code_search


def nearest(vectors, k):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    distances = 1 - unit @ unit.T
    np.fill_diagonal(distances, np.inf)
    return distances, {(i, int(j)) for i, row in enumerate(np.argsort(distances, axis=1, kind="stable")[:, :k]) for j in row}


@pytest.mark.parametrize("size", [1000, 5000])
def test_recall_with_lists(spark, monkeypatch, size):
    monkeypatch.setattr(code_search, "BLOCK", 700)
    rng = np.random.default_rng(size)
    groups = rng.normal(size=(40, 31))
    vectors = groups[rng.integers(0, 40, size)] + 0.4 * rng.normal(size=(size, 31))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    index = code_search.CodeIndex(vectors[:1000], size // 100, 5)
    assert index.probes < len(index.centres) / 2
    found = code_search.nearest_by_codes(table, 5, list_vectors=100).collect()
    distances, want = nearest(vectors, 5)
    assert max(abs(r.distance - distances[r.seed, r.id]) for r in found) < 1e-9
    assert len(found) == len({(r.seed, r.id) for r in found}) == 5 * size
    assert len({(r.seed, r.id) for r in found} & want) >= 0.95 * len(want)


def test_few_and_equal_vectors(spark):
    table = spark.createDataFrame([(i, [1.0, 2.0]) for i in (4, 2, 9)], "id long, vector array<double>")
    found = sorted((r.seed, r.id) for r in code_search.nearest_by_codes(table, 1).collect())
    assert found == [(2, 4), (4, 2), (9, 2)]
    assert code_search.nearest_by_codes(table.limit(1), 5).count() == code_search.nearest_by_codes(table.limit(0), 5).count() == 0


def test_sample_is_chosen_without_sorting_vectors(spark):
    vectors = spark.range(500, numPartitions=20).select("id", F.array(F.col("id").cast("double"), F.lit(1.0)).alias("vector"))
    found = code_search._sampled(vectors, 30)
    expected = vectors.orderBy(F.xxhash64("id")).limit(30).collect()
    assert sorted(r.id for r in found.collect()) == sorted(r.id for r in expected)
    assert "TakeOrdered" not in found._jdf.queryExecution().executedPlan().toString()
    assert code_search._sampled(vectors.where("id < 0"), 30).count() == 0
