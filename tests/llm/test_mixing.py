import pytest
from pyspark.sql import functions as F

from tessitura.llm import mixing


def members(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, n_tokens long, p array<double>")


def totals(rated):
    return [rated.agg(F.sum(F.col("rate") * F.col("n_tokens") * F.col("p")[k])).first()[0] for k in range(3)]


def test_totals_meet_targets(spark):
    rows = [(i, 10 + i % 7, [0.9, 0.1, 0.0] if i % 3 else [0.2, 0.7, 0.1]) for i in range(300)]
    rated = mixing.fit_rates(members(spark, rows), {"plain": 0.48, "good": 0.46, "toxic": 0.06})
    size = sum(r[1] for r in rows)
    assert totals(rated) == pytest.approx([0.48 * size, 0.46 * size, 0.06 * size], abs=0.02 * size)
    assert rated.agg(F.min("rate")).first()[0] >= 0


def test_targets_are_met_where_domains_overlap(spark):
    rows = [(i, 10, [0.55, 0.45, 0.0] if i % 2 else [0.45, 0.55, 0.0]) for i in range(200)]
    rated = mixing.fit_rates(members(spark, rows), {"plain": 0.54, "good": 0.46, "toxic": 0.0})
    assert totals(rated) == pytest.approx([1080, 920, 0], abs=2)
    assert {round(r.rate, 1) for r in rated.collect()} == {0.2, 1.8}


def test_unreachable_targets_are_approached_as_far_as_possible(spark):
    rows = [(i, 10, [0.5 - i / 1000, 0.4, 0.1 + i / 1000]) for i in range(100)]
    rated = mixing.fit_rates(members(spark, rows), {"plain": 0.5, "good": 0.5, "toxic": 0.0})
    tokens = [sum(r[1] * r[2][k] for r in rows) for k in range(3)]
    loss = lambda got: sum((g - w) ** 2 / t for g, w, t in zip(got, [500, 500, 0], tokens))
    # The first row has the best shares, so the least loss is that of its best multiple.
    least = min(loss([n * x for x in rows[0][2]]) for n in range(1, 2000))
    assert loss(totals(rated)) <= least + 0.01


def test_missing_domain_and_odd_rows(spark):
    rated = mixing.fit_rates(members(spark, [(1, 5, [1.0, 0.0, 0.0]), (None, 0, [0.3, 0.3, 0.4]), (2, 5, [0.0, 0.0, 1.0])]), mixing.TARGETS)
    rates = {r.doc_id: r.rate for r in rated.collect()}
    assert rates[2] < 0.05 and rates[1] > 0.25
    assert mixing.fit_rates(members(spark, []), mixing.TARGETS).count() == 0


def test_classifier_tells_held_out_domains(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    known = labels.where("doc_id % 4 != 0")
    model = mixing.learn_domains(docs, known)
    scored = mixing.memberships(docs.join(labels.where("doc_id % 4 = 0").select("doc_id"), "doc_id"), model)
    guess = F.array_position("p", F.array_max("p")) - 1
    truth = labels.select("doc_id", mixing.domain_of(F.col("quality"), F.col("toxic")).alias("label"))
    checked = scored.join(truth, "doc_id").groupBy("label").agg(F.avg((guess == F.col("label")).cast("double")).alias("right"))
    right = {int(r.label): r.right for r in checked.collect()}
    print(right)
    assert min(right.values()) > 0.7


def test_without_labels_all_domains_are_even(spark, docs):
    none = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    found = mixing.mix(docs([(1, "a b"), (2, None), (2, None)]), none).collect()
    assert sorted((r.doc_id, r.n_tokens, round(r.p_good, 3)) for r in found) == [(1, 2, 0.333), (2, 0, 0.333), (2, 0, 0.333)]
