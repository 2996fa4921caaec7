import numpy as np
import pytest

from tessitura.llm import near_vectors

FORM = "vec_id long, embedding array<double>, label int, node string"


def plain_links(rows, similarity):
    """Links and smallest reachable vec_id of each row, by comparing all pairs."""
    usable = [i for i, (_, v, label, _) in enumerate(rows) if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    linked = {i: set() for i in range(len(rows))}
    for label in {rows[i][2] for i in usable}:
        own = [i for i in usable if rows[i][2] == label]
        v = np.array([rows[i][1] for i in own])
        v = v / np.linalg.norm(v, axis=1, keepdims=True)
        for a, b in zip(*np.nonzero(v @ v.T >= similarity)):
            linked[own[a]] |= {own[b]} - {own[a]}
    found, seen = [], set()
    for i in sorted(linked, key=lambda i: rows[i][0]):
        group, front = [], [i]
        while front:
            if (at := front.pop()) not in seen:
                seen.add(at)
                group.append(at)
                front += linked[at]
        found += [(rows[at][0], len(linked[at]), rows[i][0]) for at in group]
    return sorted(found)


def made_up(rng, size):
    """Random vectors, tight and loose groups, and chains whose ends are no longer similar."""
    vectors = list(rng.normal(size=(size, 6)))
    for spread in (0.001, 0.03, 0.08, 0.12):
        vectors += list(rng.normal(size=6) + spread * rng.normal(size=(size // 3, 6)))
    start, end = rng.normal(size=(2, 6))
    vectors += [start + (end - start) * k / 40 for k in range(41)]
    vectors += vectors[:9] + [3 * v for v in vectors[size:size + 5]]
    return vectors


@pytest.mark.parametrize("cell, block", [(10**6, 10**6), (60, 10**6), (60, 25)])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, cell, block):
    monkeypatch.setattr(near_vectors, "CELL_VECTORS", cell)
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(4)
    rows = [(int(i), v.tolist(), 1 if i % 4 else 2, "x") for i, v in zip(rng.permutation(2000), made_up(rng, 300))]
    nan, some = float("nan"), rows[0][1]
    rows += [(5000, None, 1, "x"), (5001, [0.0] * 6, 1, "x"), (5002, [nan] * 6, 1, "x"), (5003, some[:5] + [None], 1, "x"), (5004, [], 1, "x"), (5005, some, None, "x"), (5006, some, None, "x")]
    found = near_vectors.link_near_vectors(spark.createDataFrame(rows, FORM).repartition(6)).select("vec_id", "n_links", "component_id").collect()
    assert sorted(map(tuple, found)) == plain_links(rows, 0.98)


def test_repeated_rows_short_vectors_and_empty_table(spark):
    rows = [(3, [1.0, 0.0], 1, "x"), (3, [1.0, 0.0], 1, "x"), (4, [2.0], 1, "x"), (5, [0.0, 1.0], 1, "x")]
    found = near_vectors.link_near_vectors(spark.createDataFrame(rows, FORM)).select("vec_id", "n_links", "component_id").collect()
    assert sorted(map(tuple, found)) == [(3, 2, 3), (3, 2, 3), (4, 2, 3), (5, 0, 5)]
    assert near_vectors.link_near_vectors(spark.createDataFrame([], FORM)).count() == 0


def test_core_needs_no_comparison():
    rng = np.random.default_rng(5)
    units = near_vectors._unit(np.concatenate((np.ones((1, 8)), np.ones((50, 8)) + 0.01 * rng.normal(size=(50, 8)), rng.normal(size=(50, 8)))))
    _, cells, roles = near_vectors.places(units, units[:1], 0.2)
    assert set(roles[:51]) == {near_vectors.CORE} and set(cells) == {0}
