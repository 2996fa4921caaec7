import random

import numpy as np

from tessitura.llm import vector_codes


def plain_codes(rows, parts, n_entries, rounds=2):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = {i: [int(np.floor(256 * x)) for x in v] for i, v in sorted(rows.items())}
    width = len(next(iter(kept.values()))) // parts
    cut = {i: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for i, v in kept.items()}
    books = [[c[p] for c in list(cut.values())[:n_entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))
    for turn in range(rounds + 1):
        found = {i: [nearest(part, book) for part, book in zip(c, books)] for i, c in cut.items()}
        if turn == rounds:
            return ({i: bytes(e for _, e in f) for i, f in found.items()}, {i: sum(d for d, _ in f) for i, f in found.items()}, books)
        for p, book in enumerate(books):
            for e in range(len(book)):
                own = [cut[i][p] for i, f in found.items() if f[p][1] == e]
                if own:
                    book[e] = tuple(sum(x) // len(own) for x in zip(*own))


def test_codes_equal_comparison_with_all_entries(spark):
    rng = random.Random(5)
    rows = {i * 7 % 1009: [rng.choice([rng.gauss(0, 0.2), 0.0, -0.25]) for _ in range(8)] for i in range(600)}
    rows |= {2000: [0.0] * 8, 2001: [1e30] * 8, 2002: rows[7]}  # far, tied and equal vectors
    want_codes, want_errors, want_books = plain_codes(rows | {2001: [float(1 << 18)] * 8}, 4, 10)
    odd = [(3000, None, 1, "x"), (3001, [None] * 8, 1, "x"), (3002, [float("nan")] * 8, 1, "x"), (3003, [], 1, "x")]
    table = spark.createDataFrame([(i, v, i % 3 or None, "x") for i, v in rows.items()] + odd, "vec_id long, embedding array<double>, label int, code string")
    codes, books = vector_codes.compress(table.repartition(5), 4, 10)
    found = codes.collect()
    assert {r.vec_id: bytes(r.code) for r in found} == want_codes
    assert {r.vec_id: r.error for r in found} == want_errors
    assert books.tolist() == [[list(e) for e in book] for book in want_books]


def test_any_first_entry_leads_to_the_nearest():
    rng = np.random.default_rng(3)
    parts, entries = rng.integers(-9, 9, (500, 3)), rng.integers(-9, 9, (20, 3))
    away = ((parts[:, None] - entries[None]) ** 2).sum(2)
    for own in (np.zeros(500, int), rng.integers(0, 20, 500), away.argmin(1)):
        best, least = vector_codes.nearest_entries(parts, own, entries)
        assert (best == away.argmin(1)).all() and (least == away.min(1)).all()


def test_few_short_and_no_vectors(spark, tmp_path):
    form = "vec_id long, embedding array<float>, label int"
    rows = [(1, [0.5] * 20, None), (2, [0.25], None), (1, [0.5] * 20, 4)]
    spark.createDataFrame(rows, form).write.parquet(f"{tmp_path}/a/embeddings.parquet")
    found = vector_codes.compressed_vectors(spark, f"{tmp_path}/a").collect()
    assert sorted((r.vec_id, r.error, r.label_error) for r in found) == [(1, 0, 0), (1, 0, 0), (2, 0, 0)]
    assert {len(r.code) for r in found} == {32} and len({r.codebooks_sha256 for r in found}) == 1
    spark.createDataFrame([], form).write.parquet(f"{tmp_path}/b/embeddings.parquet")
    assert vector_codes.compressed_vectors(spark, f"{tmp_path}/b").count() == 0
