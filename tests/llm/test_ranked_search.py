import math
import random
import re

from tessitura.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def plain_terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, queries, best):
    """Scores every document for every query."""
    words = [(i, plain_terms(t)) for i, t in docs]
    words = [(i, w) for i, w in words if w]
    n_docs, n_terms = len(words), sum(len(w) for _, w in words)
    rows = []
    for item, text in queries:
        asked = plain_terms(text)
        holding = {t: sum(t in w for _, w in words) for t in set(asked)}
        scores = []
        for i, w in words:
            m = 75 + 25 * len(w) * n_docs // n_terms
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * w.count(t) // (1000 * w.count(t) + 12 * m))
                                for t in asked), i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:best], 1)]
    return sorted(rows)


def found_rows(docs, queries, **options):
    return sorted(tuple(r) for r in ranked_search.search(docs, queries, **options).select("item_id", "rank", "doc_id", "score").collect())


def test_terms():
    for text in [None, "", " .,", "Ab-c1 ÄB x y É_z\x7fQ", "a\x00b[c]{d}@e"]:
        assert [t.decode() for t in ranked_search.terms(None if text is None else text.encode())] == plain_terms(text)


def test_equals_scoring_of_all_documents(spark, docs):
    rng = random.Random(11)
    common = [1 / (i + 1) for i in range(80)]
    rows = [(i * 3 % 1009, " ".join(f"W{w}" for w in rng.choices(range(80), common, k=rng.choice([3, 30, 90])))) for i in range(900)]
    rows += [(5000 + i, t) for i, t in enumerate([None, "", "...", rows[4][1], rows[4][1], "w7 " * 30_000])]
    asked = [(i, " ".join(f"w{w}" for w in rng.choices(range(85), k=rng.choice([1, 2, 7, 20])))) for i in range(40)]
    asked += [(90, None), (91, "w0 W0 w0 w1"), (92, "nothing"), (93, rows[4][1])]
    items = spark.createDataFrame(asked, "item_id long, text string")
    assert found_rows(docs(rows).repartition(7), items, best=5) == plain_search(rows, asked, 5)


def test_many_blocks_and_passes(spark, docs, monkeypatch):
    rng = random.Random(12)
    rows = [(i, " ".join(rng.choices("abcdefghijklm", range(1, 14), k=12))) for i in range(300)]
    asked = [(i, " ".join(rng.choices("abcdefghijklm", k=4))) for i in range(9)]
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 4)
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        assert found_rows(docs(rows).coalesce(2), spark.createDataFrame(asked, "item_id long, text string")) == plain_search(rows, asked, 20)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)


def test_repeated_rows_and_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "x y"), (1, "x y")], "item_id long, text string")
    found = found_rows(docs([(3, "x"), (3, "x"), (4, "z")]), items)
    assert [(item, rank, i) for item, rank, i, _ in found] == [(1, 1, 3), (1, 1, 3), (1, 2, 3), (1, 2, 3)]
    assert found_rows(docs([]), items) == [] and found_rows(docs([(1, "x")]), items.limit(0)) == []
