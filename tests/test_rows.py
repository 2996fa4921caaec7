from pyspark.sql import functions as F

from tessitura.operators.rows import keep_first, keep_last, page, top_k


def test_keep_first_and_last_follow_order_column(spark):
    df = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (1, 2, None), (2, 5, "z")], "k int, line_no int, v string")
    first = {r.k: r.v for r in keep_first(df, "k").collect()}
    last = {r.k: r.v for r in keep_last(df, "k").collect()}
    assert first == {1: "a", 2: "z"}
    assert last == {1: "c", 2: "z"}
    nulls_win = {r.k: r.v for r in keep_last(df.filter("line_no < 3"), "k").collect()}
    assert nulls_win[1] is None


def test_top_k_ties_and_partition_independence(spark):
    rows = [(g, i, i % 3) for g in range(3) for i in range(20)]
    df = spark.createDataFrame(rows, "g int, id int, score int")
    a = top_k(df, "g", [F.col("score").desc(), F.col("id").asc()], 4).orderBy("g", "rank").collect()
    b = top_k(df.repartition(7), "g", [F.col("score").desc(), F.col("id").asc()], 4).orderBy("g", "rank").collect()
    assert a == b
    assert [r.id for r in a if r.g == 0] == [2, 5, 8, 11]


def test_page_has_total(spark):
    df = spark.createDataFrame([(i, 100 - i) for i in range(30)], "id int, v int")
    out = page(df, [F.col("v").desc(), F.col("id").asc()], limit=5, offset=10).collect()
    assert [r.rank for r in out] == [11, 12, 13, 14, 15]
    assert {r.total for r in out} == {30}
