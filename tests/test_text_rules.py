import datetime as dt

from pyspark.sql import functions as F

from tessitura.functions import text as T


def one(spark, expr, value, type_="string"):
    df = spark.createDataFrame([(value,)], f"v {type_}")
    return df.select(expr(F.col("v")).alias("out")).first()["out"]


def test_integer_text(spark):
    cases = {"12": 12, " 12 ": 12, "12.0": 12, "-3": -3, "+4.00": 4, "12.5": None, "123a": None,
             "": None, "n/a": None, None: None, "many": None, "\t7\n": 7}
    for raw, want in cases.items():
        assert one(spark, T.integer_text, raw) == want, raw


def test_decimal_text(spark):
    cases = {"0.5": 0.5, " 1e-3 ": 0.001, "nan": None, "": None, None: None, "abc": None, "-2": -2.0}
    for raw, want in cases.items():
        assert one(spark, T.decimal_text, raw) == want, raw


def test_clean_string_blank_then_tags(spark):
    assert one(spark, T.clean_string, "   ") is None
    assert one(spark, T.clean_string, "<p></p>") == ""
    assert one(spark, T.clean_string, "<b>x</b>") == "x"


def test_rich_text_rule(spark):
    # Made-up description mixing listed tags, <pre>, an unlisted heading and stray characters.
    assert one(spark, T.clean_rich_text, "<P>a+b [c]*<pre>x</pre><h1>y</h1>") == "ab [cx<h1>y</h1>"
    assert one(spark, T.clean_rich_text, None) == ""
    assert one(spark, T.clean_rich_text, "<bé><//b><b><bb><BR/><br /><a href='x'>y</A><m/>") == "<bé><//b><bb>y"
    assert one(spark, T.clean_rich_text, "<abbr>k</abbr>\tz") == "<abbr>k</abbr>z"


def test_minutes_seconds(spark):
    assert one(spark, T.minutes_seconds, "03:15") == 195
    assert one(spark, T.minutes_seconds, "3:05") == 185
    assert one(spark, T.minutes_seconds, "0:03:42") is None
    assert one(spark, T.minutes_seconds, "4") is None


def test_lists(spark):
    assert one(spark, T.integer_list, "[3, 41]") == [3, 41]
    assert one(spark, T.integer_list, "[]") == []
    assert one(spark, T.integer_list, "3, 41") is None
    assert one(spark, T.quoted_items, "['a', 'b c']") == ["a", "b c"]
    assert one(spark, T.comma_integers, " 12,x,, 7 ,12") == [12, 7, 12]


def test_dates(spark):
    us = lambda c: T.parse_date(c, *T.US_DATE_PATTERNS)
    assert one(spark, us, "11/26/2008 01:44:45 AM") == dt.date(2008, 11, 26)
    assert one(spark, us, "5/7/2005") == dt.date(2005, 5, 7)
    assert one(spark, us, "13/45/2008") is None
    assert one(spark, us, "NULL") is None
    assert one(spark, T.year_or_us_date, " 1972 ") == dt.date(1972, 1, 1)
    assert one(spark, T.year_or_us_date, "1/1/1960") == dt.date(1960, 1, 1)


def test_flat_lists(spark):
    given = ["['a', 'b']", "[3, 41]", " [3]", "", "[]", "[", "[ '\"a b\"' , \"'c'\",]", "\u00a0x y\u2003", None, "['a,b']"]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(given)], "i int, t string").select("i", T.flat_list("t")).collect()
    assert [t for _, t in sorted(map(tuple, found))] == ["a,b", "3,41", "[3]", "", "", "[", "a b,'c',", "x y", None, "a,b"]
