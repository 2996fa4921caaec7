"""Quality rules for texts: a table of thresholds, evaluated in one projection of built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessitura.llm.scratch import Scratch
from tessitura.llm.words import words_between

SPACES = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 8
#: Common words of English, French, German and Spanish.
STOP_WORDS = """
the of and to in a is that it for was on with be by as are this at from or an
le la les de des du et un une en est que qui dans pour sur pas par au avec il ne se
der die das und ein eine ist von zu mit den dem des im nicht auf für als sich auch
el los las y una es por con para del al lo su como más no
""".split()
#: Measure, least and most that a good text has.
RULES = [
    ("chars_per_word", 2.0, 20.0),
    ("symbols_per_word", 0.0, 0.2),
    ("stop_word_share", 0.02, 1.0),
    ("repeated_line_share", 0.0, 0.5),
]


def _repeated_words() -> Column:
    """Words inside windows that occur twice or more, from ``spots``, the starts of those windows in order."""
    step = F.transform("spots", lambda at, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get("spots", i + 1) - at, F.lit(WINDOW_WORDS))))
    return F.aggregate(step, F.lit(0).cast("long"), lambda total, n: total + n)


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and the measures of every text; a null text counts as empty.

    The measures are written before they are returned: a later filter on them would otherwise be
    moved below the projection and measure the texts again for every condition.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    split = docs.select("doc_id", words_between(text, SPACES).alias("words"), lines.alias("lines"),
                        (F.char_length(text) - F.char_length(F.regexp_replace(text, SYMBOLS, ""))).alias("n_symbols"))
    windows = F.when(F.size("words") >= WINDOW_WORDS, F.transform(
        F.sequence(F.lit(1), F.size("words") - (WINDOW_WORDS - 1)), lambda i: F.xxhash64(F.slice("words", i, WINDOW_WORDS))))
    counted = split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"), windows.alias("windows"))
    # Only texts in which a window repeats are sorted to find where.
    by_window = counted.withColumn("windows", F.when(
        F.size("windows") > F.size(F.array_distinct("windows")),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = F.filter("windows", lambda w, k: (w.h == F.get("windows", k + 1).h) | ((k > 0) & (w.h == F.get("windows", k - 1).h)))
    spots = by_window.withColumn("spots", F.array_sort(F.transform(twice, lambda w: w.i)))
    measured = spots.withColumn("n_repeat_words", F.coalesce(_repeated_words(), F.lit(0).cast("long"))).drop("windows", "spots")
    return Scratch(docs.sparkSession).save(measured)


def judge(measured: DataFrame) -> DataFrame:
    """Adds the ratios, base_failed (short or mostly repeated texts) and kept (no rule is broken)."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    ratios = {"chars_per_word": F.col("word_chars") / words, "symbols_per_word": F.col("n_symbols") / words,
              "stop_word_share": F.col("n_stop_words") / words, "repeated_line_share": F.col("n_dup_lines") / lines}
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    kept = ~F.col("base_failed")
    for name, least, most in RULES:
        kept &= F.col(name).between(least, most)
    return measured.withColumns(ratios | {"base_failed": base_failed}).withColumn("kept", kept)


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its measures and whether the rules keep it."""
    judged = judge(measure(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", *(name for name, _, _ in RULES))
