"""Documents that contain passages of benchmark items.

Each benchmark window of 13 words is a set to be contained whole, so its rarest word alone is a
necessary key: a document can hold the window only where it holds that word, at a known distance
from the window's start.  Documents are joined on that word, and the window is compared in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessitura.llm.scratch import Scratch
from tessitura.llm.words import constant_array, group_counts, lower_ascii, word_group, words_between

WINDOW_WORDS = 13
#: A document is contaminated if at least one word in so many lies in a benchmark passage.
CONTAMINATED_ONE_IN = 20
#: Letters, digits and all characters beyond ASCII make up words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The size of the filter that picks the words to be joined; it doesn't depend on the tables.
FILTER_BITS = 1 << 18


def _words(text: Column) -> Column:
    return words_between(lower_ascii(text), SEPARATORS)


def _bit(word: Column) -> Column:
    return F.xxhash64(word, F.lit("key")).bitwiseAND(FILTER_BITS - 1).cast("int")


def _windows(items: DataFrame, counts: list[int], window: int) -> DataFrame:
    """item_id, passage (the words of a window, joined), n, and its rarest word with its offset."""
    words = items.select("item_id", _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    passages = words.select("item_id", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words") - (window - 1), F.lit(1))),
        lambda i: F.slice("words", i, window))).alias("w"))
    seen = constant_array(counts)
    rarest = F.array_min(F.transform("w", lambda w, i: F.struct(
        F.get(seen, word_group(w)).alias("seen"), w.alias("word"), i.alias("offset"))))
    return (passages.select("item_id", F.array_join("w", " ").alias("passage"), F.size("w").alias("n"), rarest.alias("key"))
            .select("item_id", "passage", "n", F.col("key.word").alias("word"), F.col("key.offset").alias("offset")).distinct())


def _filter(windows: DataFrame) -> Column:
    """A constant bit set with the bits of all key words."""
    longs = [0] * (FILTER_BITS // 64)
    for bit, in windows.select(_bit(F.col("word"))).distinct().collect():
        longs[bit // 64] |= 1 << bit % 64
    return F.split(F.lit(",".join(str(x - (1 << 64) if x >> 63 else x) for x in longs)), ",").cast("array<bigint>")


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                  one_in: int = CONTAMINATED_ONE_IN) -> DataFrame:
    """How much of each document lies in passages of benchmark items.

    ``docs`` has doc_id and text, ``items`` has item_id and text; a null text has no words.  An item
    of fewer words than a window is one window.  Returns, per row of docs, doc_id, text_hash,
    n_words, n_hit (words inside an occurrence of a window), items (ids of the items found,
    as sorted strings) and contaminated.  Rows with equal doc_id and text get equal results.
    """
    scratch = Scratch(docs.sparkSession)
    counts = group_counts(docs, F.transform(_words(F.col("text")), lambda w: F.xxhash64(w)))
    windows = scratch.save(_windows(items, counts, window))
    bits, around = _filter(windows), window - 1
    worded = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _words(F.col("text")).alias("words"))
    is_key = lambda i: F.getbit(
        F.get(bits, F.shiftright(_bit(F.get("words", i)), 6)), _bit(F.get("words", i)).bitwiseAND(63)) == 1
    spots = F.transform(
        F.filter(F.sequence(F.lit(0), F.size("words") - 1), is_key),
        lambda i: F.struct(i.alias("i"), F.get("words", i).alias("word"),
                           F.slice("words", F.greatest(i - around, F.lit(0)) + 1, 2 * around + 1).alias("near")))
    base = scratch.save(worded.select("doc_id", "text_hash", F.size("words").alias("n_words"),
                                      F.when(F.size("words") > 0, spots).alias("spots")))
    start = F.col("s.i") - F.col("offset")
    inside = F.slice("s.near", start - F.greatest(F.col("s.i") - around, F.lit(0)) + 1, F.col("n"))
    hits = (base.select("doc_id", "text_hash", "n_words", F.explode("spots").alias("s"))
            .join(windows, (F.col("s.word") == F.col("word")) & (start >= 0) & (start + F.col("n") <= F.col("n_words")))
            .where(F.array_join(F.when(start >= 0, inside), " ") == F.col("passage"))
            .select("doc_id", "text_hash", start.alias("start"), "n", "item_id").distinct())
    hits = scratch.save(hits)
    covered = (hits.select("doc_id", "text_hash", F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)).alias("i"))
               .distinct().groupBy("doc_id", "text_hash").agg(F.count("*").alias("n_hit")))
    found = hits.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    same = lambda t: F.col("b.doc_id").eqNullSafe(F.col(f"{t}.doc_id")) & (F.col("b.text_hash") == F.col(f"{t}.text_hash"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (base.drop("spots").alias("b").join(covered.alias("c"), same("c"), "left").join(found.alias("f"), same("f"), "left")
            .select("b.doc_id", "b.text_hash", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated")))


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, with all their columns."""
    marked = contamination(docs.select("doc_id", "text"), items).where("contaminated").select("doc_id", "text_hash").distinct()
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    return rows.join(marked, F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("doc.text") == F.col("text_hash")),
                     "left_anti").select("doc.*")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its words found in benchmark passages and a digest of the items' ids."""
    found = contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
