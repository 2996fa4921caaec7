"""Removing lines that repeat, or nearly repeat, an earlier line anywhere in a corpus.

Lines are compared as sets of words by Jaccard similarity.  The join is exact: similar lines always share a signature, and
few others do.  A bit pattern of each set rules out most of the others.  Pairs are looked for in several steps, each with
a part of all signatures, so that only one part is on disk at a time.

One earlier line that is similar settles a line.  So each line is first compared with the earliest line
of each of its signatures, which settles most members of a large group of copies; only the
lines left over are joined with all earlier lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessitura.llm import word_sets
from tessitura.llm.scratch import Scratch
from tessitura.llm.words import once, text_key, words_between

SIMILARITY = 0.8
SPACES = r"[ \t-\r]+"
WORD = r"[^ \t-\r]"
#: Signatures are joined in so many steps.
PARTS = 4
#: The number of a line's different words, and two bit patterns of these.
SET_COLUMNS = ["n", "bits", "wide"]


def _tokens(line: Column) -> Column:
    """Hashes of the line's different words."""
    return F.array_distinct(F.transform(words_between(F.lower(line), SPACES), lambda word: F.xxhash64(word)))


def _least_shared(n: Column, m: Column, similarity: float) -> Column:
    """How many tokens sets of n and m tokens share at least if they are similar."""
    return F.ceil((n + m) * (similarity / (1 + similarity)) - 1e-9)


def _with_signatures(lines: DataFrame, similarity: float) -> DataFrame:
    """``at`` and hashes of the lines, with ``SET_COLUMNS`` and signatures."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, word_sets.SETS):
                part = batch.slice(start, word_sets.SETS)
                columns = [part.column(name) for name in ("at", "h1", "h2")]
                yield pa.RecordBatch.from_arrays([*columns, *word_sets.word_sets(part.column("line"), similarity)],
                                                 ["at", "h1", "h2", *SET_COLUMNS, "signatures"])

    hashed = lines.select("at", F.xxhash64("line").alias("h1"), F.xxhash64("line", F.lit(1)).alias("h2"), F.lower("line").alias("line"))
    wide = T.StructType([T.StructField(f"w{i}", T.LongType()) for i in range(4)])
    types = [T.IntegerType(), T.LongType(), wide, T.ArrayType(T.LongType())]
    schema = T.StructType([*hashed.drop("line").schema, *map(T.StructField, [*SET_COLUMNS, "signatures"], types)])
    return hashed.mapInArrow(sets, schema)


def _possible(line: str, earlier: str, similarity: float) -> Column:
    """Whether places, sizes and patterns allow one line to resemble an earlier one."""
    n, m = F.col(f"{line}.n"), F.col(f"{earlier}.n")
    different = (n + m) * ((1 - similarity) / (1 + similarity)) + 1e-6  # at most
    wide = sum((F.bit_count(F.col(f"{line}.wide.w{i}").bitwiseXOR(F.col(f"{earlier}.wide.w{i}"))) for i in range(4)), F.lit(0))
    # The cheapest test that rules out most pairs comes first.
    return ((F.bit_count(F.col(f"{line}.bits").bitwiseXOR(F.col(f"{earlier}.bits"))) <= different)
            & (F.coalesce(wide, F.lit(0)) <= different) & (F.col(f"{earlier}.at") < F.col(f"{line}.at"))
            & (F.least(n, m) >= F.greatest(n, m) * similarity - 1e-9))


def _all_different(parts: list[DataFrame], scratch: Scratch) -> DataFrame:
    """The different rows of saved tables, which are deleted."""
    found = scratch.save(reduce(DataFrame.unionByName, parts).distinct())
    for part in parts:
        scratch.drop(part)
    return found


def _similar(pairs: DataFrame, lines: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """``at`` of the saved pairs' (at, earlier) lines that have an earlier line with enough common tokens."""
    asked = pairs.select("at").unionByName(pairs.select(F.col("earlier").alias("at"))).distinct()
    sets = scratch.save(lines.join(asked, "at").select("at", _tokens(F.col("line")).alias("tokens")).dropDuplicates(["at"]))
    both = pairs.join(sets, "at").join(sets.select(F.col("at").alias("earlier"), F.col("tokens").alias("others")), "earlier")
    shared = F.size(F.array_intersect("tokens", "others"))
    found = scratch.save(both.where(shared >= _least_shared(F.size("tokens"), F.size("others"), similarity)).select("at").distinct())
    for used in (pairs, sets):
        scratch.drop(used)
    return found


def repeated_lines(lines: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``at`` of the lines that equal an earlier line or have at least the given similarity to one.

    ``lines`` has ``line``, with a word at least, and ``at``, a place that tells lines apart and orders them.
    Whole sets are compared only for pairs that may be similar.
    """
    scratch = Scratch(lines.sparkSession)
    line_set = F.struct("at", *SET_COLUMNS, "signatures")
    different = scratch.save(_with_signatures(lines, similarity).groupBy("h1", "h2").agg(F.min(line_set).alias("set")).select("set.*"))
    pairs, crowded = [], []
    same = Window.partitionBy("signature")
    for part in range(PARTS):
        rows = (different.select(F.struct("at", *SET_COLUMNS).alias("a"), F.explode("signatures").alias("signature"))
                .where(F.pmod("signature", F.lit(PARTS)) == part))
        shared = scratch.save(rows.select("signature", "a", F.first("a").over(same.orderBy("a.at")).alias("first"), F.count("*").over(same).alias("lines"))
                              .where("lines > 1"))
        pairs.append(scratch.save(shared.where(_possible("a", "first", similarity)).select("a.at", F.col("first.at").alias("earlier")).distinct()))
        # Of two lines, the later one has been compared with all earlier ones.
        crowded.append(scratch.save(shared.where("lines > 2").select("signature", "a")))
        scratch.drop(shared)
    settled = _similar(_all_different(pairs, scratch), lines, similarity, scratch)
    unsettled = scratch.save(different.select("at").join(settled, "at", "left_anti"))

    pairs = []
    for rows in crowded:
        left = rows.select("signature", "a", "a.at").join(unsettled, "at", "left_semi").select("signature", "a")
        pairs.append(scratch.save(left.join(rows.select("signature", F.col("a").alias("b")), "signature").where(_possible("a", "b", similarity))
                                  .select("a.at", F.col("b.at").alias("earlier")).distinct()))
        scratch.drop(rows)
    resembling = _similar(_all_different(pairs, scratch), lines, similarity, scratch)
    return lines.select("at").join(unsettled.select("at").join(resembling, "at", "left_anti"), "at", "left_anti")


def remove_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without the lines that equal or resemble a line at an earlier place.

    ``docs`` has ``doc_id`` and ``text``; other columns are kept as they are, whatever their names.
    Returns columns ``doc`` (the row with its new text)
    and ``n_removed``.  Places are ordered by doc_id (null first), then by line.  A line is removed if
    any earlier line is similar to it, be that one removed or not.  Empty lines and lines
    without words stay.  Null texts stay null.  Rows that repeat a whole row, doc_id included,
    count as one document and get the same result.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.col("doc_id").alias("d"), text_key("doc_id", "text").alias("t"))
    lines = (rows.select("d", "t", F.posexplode_outer(F.split("doc.text", "\n")).alias("i", "line"))
             .where(F.col("line").rlike(WORD)).select(F.struct("d", "t", "i").alias("at"), "line"))
    removed = Scratch(docs.sparkSession).save(repeated_lines(lines, similarity).groupBy(F.col("at.d").alias("r"), F.col("at.t").alias("rt"))
                                              .agg(F.collect_set("at.i").alias("removed")))
    found = rows.join(removed, F.col("d").eqNullSafe(F.col("r")) & (F.col("t") == F.col("rt")), "left")
    left = once(F.split("doc.text", "\n"), lambda all_lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("removed")), lambda i: F.get(all_lines, i)), "\n"))
    return found.select(
        F.col("doc").withField("text", F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(left)).alias("doc"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its repeated lines removed: doc_id, text, n_removed."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc.doc_id", "doc.text", "n_removed")
