"""From raw documents to a training mix: clean, de-duplicate, decontaminate, and set sampling rates.

Each stage takes (spark, docs, folder of the other tables), works on all documents that the stages
before it kept, and returns a table with the columns of ``documents``; the last returns the rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessitura.llm import decontamination, language_id, line_dedup, mixing, simhash
from tessitura.llm.scratch import Scratch


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents in which no language is found, and sets ``lang`` to the language found.

    The filters learn from the given labels.  Null texts and texts without letters go, as do
    those of whose n-grams less than a third belong to the best language.
    """
    found = language_id.with_languages(docs, language_id.learn_filters(docs))
    return (found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= 1 / 3))
            .select(F.col("doc").withField("lang", F.col("lang_pred")).alias("doc")).select("doc.*"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes lines that an earlier line resembles; documents of which nothing is left go."""
    changed = line_dedup.remove_repeated_lines(docs).where("n_removed = 0 or doc.text rlike '[^ \\t-\\r]'")
    length = F.char_length("doc.text").cast("long")
    return changed.select(F.col("doc").withField("n_chars", length).alias("doc")).select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates: the one with the smallest doc_id, then text hash.

    Documents without a doc_id come last.  Rows with equal doc_id and text count as one document;
    different texts are judged apart, even if they share a doc_id.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.col("doc_id").alias("d"), F.xxhash64("text").alias("t"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("d"), F.xxhash64("text").alias("t"))
    groups = simhash.near_duplicates(docs.select(place.alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id.d").alias("kept_d"), F.col("doc_id.t").alias("kept_t")).distinct()
    return (rows.dropDuplicates(["d", "t"])
            .join(kept, F.col("d").eqNullSafe(F.col("kept_d")) & (F.col("t") == F.col("kept_t")), "left_semi").select("doc.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which a twentieth or more lies in benchmark passages."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def set_sampling_rates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """How often each remaining document is to be drawn for the target shares of domains."""
    return mixing.mix(docs, spark.read.parquet(f"{folder}/labels.parquet"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line de-duplication", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("mixing", set_sampling_rates),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is written and read again."""
    scratch, docs = Scratch(spark), spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, folder))
    return docs
