"""Language identification with one Bloom filter of n-grams per language, stored side by side.

Slot i of the table holds bit i of every language's filter, so that one look-up per hash function
tells all languages that have an n-gram.  A text goes to the language with most of its n-grams,
less those expected by the share of its filter that is filled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes per n-gram of the lower-cased UTF-8 text.
NGRAM_BYTES = 4
SLOTS = 1 << 18
#: Odd factors of the two hash functions.
FACTORS = (0x9E3779B1, 0x85EBCA77)
#: About so many documents of each language are used for learning.
TRAIN_DOCS_PER_LANGUAGE = 2000
#: An n-gram belongs to a language if it makes up this share of its n-grams, so a language has 50,000 at most.
LEAST_SHARE = 2e-5
#: ... and if it isn't this many times as common in another language.
MOST_RATIO = 10
UNKNOWN = "und"


def ngrams(text: str) -> np.ndarray:
    """All n-grams of a text as numbers; a text shorter than that has none."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    n = len(data) - NGRAM_BYTES + 1
    return sum((data[i:i + n] << np.uint32(8 * i) for i in range(NGRAM_BYTES)), np.zeros(max(n, 0), np.uint32)) if n > 0 else data[:0]


def _slots(grams: np.ndarray, factor: int) -> np.ndarray:
    mixed = grams * np.uint32(factor)
    return (mixed ^ mixed >> np.uint32(15)) & np.uint32(SLOTS - 1)


@dataclass(frozen=True)
class LanguageFilters:
    languages: list[str]
    table: np.ndarray  # for each 64 languages a row with their bits for each slot
    chance: np.ndarray  # by language: the share of unknown n-grams that it seems to have

    @classmethod
    def of(cls, grams: dict[str, np.ndarray]) -> LanguageFilters:
        languages, table = sorted(grams), np.zeros((len(grams) // 64 + 1, SLOTS), np.uint64)
        for bit, language in enumerate(languages):
            for factor in FACTORS:
                table[bit // 64, _slots(grams[language].astype(np.uint32), factor)] |= np.uint64(1 << bit % 64)
        filled = np.array([np.count_nonzero(table[b // 64] & np.uint64(1 << b % 64)) / SLOTS for b in range(len(languages))])
        return cls(languages, table, filled ** len(FACTORS))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and the share of the text's n-grams that it has; ``und`` without any letter."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        grams = ngrams(text)
        if not len(grams):
            grams = ngrams(f" {text}  ")
        masks = self.table[:, _slots(grams, FACTORS[0])]
        for factor in FACTORS[1:]:
            masks &= self.table[:, _slots(grams, factor)]
        have = np.array([np.count_nonzero(masks[b // 64] & np.uint64(1 << b % 64)) for b in range(len(self.languages))]) / len(grams)
        shares = np.clip((have - self.chance) / np.maximum(1 - self.chance, 1e-9), 0, 1)
        best = int(np.argmax(shares))
        return self.languages[best], float(shares[best])


def learn_filters(labelled: DataFrame, docs_per_language: int = TRAIN_DOCS_PER_LANGUAGE) -> LanguageFilters:
    """Learns from columns ``text`` and ``lang``; rows with a null in either are left out.

    Texts are chosen by their hash, about docs_per_language of each language.  An n-gram's least
    share of a language bounds what reaches the driver.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {lang: n for lang, n in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilters.of({})
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, docs_per_language / n))))
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(batch.column(0), batch.column(1)):
                texts.setdefault(lang.as_py(), []).append(ngrams(text.as_py()))
            for lang, found in texts.items():
                grams, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(counts.astype(np.int64))],
                    ["lang", "gram", "n"])

    counts = chosen.mapInArrow(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(F.broadcast(totals), "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share"))
    common: dict[str, dict[int, float]] = {lang: {} for lang in sizes}
    most: dict[int, float] = {}
    for lang, gram, part in shares.where(F.col("share") >= LEAST_SHARE).toLocalIterator():
        common[lang][gram] = part
        most[gram] = max(part, most.get(gram, 0))
    return LanguageFilters.of({lang: np.array([g for g, part in grams.items() if part * MOST_RATIO >= most[g]], np.int64)
                               for lang, grams in common.items()})


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that is never used for learning."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def with_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Columns ``doc`` (the whole row of a table with a text), ``lang_pred`` and ``score`` (0 to 1)."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts):
        import pandas as pd

        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    return rows.select("doc", predicted("doc.text").alias("p")).select("doc", "p.lang_pred", "p.score")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its predicted language: doc_id, held_out, lang_pred, score."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    filters = learn_filters(docs.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()))
    return (with_languages(docs.select("doc_id", "text"), filters)
            .select("doc.doc_id", held_out(F.col("doc.doc_id")).alias("held_out"), "lang_pred", "score"))
