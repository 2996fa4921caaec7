"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits.

Fingerprints are joined through the binary Golay code of length 23, in which every word is within
three bits of exactly one codeword.  A 64-bit fingerprint is cut into three segments.  If two
fingerprints differ in two bits at most, one segment is equal and the one after it (the first
follows the last) differs in one bit at most, for some segment.  Two words at distance one always share a codeword among
those within three bits of each or, where the nearest one is three bits away, within four.  So each segment
followed by each such codeword of the next one is a key, about sixteen per fingerprint, and all
links are found among fingerprints with a common key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessitura.llm.components import connected_components
from tessitura.llm.scratch import Scratch

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Width of the three segments, from the lowest bits up.
SEGMENTS = (22, 21, 21)
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the code.
GOLAY = 0b110001110101


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: a bit is set where it is set in over half of the shingles' hashes.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.  A text
    with fewer words than a shingle has one shingle of all its words; without words it gives zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1])).tolist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, (ends[n - 1:] - 1).tolist())),
                         np.uint64, len(words) - n + 1)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(sum(1 << i for i in np.flatnonzero(2 * ones > len(hashes)).tolist()))


def _remainders(words: np.ndarray) -> np.ndarray:
    """The remainder of each 23-bit word by the code's polynomial, zero for codewords."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GOLAY << (bit - 11), 0)
    return words


@cache
def _corrections() -> tuple[np.ndarray, np.ndarray]:
    """By remainder: the changes of up to four bits that lead to a codeword, and how many there are.

    A remainder that fewer than three changed bits explain has one change; the others have the
    one of three bits and the five of four bits.
    """
    single = 1 << np.arange(23)
    changes: dict[int, list[int]] = {}
    level = [0]
    for size in range(5):
        for change, rest in zip(level, _remainders(np.array(level)).tolist()):
            known = changes.setdefault(rest, [])
            if not known or size == 4 and known[0].bit_count() == 3:
                known.append(change)
        level = [c | int(s) for c in level for s in single if s > c]
    table = np.zeros((1 << 11, 6), np.int64)
    for rest, found in changes.items():
        table[rest, :len(found)] = found
    return table, np.array([len(changes[r]) for r in range(1 << 11)])


def golay_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and keys: fingerprints at most two bits apart have a key in common."""
    table, counts = _corrections()
    fingerprints = fingerprints.astype(np.uint64)
    segments, at = [], 0
    for width in SEGMENTS:
        segments.append((fingerprints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64))
        at += width
    rows, keys = [], []
    for i in range(3):
        equal, near = segments[i], segments[(i + 1) % 3]
        rest = _remainders(near)
        n = counts[rest]
        row = np.repeat(np.arange(len(near)), n)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        codeword = near[row] ^ table[rest[row], nth]
        rows.append(row)
        keys.append((i << 60) | (equal[row] << 23) | codeword)
    return np.concatenate(rows), np.concatenate(keys)


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id (of any type) and fp, the fingerprint as a signed long, of each row of a table with doc_id and text."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(hashed, T.StructType([docs.schema["doc_id"], T.StructField("fp", T.LongType())]))


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs a < b of the different values of column ``fp`` that differ in at most max_bits (0 to 2) bits."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys find pairs that differ in up to {MAX_BITS} bits")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            rows, keys = golay_keys(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])], ["key", "fp"])

    keys = prints.mapInArrow(keyed, "key long, fp long")
    near = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits
    return (keys.alias("a").join(keys.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.fp") < F.col("b.fp")) & near)
            .select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fp and component_id (the smallest doc_id that links lead to) of each document.

    Needs columns doc_id (of any type that can be ordered) and text and returns one row for each row.  A null or empty text has
    fingerprint zero and is linked like any other.  Null doc_ids are never a component_id unless
    a component has no other.
    """
    scratch = Scratch(docs.sparkSession)
    prints = scratch.save(with_fingerprints(docs, shingle_words))
    values = scratch.save(prints.groupBy("fp").agg(F.min("doc_id").alias("smallest")))
    roots = connected_components(linked_fingerprints(values.select("fp"), max_bits), scratch)
    grouped = values.join(roots, F.col("fp") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fp"))
    named = grouped.groupBy("root").agg(F.min("smallest").alias("component_id"))
    components = grouped.join(named, "root").select("fp", "component_id")
    return prints.join(components, "fp").select("doc_id", "fp", "component_id")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest doc_id of its group."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").cast("long"), "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
