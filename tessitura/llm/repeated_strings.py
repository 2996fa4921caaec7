"""Removing every byte that lies in a long string which occurs more than once in a corpus.

All places where a string of 200 bytes can start (windows) are judged, without comparing or sorting them all.
Each window has an anchor: its 32 bytes with the smallest hash, the leftmost of equals.  Neighbouring windows mostly
share one; together they make up a block.  Equal windows have equal anchors at equal distances, so:

* the windows of a block that occurs twice occur twice;
* a window of any other block can recur only in a block with an equal anchor, and only such
  blocks, one of each content, have their windows compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessitura.llm.chunk_dedup import cut_spans
from tessitura.llm.scratch import Scratch
from tessitura.llm.words import text_key

LENGTH = 200
ANCHOR_BYTES = 32
#: Single windows are compared in so many steps, by their digests, to need less disk at a time.
WINDOW_PARTS = 2
#: Odd factor of the rolling hash of an anchor.
FACTOR = 0x9E3779B97F4A7C15


def _anchor_hashes(raw: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each place on, by doubling: first of 1 byte, then of 2, 4, up to 32."""
    hashes, width, factor = raw.astype(np.uint64) + np.uint64(1), 1, FACTOR
    while width < ANCHOR_BYTES:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        width, factor = 2 * width, factor * factor % (1 << 64)
    hashes ^= hashes >> np.uint64(31)
    return hashes * np.uint64(FACTOR)


def blocks(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first and last window of each block, and its anchor's hash; no blocks in shorter data."""
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none, none, none
    hashes = _anchor_hashes(np.frombuffer(data, np.uint8))
    least = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    span, width = length - ANCHOR_BYTES + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
    anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.concatenate(([0], np.flatnonzero(np.diff(anchors)) + 1))
    return first, np.concatenate((first[1:] - 1, [len(anchors) - 1])), hashes[anchors[first]].view(np.int64)


def _found_blocks(length: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 500):
                piece = batch.slice(part, 500)
                rows, firsts, lasts, anchors, digests = [], [], [], [], []
                for row, text in enumerate(piece.column(2)):
                    data = (text.as_py() or "").encode("utf-8", "replace")
                    first, last, anchor = blocks(data, length)
                    rows.append(np.full(len(first), row))
                    firsts.append(first), lasts.append(last), anchors.append(anchor)
                    digests += [xxhash.xxh3_64_intdigest(data[a:b + length]) for a, b in zip(first.tolist(), last.tolist())]
                at = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0).take(at), piece.column(1).take(at), pa.array(np.concatenate(firsts), pa.int32()),
                     pa.array(np.concatenate(lasts), pa.int32()), pa.array(np.concatenate(anchors)), pa.array(np.array(digests, np.uint64).view(np.int64))],
                    ["d", "t", "first", "last", "anchor", "digest"])
    return found


def _windows(length: int, part_of_all: int):
    """The digests of the windows of all blocks asked for that fall into one of WINDOW_PARTS parts."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                doc, same, text, asked = (batch.column(i)[row].as_py() for i in range(4))
                data = text.encode("utf-8", "replace")
                for part in range(0, len(asked), 200):
                    starts = [s for a in asked[part:part + 200] for s in range(a["first"], a["last"] + 1)]
                    digests = np.frombuffer(b"".join([xxhash.xxh3_128_digest(data[s:s + length])[:12] for s in starts]), "<i4").reshape(-1, 3)
                    own = digests[:, 2] % WINDOW_PARTS == part_of_all
                    starts, digests = np.array(starts)[own], digests[own]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc] * len(starts), pa.int64()), pa.array([same] * len(starts), pa.int64()), pa.array(starts, pa.int32()),
                         pa.array(np.ascontiguousarray(digests[:, :2]).view(np.int64).ravel()), pa.array(digests[:, 2])], ["d", "t", "start", "w1", "w2"])
    return windows


@F.pandas_udf(T.StructType().add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary"))
def _cut(texts, spans):
    import pandas as pd

    out = []
    for text, found in zip(texts, spans):
        data = (text or "").encode("utf-8", "replace")
        kept, runs = cut_spans(data, [(s["first"], s["end"]) for s in found] if found is not None else [])
        out.append((len(data), len(data) - len(kept), runs, kept))
    return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the bytes left) of every row of doc_id and text.

    Bytes of the UTF-8 text are removed if a string of ``length`` bytes over them also starts at another
    place, in this document or another.  Null texts are empty.  Rows are told apart by a hash of
    doc_id and text; equal rows repeat each other, so what is long enough goes from all of them.
    """
    scratch = Scratch(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("d"), text_key("doc_id", "text").alias("t"), "text")
    found = scratch.save(rows.mapInArrow(_found_blocks(length), "d long, t long, first int, last int, anchor long, digest long"))
    contents = scratch.save(found.groupBy("anchor", "digest").agg(
        F.count("*").alias("n"), F.min(F.struct("d", "t", "first", "last")).alias("one")))
    varied = contents.groupBy("anchor").agg(F.count("*").alias("contents"), F.min("n").alias("fewest")).where("contents > 1 and fewest = 1")
    compared = contents.join(varied.select("anchor"), "anchor").select("n", "one.*")
    asked = scratch.save(compared.groupBy("d", "t").agg(F.collect_list(F.struct("first", "last", "n")).alias("asked")))
    whole = scratch.save(found.join(contents.where("n > 1").select("anchor", "digest"), ["anchor", "digest"])
                         .select("d", "t", "first", (F.col("last") + length).alias("end")))
    for used in (found, contents):
        scratch.drop(used)
    same = F.col("a.d").eqNullSafe(F.col("b.d")) & (F.col("a.t") == F.col("b.t"))
    texts = rows.alias("a").join(asked.alias("b"), same).select("a.d", "a.t", "text", "asked").dropDuplicates(["d", "t"])
    loose = []
    for part in range(WINDOW_PARTS):
        windows = texts.mapInArrow(_windows(length, part), "d long, t long, start int, w1 long, w2 int")
        loose.append(scratch.save(windows.withColumn("n", F.count("*").over(Window.partitionBy("w1", "w2"))).where("n > 1")
                                  .select("d", "t", F.col("start").alias("first"), (F.col("start") + length).alias("end"))))
    spans = scratch.save(reduce(DataFrame.unionByName, loose, whole).groupBy("d", "t").agg(F.collect_set(F.struct("first", "end")).alias("spans")))
    for used in (asked, whole, *loose):
        scratch.drop(used)
    cut = rows.alias("a").join(spans.alias("b"), same, "left").select("a.d", _cut("text", "spans").alias("r"))
    return cut.select(F.col("d").alias("doc_id"), "r.*")


def repeated_string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document, as counts and a digest."""
    found = remove_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
