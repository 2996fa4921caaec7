"""Removing passages that stand earlier in a corpus, by chunks whose bounds follow the content.

A rolling (gear) hash of the last bytes decides where a chunk ends, so that the same passage is cut alike
wherever it stands, and an insertion changes the chunks around it only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessitura.llm.words import text_key


#: A chunk has at least so many bytes, and ends where so many of the hash's top bits are zero ...
LEAST_BYTES, ZERO_BITS = 16, 5
#: ... or, lacking such a place up to this length, where the hash is least.
MOST_BYTES = 96
#: Neighbouring repeated chunks are removed if they have so many bytes in all, or are the whole text; shorter phrases
#: stay.  As the chunks at both ends of a passage differ, little more may be left of one with 50 words.
LEAST_REMOVED = 32
GEAR = np.random.default_rng(20).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of a UTF-8 text end; never within a character."""
    if not data:
        return []
    raw = np.frombuffer(data, np.uint8)
    rolling, width = GEAR[raw], 1
    while width < 32:  # now the sum, with shifts, of the last 2 * width bytes
        wider = rolling.copy()
        wider[width:] += rolling[:-width] << np.uint32(width)
        rolling, width = wider, 2 * width
    whole = np.ones(len(raw), bool)
    whole[:-1] = raw[1:] & 0xC0 != 0x80
    ranks = np.where(whole, rolling, np.uint32(0xFFFFFFFF))
    ends, start = [], 0
    for end in (np.flatnonzero((rolling >> np.uint32(32 - ZERO_BITS) == 0) & whole) + 1).tolist() + [len(raw)]:
        while end - start > MOST_BYTES:
            start += MOST_BYTES - int(ranks[start + LEAST_BYTES - 1:start + MOST_BYTES][::-1].argmin())
            ends.append(start)
        if end - start >= LEAST_BYTES or end == len(raw) > start:
            ends.append(end)
            start = end
    return ends


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in range(0, len(batch), 500):
            rows, starts, sizes, digests = [], [], [], []
            piece = batch.slice(part, 500)
            for row, text in enumerate(piece.column(2)):
                data, start = (text.as_py() or "").encode("utf-8", "replace"), 0
                for end in chunk_ends(data):
                    digests.append(xxhash.xxh3_128_digest(data[start:end])[:12])
                    rows.append(row), starts.append(start), sizes.append(end - start)
                    start = end
            at, halves = pa.array(rows, pa.int64()), np.frombuffer(b"".join(digests), "<i4").reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [piece.column(0).take(at), piece.column(1).take(at), pa.array(np.array(starts, np.int64) << 32 | np.array(sizes, np.int64)),
                 pa.array(np.ascontiguousarray(halves[:, :2]).view(np.int64).ravel()), pa.array(halves[:, 2])], ["d", "t", "span", "h1", "h2"])


def cut_spans(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The data without the bytes of the spans (start, end), and how many runs they make up."""
    kept, at, runs, last = [], 0, 0, -1
    for start, end in sorted(spans):
        if start > last:
            runs += 1
        if start > at:
            kept.append(data[at:start])
        at = last = max(at, end)
    return b"".join([*kept, data[at:]]), runs


def _without(least_removed: int):
    @F.pandas_udf(T.StructType().add("text", "string").add("n_removed", "long"))
    def without(texts, repeated):
        return pd.DataFrame(_shortened(texts, repeated, least_removed), columns=["text", "n_removed"])
    return without


def _shortened(texts, repeated, least_removed: int) -> list[tuple[str | None, int]]:
    out = []
    for text, chunks in zip(texts, repeated):
        if text is None or chunks is None:
            out.append((text, 0))
            continue
        runs: list[list[int]] = []
        for span in sorted(chunks):
            start, size = int(span) >> 32, int(span) & 0xFFFFFFFF
            if runs and runs[-1][1] == start:
                runs[-1][1] += size
            else:
                runs.append([start, start + size])
        data = text.encode("utf-8", "replace")
        left, _ = cut_spans(data, [(a, b) for a, b in runs if b - a >= least_removed or b - a == len(data)])
        out.append((left.decode("utf-8", "replace"), len(data) - len(left)))
    return out


def remove_repeated_chunks(docs: DataFrame, least_removed: int = LEAST_REMOVED) -> DataFrame:
    """doc_id, text without passages that stand earlier in the corpus, and n_removed (bytes).

    The first place of a chunk, by doc_id (null first) and position, keeps it.  Null texts stay null.
    Repeated rows count as one document and get equal results.  With ``least_removed`` 0, every repeated chunk goes.
    """
    rows = docs.select(F.col("doc_id").alias("d"), text_key("doc_id", "text").alias("t"), "text")
    # Cutting the texts twice costs less than keeping all chunks, which take more room than the texts.
    chunks = rows.mapInArrow(_chunks, "d long, t long, span long, h1 long, h2 int")
    firsts = (chunks.groupBy("h1", "h2").agg(F.min(F.struct("d", "t", "span")).alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    repeated = (chunks.join(firsts, ["h1", "h2"]).where(F.struct("d", "t", "span") != F.col("first"))
                .groupBy(F.col("d").alias("rd"), F.col("t").alias("rt"))
                .agg(F.collect_set("span").alias("repeated")))
    found = rows.join(repeated, F.col("d").eqNullSafe(F.col("rd")) & (F.col("t") == F.col("rt")), "left")
    return found.select(F.col("d").alias("doc_id"), _without(least_removed)("text", "repeated").alias("r")).select("doc_id", "r.text", "r.n_removed")


def chunk_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return remove_repeated_chunks(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
