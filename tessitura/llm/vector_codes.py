"""Compressing vectors to one byte for each of 16 parts, by k-means with ball bounds.

Each part position has a codebook of up to 64 entries.  The parts assigned to an entry lie in a ball around it.  By the
triangle inequality a part can only move to an entry at most twice as far from its own entry as the part itself is, so

* an entry's neighbours are the entries within twice its ball's radius;
* parts nearer to their entry than half the way to its nearest neighbour (the stable core) are not compared at all;
* the ring in which another part lies tells how many of the neighbours, nearest first, it is compared with.

All arithmetic is on whole numbers, so results don't depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessitura.llm.scratch import Scratch
from tessitura.llm.vectors import matrix, of_one_length, usable

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components are multiplied by this and rounded down; the results are limited to +-LARGEST, so that squares can be added.
SCALE, LARGEST = 256, 1 << 26


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors * SCALE), -LARGEST, LARGEST).astype(np.int64)


def nearest_entries(parts: np.ndarray, own: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of equally near ones, and its squared distance.

    ``own`` holds any entry for each part; the nearer it is, the fewer entries are looked at.
    """
    between = ((entries[:, None] - entries[None]) ** 2).sum(2)
    order = np.argsort(between, axis=1, kind="stable")
    gaps = np.take_along_axis(between, order, 1)
    distance = ((parts - entries[own]) ** 2).sum(1)
    radii = np.full(len(entries), -1)
    np.maximum.at(radii, own, distance)
    neighbours = (gaps <= 4 * radii[:, None]).sum(1)
    best, least, rows = own.copy(), distance.copy(), np.arange(len(parts))
    for nth in range(neighbours.max(initial=0)):
        rows = rows[gaps[own[rows], nth] <= 4 * distance[rows]]
        other = order[own[rows], nth]
        away = ((parts[rows] - entries[other]) ** 2).sum(1)
        better = (away < least[rows]) | ((away == least[rows]) & (other < best[rows]))
        best[rows[better]], least[rows[better]] = other[better], away[better]
    return best, least


def _assigning(codebooks: np.ndarray):
    """Assigns the parts of each row, from the entries they had before if there are any."""
    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            numbers = np.frombuffer(b"".join(batch.column("numbers").to_pylist()), np.int32).reshape(len(batch), len(codebooks), -1).astype(np.int64)
            before = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(len(batch), -1).astype(np.int64)
            codes, errors = np.empty_like(before), np.zeros(len(batch), np.int64)
            for at, entries in enumerate(codebooks):
                codes[:, at], least = nearest_entries(numbers[:, at], before[:, at], entries)
                errors += least
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("numbers"),
                 pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary()), pa.array(errors)], ["vec_id", "label", "numbers", "code", "error"])
    return assigned


def _sums(parts: int, n_entries: int):
    """For each task one row for each component of each entry in use: its place, the sum over the entry's parts, their number."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = counts = None
        for batch in batches:
            if not len(batch):
                continue
            numbers = np.frombuffer(b"".join(batch.column("numbers").to_pylist()), np.int32).reshape(len(batch) * parts, -1).astype(np.int64)
            codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, parts)
            slots = (codes + np.arange(parts) * n_entries).ravel()
            if sums is None:
                sums, counts = np.zeros((parts * n_entries, numbers.shape[1]), np.int64), np.zeros(parts * n_entries, np.int64)
            np.add.at(sums, slots, numbers)
            counts += np.bincount(slots, minlength=len(counts))
        if sums is not None:
            used = np.flatnonzero(np.repeat(counts, sums.shape[1]))
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used]), pa.array(np.repeat(counts, sums.shape[1])[used])], ["place", "total", "n"])
    return summed


def compress(vectors: DataFrame, parts: int = PARTS, n_entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """vec_id, label, code (a byte for each part) and error of the vectors, and the codebooks: part, entry, component.

    ``vectors`` has vec_id, embedding and label.  Vectors that are null or empty, or hold null or
    non-finite components, have no row; shorter ones are filled up with zeros.  The codebooks start from the vectors with the smallest
    vec_ids; with fewer than ``n_entries`` vectors they are shorter.  Repeated rows each count.
    """
    if not 0 < n_entries <= 256:
        raise ValueError("a code has one byte for each part, so a codebook has 1 to 256 entries")
    scratch, spark = Scratch(vectors.sparkSession), vectors.sparkSession
    kept = of_one_length(vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"), "label").where(usable(F.col("v"))), "v", parts)
    first = kept.select("vec_id", "v").orderBy("vec_id", "v").limit(n_entries).collect()
    form = kept.select("vec_id", "label").schema.add("numbers", "binary").add("code", "binary")
    if not first:
        return spark.createDataFrame([], form.add("error", "long")).drop("numbers"), np.zeros((parts, 0, 0), np.int64)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = whole_numbers(matrix(batch.column("v"))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes() for row in numbers], pa.binary()),
                                              pa.array([bytes(parts)] * len(batch), pa.binary())], ["vec_id", "label", "numbers", "code"])

    codebooks = whole_numbers(np.array([r.v for r in first])).reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    now, rows = None, kept.mapInArrow(numbered, form)
    for _ in range(rounds):
        before, now = now, scratch.save(rows.mapInArrow(_assigning(codebooks), form.fromJson(form.jsonValue()).add("error", "long")))
        if before is not None:
            scratch.drop(before)
        sums = now.mapInArrow(_sums(parts, len(first)), "place long, total long, n long").groupBy("place").agg(F.sum("total"), F.sum("n"))
        for place, total, n in sums.collect():
            codebooks.reshape(-1)[place] = total // n
        rows = now.drop("error")
    return scratch.save(rows.mapInArrow(_assigning(codebooks), form.add("error", "long")).drop("numbers")), codebooks


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code and error of every usable vector, the error of its label, and a digest of all codebooks."""
    codes, codebooks = compress(spark.read.parquet(f"{folder}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
