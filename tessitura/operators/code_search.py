"""Nearest neighbours of all vectors of a large table, found on short codes and ranked on the vectors themselves.

An index is learnt from a bounded sample.  It divides the vectors into lists around centres, and measures on the
sample how many lists nearest a vector hold nearly all its neighbours.  Of what a vector differs from its centre, each pair of components
is replaced by the number of the nearest entry of a codebook, one byte, so a code takes a sixteenth of a vector of doubles.
Each vector's code is compared with the codes in these lists; full vectors are read only to
rank the best few by their exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The index is learnt from so many vectors at most; those with the smallest hashes of their ids.
SAMPLE = 4096
#: Vectors in a list, on average, and the share of neighbours that the lists looked at must hold in the sample.
LIST_VECTORS, HELD = 4000, 0.99
#: Codes are compared in blocks of about so many.
BLOCK = 4000
#: Candidates ranked by exact distance, for each neighbour asked for.
RANKED = 8


def _centres(points: np.ndarray, n: int, turns: int = 8) -> np.ndarray:
    """Up to n centres of the points by k-means, starting from the first n."""
    centres = points[:n].copy()
    for _ in range(turns):
        nearest = (points @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, column, len(centres)) for column in points.T], 1)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


class CodeIndex:
    """Codebooks for pairs of components, the centres of lists, and how many lists to look at."""

    def __init__(self, sample: np.ndarray, lists: int, neighbours: int):
        unit = self._unit(sample)
        self.centres = _centres(unit, lists)
        rest = unit - self.centres[self.home(unit)]
        self.books = [_centres(rest[:, i:i + 2], 256) for i in range(0, unit.shape[1], 2)]
        self.probes = 1
        if len(self.centres) > 1:
            closest = np.concatenate([self._closest(unit, start, neighbours) for start in range(0, len(unit), 512)])
            places = np.argsort(np.argsort(-(unit @ self.centres.T), axis=1), axis=1)
            held_in = np.take_along_axis(places, self.home(unit)[closest], 1)
            self.probes = int(np.quantile(held_in, HELD, method="higher")) + 1

    @staticmethod
    def _closest(unit: np.ndarray, start: int, neighbours: int) -> np.ndarray:
        """The places of the nearest neighbours of up to 512 vectors, so that few distances are held at a time."""
        far = -(unit[start:start + 512] @ unit.T)
        far[np.arange(len(far)), start + np.arange(len(far))] = np.inf
        return np.argpartition(far, min(neighbours, len(unit) - 1) - 1, axis=1)[:, :neighbours]

    @staticmethod
    def _unit(vectors: np.ndarray) -> np.ndarray:
        padded = np.pad(vectors, ((0, 0), (0, vectors.shape[1] % 2)))
        return padded / np.linalg.norm(padded, axis=1, keepdims=True)

    def home(self, unit: np.ndarray) -> np.ndarray:
        return (unit @ self.centres.T).argmax(1)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes, and the lists to look at, nearest first; a vector is in the first of them."""
        unit = self._unit(vectors)
        rest = unit - self.centres[self.home(unit)]
        codes = np.stack([(rest[:, 2 * i:2 * i + 2] @ book.T - (book ** 2).sum(1) / 2).argmax(1) for i, book in enumerate(self.books)], 1)
        return codes.astype(np.uint8), np.argsort(-(unit @ self.centres.T), axis=1, kind="stable")[:, :self.probes]

    def decode(self, codes: list[bytes], homes: np.ndarray) -> np.ndarray:
        """Approximate vectors: the centre of each one's list, and what the codebooks have for the rest."""
        numbers = np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), -1)
        return (self.centres[homes] + np.concatenate([book[numbers[:, i]] for i, book in enumerate(self.books)], 1)).astype(np.float32)


def _encoding(index: CodeIndex):
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                codes, lists = index.encode(batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1))
                offsets = pa.array(np.arange(len(batch) + 1) * index.probes, pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([c.tobytes() for c in codes], pa.binary()),
                                                  pa.ListArray.from_arrays(offsets, pa.array(lists.ravel(), pa.int32()))], ["id", "code", "lists"])
    return encoded


def _best(index: CodeIndex, n: int):
    def best(asked: pa.Table, held: pa.Table) -> pa.Table:
        seeds, ids = asked.column("id").to_numpy(), held.column("id").to_numpy()
        if not len(seeds) or not len(ids):
            return pa.table({"seed": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "near": pa.array([], pa.float32())})
        asked_for, there = (index.decode(t.column("code").to_pylist(), t.column("home").to_numpy()) for t in (asked, held))
        near = asked_for @ there.T
        near[seeds[:, None] == ids[None]] = -np.inf
        top = np.argpartition(-near, min(n, len(ids)) - 1, axis=1)[:, :n]
        scores = np.take_along_axis(near, top, 1)
        rows = np.isfinite(scores)
        return pa.table({"seed": np.broadcast_to(seeds[:, None], top.shape)[rows], "id": ids[top[rows]], "near": scores[rows]})
    return best


def _sampled(vectors: DataFrame, n: int) -> DataFrame:
    """hashed, id and vector of the n vectors with the smallest hashes of their ids.

    The last hash is found on ids alone: sorting whole rows would send n vectors of every partition to the driver.
    """
    hashed = F.xxhash64("id")
    last = vectors.select(hashed.alias("hashed")).orderBy("hashed").limit(n).agg(F.max("hashed")).first()[0]
    return vectors.where(hashed <= F.lit(last)).select(hashed.alias("hashed"), "id", "vector")


def nearest_by_codes(vectors: DataFrame, k: int, list_vectors: int = LIST_VECTORS) -> DataFrame:
    """seed, id and exact cosine distance of up to k near neighbours of every row of ``vectors`` (id, vector).

    Vectors have one length and aren't zero; ids are different.  Neighbours are approximate: some of
    the nearest may be missing, but every distance is exact, and equal distances are ordered by id.
    """
    sample = sorted(_sampled(vectors, SAMPLE).collect(), key=lambda r: (r.hashed, r.id))
    form = "seed long, id long, near float"
    if len(sample) < 2:
        return vectors.sparkSession.createDataFrame([], "seed long, id long, distance double")
    total = len(sample) if len(sample) < SAMPLE else vectors.count()
    index = CodeIndex(np.array([r.vector for r in sample], float), max(1, total // list_vectors), k)
    codes = vectors.select("id", "vector").mapInArrow(_encoding(index), "id long, code binary, lists array<int>")

    # Lists differ in size: long ones are compared in several blocks, and so are the vectors that look at them.
    sizes = codes.select(F.posexplode("lists").alias("place", "list")).groupBy("list").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("askers"), F.greatest(F.ceil(F.count_if(F.col("place") == 0) / BLOCK), F.lit(1)).cast("int").alias("blocks"))
    parts = {r["list"]: (r.askers, r.blocks) for r in sizes.collect()}  # a row for each list, of which there are at most SAMPLE
    askers, blocks = (F.element_at(F.create_map(*(F.lit(x) for number, found in parts.items() for x in (number, found[i]))), F.col("list")) for i in (0, 1))
    split = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    home = F.get("lists", F.lit(0))
    asked = codes.select("id", "code", home.alias("home"), F.explode("lists").alias("list")).withColumn("asker", split(askers)).withColumn("block", every(blocks))
    # New names for the columns tell the two sides apart.
    held = codes.select(F.col("id").alias("id"), F.col("code").alias("code"), home.alias("home"), home.alias("list")).withColumn("block", split(blocks)).withColumn("asker", every(askers))
    keys = ["list", "asker", "block"]
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(_best(index, RANKED * k), form)
    place = F.row_number().over(Window.partitionBy("seed").orderBy(F.desc("near"), "id"))
    few = found.withColumn("place", place).where(F.col("place") <= RANKED * k).select("seed", "id")

    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    full = vectors.select("id", "vector", F.sqrt(dot("vector", "vector")).alias("norm"))
    pairs = (few.join(full, "id").join(full.select(F.col("id").alias("seed"), F.col("vector").alias("own"), F.col("norm").alias("own_norm")), "seed")
             .select("seed", "id", (1 - dot("own", "vector") / (F.col("own_norm") * F.col("norm"))).alias("distance")))
    # Rounding makes equal vectors tie.
    exact = F.row_number().over(Window.partitionBy("seed").orderBy(F.round("distance", 12), "id"))
    return pairs.withColumn("place", exact).where(F.col("place") <= k).select("seed", "id", "distance")
