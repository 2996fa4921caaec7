"""Linking all vectors of a label whose cosine similarity reaches a threshold: an exact range join in a metric space.

For vectors of length one, the distance d follows from the cosine, and the triangle inequality holds.  Each label is
divided among pivots, vectors chosen by hash: a vector's cell is that of its nearest pivot.  A pair closer than the range r is found in one place:

* Vectors within r/2 of their pivot (a cell's core) are all linked with each other.  They are counted, not compared,
  so large groups of near copies cost no more than other vectors.
* A vector outside the core is compared with a core if it is within 3r/2 of its pivot.
* Two vectors outside cores meet in the cell with the smaller number.  A vector is copied there if its distances to the two
  pivots differ by no more than 2r, and it is within r of the plane half-way between them.

Cells are compared independently, and large ones in pairs of blocks, so every task has a bounded number of vectors.
Tasks return counts and the links of a spanning forest instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessitura.llm.components import connected_components
from tessitura.llm.scratch import Scratch
from tessitura.llm.vectors import matrix, of_one_length, usable

SIMILARITY = 0.98
#: A cell has about so many different vectors, or more where that would take more than about MOST_PIVOTS pivots.
CELL_VECTORS, MOST_PIVOTS = 2000, 2000
#: Cells are compared in blocks of about so many vectors.
BLOCK_VECTORS = 2000
#: Rounding errors of distances are far smaller.
SLACK = 1e-7
#: What a vector is to a cell.
CORE, HOME, GUEST, RING = range(4)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def apart(pivots: np.ndarray, distance: float) -> np.ndarray:
    """The pivots without those within a distance of an earlier one that is kept."""
    kept = np.ones(len(pivots), bool)
    for i in range(len(pivots)):
        if kept[i]:
            kept[i + 1:] &= np.linalg.norm(pivots[i + 1:] - pivots[i], axis=1) > distance
    return pivots[kept]


def places(units: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, cells and roles: where each vector is compared, or counted with a core."""
    distances = np.sqrt(np.maximum(2 - 2 * units @ pivots.T, 0))
    home, rows = distances.argmin(1), np.arange(len(units))
    nearest = distances[rows, home]
    core = nearest <= reach / 2 - SLACK
    ring = (distances <= 1.5 * reach + SLACK) & ~core[:, None]
    # (d_cell^2 - d_home^2) / (2 * distance of the pivots) is how far a vector is from the plane between two pivots.
    between = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    guest = ((distances - nearest[:, None] <= 2 * reach + SLACK)
             & (distances ** 2 - nearest[:, None] ** 2 <= 2 * between[home] * reach + SLACK)
             & (np.arange(len(pivots)) < home[:, None]) & ~core[:, None])
    found = [(rows, home, np.where(core, CORE, HOME)), (*np.nonzero(guest), GUEST), (*np.nonzero(ring), RING)]
    return tuple(np.concatenate(x) for x in zip(*((r, c, np.broadcast_to(role, len(r))) for r, c, role in found)))


def _placed(pivots: dict[int | None, np.ndarray], reach: float):
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            units, labels = _unit(matrix(batch.column("v"))), np.array(batch.column("label").to_pylist(), object)
            for label in sorted(set(labels)):
                own = np.flatnonzero(labels == label)
                for part in np.array_split(own, -(-len(own) // 500)):
                    rows, cells, roles = places(units[part], pivots[label], reach) if label in pivots else (np.arange(len(part)), np.zeros(len(part), int), np.full(len(part), HOME))
                    taken = batch.take(pa.array(part[rows]))
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * units.shape[1], pa.int32()), pa.array(units[part[rows]].ravel()))
                    yield pa.RecordBatch.from_arrays([taken.column("node"), taken.column("n"), taken.column("label"), pa.array(cells, pa.int32()), pa.array(roles, pa.int32()), lists],
                                                     ["node", "n", "label", "cell", "role", "v"])
    return placed


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a matrix of links a row that it is connected with, -1 for those without a link."""
    left, right = np.full(linked.shape[0], -1), np.full(linked.shape[1], -1)
    for seed in np.flatnonzero(linked.any(1)):
        front = np.array([seed]) if left[seed] < 0 else np.zeros(0, int)
        while len(front):
            left[front] = seed
            columns = np.flatnonzero(linked[front].any(0) & (right < 0))
            right[columns] = seed
            front = np.flatnonzero(linked[:, columns].any(1) & (left < 0))
    return left, right


def _linked(similarity: float):
    """Compares the two blocks of a group; returns node, links in these blocks and a node it is connected with."""
    def linked(group: pa.Table) -> pa.Table:
        first = group.column("block").to_numpy() == group.column("first")[0].as_py()
        nodes, n, v = group.column("node").to_numpy(), group.column("n").to_numpy(), matrix(group.column("v"))
        same = group.column("first")[0].as_py() == group.column("second")[0].as_py()
        a, b = np.flatnonzero(first), np.flatnonzero(first if same else ~first)
        near = v[a] @ v[b].T >= similarity
        if same:
            np.fill_diagonal(near, False)
        left, right = spanning_links(near)
        counts = [(a, near @ n[b], left)] + ([] if same else [(b, n[a] @ near, right)])
        # Within one block, links seen from rows and from columns connect different nodes.
        counts += [(b, np.zeros(len(b), np.int64), right)] if same else []
        out = [(nodes[x[root >= 0]], links[root >= 0], nodes[a[root[root >= 0]]]) for x, links, root in counts]
        return pa.table([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*out)], names=["node", "links", "other"])
    return linked


def _links(different: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """node, links (copies of other nodes) and other (a connected node) of the different vectors that have links."""
    reach = float(np.sqrt(2 - 2 * similarity))
    cell_vectors = max(CELL_VECTORS, different.count() // MOST_PIVOTS)
    chosen: dict[int, list] = {}
    for label, v in different.where(F.pmod(F.xxhash64("node", "v"), F.lit(cell_vectors)) == 0).orderBy("node").select("label", "v").collect():
        chosen.setdefault(label, []).append(v)
    pivots = {label: apart(_unit(np.array(vs)), 2 * reach + SLACK) for label, vs in chosen.items()}
    placed = scratch.save(different.mapInArrow(_placed(pivots, reach), different.select("node", "n", "label").schema.add("cell", "integer").add("role", "integer").add("v", different.schema["v"].dataType)))

    sizes = placed.groupBy("label", "cell").agg(
        F.min(F.when(F.col("role") == CORE, F.col("node"))).alias("first_core"), F.sum(F.when(F.col("role") == CORE, F.col("n"))).alias("in_core"),
        *(F.ceil(F.count_if(F.col("role") == role) / BLOCK_VECTORS).cast("int").alias(name) for role, name in enumerate(["core_blocks", "home_blocks", "guest_blocks", "ring_blocks"])))
    rows = placed.join(scratch.save(sizes), ["label", "cell"])
    core = (rows.where((F.col("role") == CORE) & (F.col("in_core") > F.col("n")))
            .select("node", (F.col("in_core") - F.col("n")).alias("links"), F.col("first_core").alias("other")))
    # Blocks are numbered core, ring, home, guest; a core meets its ring, and home vectors meet each other and guests.
    names, start = {CORE: "core_blocks", RING: "ring_blocks", HOME: "home_blocks", GUEST: "guest_blocks"}, F.lit(0)
    block, starts = F.lit(None), {}
    for role, name in names.items():
        starts[role] = start
        block = F.when(F.col("role") == role, start + F.pmod(F.xxhash64("node"), F.col(name)).cast("int")).otherwise(block)
        start = start + F.col(name)

    def upto(a, b):  # the numbers from a to before b
        return F.when(a < b, F.sequence(a, b - 1)).otherwise(F.array().cast("array<int>"))

    def before(blocks):
        return F.transform(blocks, lambda x: F.struct(x.cast("int").alias("first"), F.col("block").alias("second")))

    def behind(blocks):
        return F.transform(blocks, lambda x: F.struct(F.col("block").alias("first"), x.cast("int").alias("second")))

    met = (F.when(F.col("role") == CORE, behind(upto(starts[RING], starts[HOME])))
           .when(F.col("role") == RING, before(upto(starts[CORE], starts[RING])))
           .when(F.col("role") == GUEST, before(upto(starts[HOME], starts[GUEST])))
           .otherwise(F.concat(before(upto(starts[HOME], F.col("block"))), behind(upto(F.col("block"), start)))))
    compared = (rows.withColumn("block", block.cast("int")).select("node", "n", "v", "label", "cell", "block", F.explode(met).alias("pair"))
                .select("node", "n", "v", "label", "cell", "block", "pair.*").repartition("label", "cell", "first", "second")  # not only by cell
                .groupBy("label", "cell", "first", "second").applyInArrow(_linked(similarity), "node long, links long, other long"))
    return scratch.save(compared.unionByName(core))


def link_near_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """vec_id, n_links and component_id of every row of ``vectors``, which has vec_id, embedding and label.

    Rows are linked if their labels are equal and their vectors' cosine is at least ``similarity``;
    component_id is the smallest vec_id that links lead to.  Vectors that are null, empty or zero, or hold null or non-finite components,
    and rows without a label have no links.  Shorter vectors are filled up with zeros.  Repeated
    rows are linked with each other.  vec_ids are expected to differ between different vectors;
    those that share one have the links of all of them.
    """
    scratch = Scratch(vectors.sparkSession)
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v"))
    compared = F.col("label").isNotNull() & usable(F.col("v")) & F.coalesce(F.exists("v", lambda x: x != 0), F.lit(False))
    good = of_one_length(rows.where(compared), "v")
    different = scratch.save(good.groupBy("label", "v").agg(F.min("vec_id").alias("node"), F.count("*").alias("n")))
    links = _links(different, similarity, scratch)
    roots = connected_components(links.select("node", "other"), scratch).toDF("node", "root")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = (different.join(counts, "node", "left").where("links is not null or n > 1").join(roots, "node", "left")
             .select(F.col("label"), F.col("v"), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("root", "node").alias("component_id")))
    linked = good.join(found, ["label", "v"], "left")
    return linked.unionByName(rows.where(~compared), allowMissingColumns=True).select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its links and group; the vector with the smallest vec_id of each group is kept."""
    found = link_near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
