"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessitura.llm.scratch import Scratch


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Links the larger (or the smaller) neighbours of each node to its smallest neighbour."""
    swapped = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = edges.unionByName(swapped) if larger else edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    centre = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    if larger:
        moved = around.where("b > a").join(centre, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = around.join(centre, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            centre.select("a", F.col("m").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest node that can be reached from each linked node: columns ``node``, ``root``.

    ``edges`` has two columns of one type that can be ordered; nodes without a link, and the
    smallest node of each component, have no row.  Alternates two steps that hang neighbours under the smallest node
    near them until nothing changes, which takes about as many turns as the logarithm of the
    number of nodes.  Every turn is written to the shared folder.
    """
    now = scratch.save(edges.toDF("a", "b").where("a != b").distinct())
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state[0] == 0 or state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen, before = state, now
        now = scratch.save(_stars(_stars(before, larger=True), larger=False))
        scratch.drop(before)
