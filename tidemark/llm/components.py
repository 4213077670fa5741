"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import saved


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node among it and them."""
    if larger_only:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = around.groupBy("a").agg(F.min("b").alias("low"))
    smallest = smallest.select("a", F.least("a", "low").alias("low"))
    joined = around.join(smallest, "a")
    if larger_only:
        found = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        found = joined.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            smallest.select("a", F.col("low").alias("b"))
        )
    return found.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node.

    ``edges`` has two orderable columns ``a`` and ``b``; repeated rows, either direction and loops are
    fine. Returns ``node`` and ``component``, without nodes that have no other neighbour. Rounds of local
    re-linking turn each component into a star around its smallest node; their number grows with the
    logarithm of the longest path, and no node's neighbours have to meet in one task.
    """
    edges = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        edges = saved(_towards_smallest(_towards_smallest(edges, True), False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = now
