"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsync.session import state_root


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for all but those smallest.

    ``edges`` has two columns of one type; their names don't matter, nulls are left out. Every
    round links each node's larger, then its smaller neighbours to the smallest one, which at least
    halves long chains; it ends when all nodes hang on the smallest of their component. Neighbours are
    never gathered, so a node may have any number of them.
    """
    state_root(edges.sparkSession)
    pairs = edges.toDF("a", "b").where("a <> b")
    edges = pairs.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    edges = edges.distinct().checkpoint()
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("other").alias("node"),
                                              F.col("node").alias("other")))
        large = (both.join(_lowest(both), "node").where("other > node")
                 .select(F.col("other").alias("node"), F.least("node", "low").alias("other"))
                 .distinct())
        low = large.join(_lowest(large), "node")
        edges = (low.select("node", F.col("low").alias("other"))
                 .unionByName(low.select(F.col("other").alias("node"), F.col("low").alias("other")))
                 .where("node <> other").distinct().checkpoint())
    return edges.select("node", F.col("other").alias("component"))


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has one edge, to a node that is nobody's larger neighbour."""
    ends = edges.select("node", F.lit(1).alias("up")).unionByName(
        edges.select(F.col("other").alias("node"), F.lit(0).alias("up")))
    counts = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("low"))
    return counts.where("up > 1 OR (up = 1 AND low = 0)").isEmpty()
