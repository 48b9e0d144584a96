"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.session import checkpoint


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def _larger_to_lowest(edges: DataFrame) -> DataFrame:
    """Tie the larger neighbours of every node to the smallest of its neighbours and itself."""
    both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    lowest = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("lowest"))
    return both.where("root > node").join(lowest, "node").select(F.col("root").alias("node"), F.col("lowest").alias("root")).distinct()


def _smaller_to_lowest(edges: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    others = edges.join(lowest, "node").where("root > lowest").select(F.col("root").alias("node"), F.col("lowest").alias("root"))
    return others.unionByName(lowest.select("node", F.col("lowest").alias("root"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches, for every node but the roots.

    ``edges`` has two columns of ids; direction, repeats and loops don't matter. Both steps run in turn until nothing
    changes, which takes a number of rounds that grows with the logarithm of the longest chain. Every round is
    written to the checkpoint folder; only a count and a checksum reach the driver.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = checkpoint(edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    before, now = None, _state(edges)
    while now != before:
        edges = checkpoint(_smaller_to_lowest(_larger_to_lowest(edges)))
        before, now = now, _state(edges)
    return edges
