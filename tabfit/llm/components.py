"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.llm.staging import stored


def _starred(edges: DataFrame, larger: bool) -> DataFrame:
    """One contraction step on edges (a, b) with a > b.

    Every node links the neighbours on one side of it to its smallest neighbour: the larger ones
    in a large step, the smaller ones and itself in a small step. Components stay the same.
    """
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = both.groupBy("a").agg(F.min("b").alias("low"))
    pairs = both.join(least, "a")
    root = F.least("a", "low")
    if larger:
        links = pairs.where("b > a").select(F.col("b").alias("a"), root.alias("b"))
    else:
        links = pairs.where("b <> low").select(F.col("b").alias("a"), root.alias("b")).union(least.select("a", F.col("low").alias("b")))
    return links.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for each node of ``edges`` (columns a, b) except the roots.

    ``root`` is the smallest node of the component. Large and small steps alternate until no edge
    changes; each leaves at most as many edges as there were, and the table is written each time.
    A node with very many edges is joined to a single row, so Spark can split it over tasks.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-edges")
    state = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = seen
        edges = stored(_starred(_starred(edges, larger=True), larger=False), "component-edges")
