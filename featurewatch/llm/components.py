"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurewatch.workspace import stored


def _point(edges: DataFrame) -> DataFrame:
    """Replace each node's neighbours' links by links to the smallest of them.

    Smallest neighbours come from an aggregation joined back to the links, so a node
    with very many neighbours is spread over tasks.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    larger = both.join(least, "a").where(F.col("b") > F.col("a"))
    edges = larger.select(F.col("b").alias("a"), F.least("least", "a").alias("b")).distinct()
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    linked = edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return linked.where(F.col("a") != F.col("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``edges(a, b)``; a component is named by its smallest node.

    Links are contracted towards the smallest node until they stay the same. Each
    round is stored in the shared folder. Nodes without links have no row.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        edges = stored(_point(edges), "links")
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
