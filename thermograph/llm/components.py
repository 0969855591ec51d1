"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.session import materialize


def _to_lowest(neighbours: DataFrame) -> DataFrame:
    """Add to each row (node, other) the lowest among the node and all its others."""
    lowest = neighbours.groupBy("node").agg(F.min("other").alias("lowest"))
    return neighbours.join(lowest, "node").withColumn("lowest", F.least("node", "lowest"))


def _as_links(rows: DataFrame, one: str, other: str) -> DataFrame:
    """Links between two different nodes, the higher as a and the lower as b."""
    return rows.where(F.col(one) != F.col(other)).select(
        F.greatest(one, other).alias("a"), F.least(one, other).alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node, named by its lowest node: (node, component).

    ``links`` has the columns a and b. Every step links neighbours to the
    lowest node around them, first the higher ones, then the lower ones and
    the node itself, until each component is a star around its lowest node.
    The number of steps grows with the logarithm of the longest path. Each
    step is written to the shared folder, so lost executors cost one step.
    """
    edges = materialize(_as_links(links, "a", "b").distinct(), "links")
    state = None
    while True:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
        edges = _as_links(_to_lowest(both).where("other > node"), "other", "lowest").distinct()
        lower = _to_lowest(edges.select(F.col("a").alias("node"), F.col("b").alias("other")))
        edges = materialize(
            _as_links(lower, "other", "lowest").union(_as_links(lower, "node", "lowest")).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
