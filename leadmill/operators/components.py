"""Connected components of a graph held in a DataFrame of links.

Alternates two steps, each a map-side combined minimum and a join, until the
links form stars: every node points at the smallest node it can reach. No
node's links are ever gathered in one place, so a node with a third of all
links only makes a skewed join, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.session import checkpoint_root


def _toward_minimum(links: DataFrame, include_self: bool) -> DataFrame:
    """For links ``(node, other)``: link each ``other``, and optionally the
    node itself, to the smallest of the node and its neighbours."""
    lowest = links.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    moved = links.join(lowest, "node").select(F.col("other").alias("a"), F.col("low").alias("b"))
    if include_self:
        moved = moved.union(lowest.select("node", "low"))
    return moved.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every linked node.

    Links with a null end or from a node to itself are ignored. Each round is
    checkpointed to shared storage.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
             .filter(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("a") != F.col("b")))
             .distinct().checkpoint())
    seen = None
    while True:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            edges.select(F.col("b"), F.col("a")))
        # Neighbours above a node move to its minimum, then those below it.
        lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
        large = (both.filter("other > node").join(lowest, "node")
                 .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
        edges = _toward_minimum(large, include_self=True).checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
