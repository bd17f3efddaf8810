"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .skew import spread_join


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Map each linked node to the smallest node it can reach, as (node, root); roots have no row.

    Alternates two rewirings until nothing changes: neighbours larger than a
    node move to the smallest node around it, then smaller neighbours do. Both
    keep components intact and their number grows with the logarithm of the
    longest path, so chains of any length come back whole. Links with a null
    end and links of a node to itself are ignored.
    """
    edges = links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).filter(
        F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") != F.col("v"))).distinct()
    edges, seen = cut_lineage(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state
        smallest = edges.groupBy("v").agg(F.min("u").alias("u")).select("v").join(
            edges.groupBy(F.col("u").alias("v")).agg(F.min("v").alias("m")), "v", "left")
        large = cut_lineage(spread_join(edges, smallest, "v", F.hash("u")).select(
            "u", F.coalesce("m", "v").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = spread_join(large, lowest, "u", F.hash("v")).filter(F.col("v") != F.col("m")).select(
            F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut_lineage(moved.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct())
