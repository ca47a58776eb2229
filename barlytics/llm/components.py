"""Connected components of a graph given as edges, for graphs of any size.

Alternates two rewrites of the edge table until it no longer changes: every node links its larger
neighbours to the smallest node it knows, then its smaller ones. Both keep the components and end in
stars around each component's smallest node, after a number of passes that grows with the logarithm
of the longest chain. Each pass is a grouped minimum, combined before the shuffle, and a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.storage import stored


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
    smallest = stored(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root")), "component-roots")
    return both.join(smallest, "node").where("other > node").select(F.col("other").alias("high"), F.col("root").alias("low"))


def _link_smaller(edges: DataFrame) -> DataFrame:
    smallest = stored(edges.groupBy("high").agg(F.min("low").alias("root")), "component-roots")
    moved = edges.join(smallest, "high").where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.union(smallest)


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``edges`` (``high`` > ``low``) but each component's smallest, its root."""
    mark = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)")))
    edges, before = stored(edges.distinct(), "component-edges"), None
    while (now := edges.agg(mark).first()[0]) != before:
        larger = stored(_link_larger(edges).distinct(), "component-edges")
        edges, before = stored(_link_smaller(larger).distinct(), "component-edges"), now
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
