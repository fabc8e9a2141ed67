"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.session import cut_lineage


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of every node to the least of them and the node itself.

    ``large`` links the greater neighbours of every node, else the smaller ones and the node.
    """
    if large:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    others = edges.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least.toDF("a", "b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` of every node in ``edges`` (a, b), the component being its least node.

    Alternates the two star operations until the edges stay the same; the
    number of turns grows with the logarithm of the graph's size.  Only the
    count and a checksum of the edges reach the driver.
    """
    edges = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    before = None
    while True:
        edges = cut_lineage(_star(_star(edges, True).distinct(), False).filter("a > b").distinct())
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b")).distinct()
        before = state
