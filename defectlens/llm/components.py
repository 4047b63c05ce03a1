"""Connected components of a table of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.llm.common import settled


def connected_components(links: DataFrame) -> DataFrame:
    """Links (a, b; long) -> node, component: the smallest node that can be reached. Null and self links are left out.

    Every step only takes minima of neighbours, by grouping and joining, so no component is gathered
    in one task. The number of steps grows with the logarithm of the longest chain.
    """
    edges = _settle(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).where("a is not null and b is not null and a != b"))
    mark = None
    while mark != (new := _mark(edges)):
        mark = new
        both = edges.unionByName(edges.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        edges = _star(both, both.groupBy("node").agg(F.min("parent").alias("least")), "parent > node")
        edges = _settle(_star(edges, edges.groupBy("node").agg(F.min("parent").alias("least")), "true"))
    return edges.select("node", F.col("parent").alias("component")).unionByName(
        edges.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    )


def _star(edges: DataFrame, least: DataFrame, which: str) -> DataFrame:
    """Ties the chosen neighbours of each node, and for all of them the node too, to the least of them."""
    joined = edges.join(least.withColumn("least", F.least("node", "least")), "node")
    moved = joined.where(which).select(F.col("parent").alias("node"), F.col("least").alias("parent"))
    if which == "true":
        moved = moved.unionByName(joined.select("node", F.col("least").alias("parent")))
    return moved.where("node != parent").distinct()


def _settle(edges: DataFrame) -> DataFrame:
    return settled(edges.distinct())


def _mark(edges: DataFrame):
    """Changes whenever the set of edges changes."""
    hashes = F.pmod(F.xxhash64("node", "parent"), F.lit(2**40))
    return edges.agg(F.count(F.lit(1)), F.sum(hashes.cast("decimal(38,0)"))).first()
