"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node of ``links`` (columns a and b, integers).

    Each step links every node's larger neighbours to its smallest one, then its smaller neighbours to the smallest, until
    nothing changes; the number of steps grows with the logarithm of a component's size. Minima are combined before the
    shuffle, and joins on a hot node are split by adaptive execution. Nodes without links are absent; null ends are dropped.
    """
    def state(edges):
        return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = links.where("a > b").select("a", "b").union(links.where("b > a").select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = edges.distinct().checkpoint()
    before, now = None, state(edges)
    while now != before:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = small.union(lowest.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
