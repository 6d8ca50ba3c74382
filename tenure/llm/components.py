"""Connected components of an edge table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of edges (a, b) with the smallest node that it is connected to: (node, root).

    Each round links the neighbours of a node with its smallest neighbour, first those above the node,
    then those below; the paths shrink until every node is linked with its root alone.  Only counts
    reach the driver.  The lowest neighbours are written before each join: beside a written table, adaptive
    execution splits the partition of a node with many neighbours, which it cannot do beside an aggregation.
    """
    a, b = F.least("a", "b"), F.greatest("a", "b")
    edges = edges.where(F.col("a") != F.col("b")).select(a.alias("a"), b.alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint()
        large = both.join(lowest, "u").where(F.col("v") > F.col("u")).select(F.col("m").alias("a"), F.col("v").alias("b")).distinct()
        large = large.checkpoint()
        lowest = large.groupBy("b").agg(F.min("a").alias("m")).checkpoint()
        small = large.join(lowest, "b").select(F.explode(F.array(
            F.struct(F.col("m").alias("a"), F.col("a").alias("b")), F.struct(F.col("m").alias("a"), F.col("b").alias("b")))).alias("e"))
        edges = small.select("e.*").where(F.col("a") != F.col("b")).distinct().checkpoint()
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
                edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
        state = now
