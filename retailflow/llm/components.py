"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.columns import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b), both bigint; the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Each round
    reads and writes a table in the shared folder; the number of rounds grows with
    the logarithm of the longest chain.
    """
    def star(both: DataFrame, keep: str) -> DataFrame:
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        return both.join(least, "a").where(keep).select(F.col("b").alias("a"), F.col("least").alias("b"))

    both_ways = lambda e: e.union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    mark = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    edges = stored(edges.select("a", "b").where("a != b").distinct(), "links")
    before = None
    while (now := mark(edges)) != before:
        before = now
        large = star(both_ways(edges), "b > a").where("a != b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        joined = down.join(least, "a")
        edges = stored(joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .union(least.select("a", F.col("least").alias("b"))).where("a != b").distinct(), "links")
    pairs = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return pairs.union(edges.select("b", "b")).distinct()
