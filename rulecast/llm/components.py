"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulecast.llm.tables import staged
from rulecast.session import remove


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of `edges` (a, b) can reach.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node next to it. All
    components shrink to stars in a number of rounds that grows with the
    logarithm of their size. Returns node, component; no edges, no rows.
    """
    made: list[str] = []
    pair = lambda low, high: F.struct(F.col(low).alias("a"), F.col(high).alias("b"))
    stars = staged(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges", made)
    before = None
    while before != (now := stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()):
        before = now
        both = stars.select(F.explode(F.array(pair("a", "b"), pair("b", "a"))).alias("e")).select("e.*")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = staged(both.where("b > a").join(least, "a").select(F.col("low").alias("a"), "b").distinct(), "edges", made)
        least = large.groupBy("b").agg(F.min("a").alias("low"))
        small = large.join(least, "b").select(F.explode(F.array(pair("low", "a"), pair("low", "b"))).alias("e")).select("e.*")
        stars = staged(small.where("a != b").distinct(), "edges", made)
        remove(edges.sparkSession, made[:-1])
        del made[:-1]
    roots = stars.select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node"))
    return stars.select(F.col("b").alias("node"), F.col("a").alias("component")).union(roots)
