"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.llm.scratch import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node of `edges` (a, b): node and component, the smallest node that it is connected with.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest of them and itself.
    Each step is a join with an aggregate, so a node with very many neighbours
    is no single task's work.
    """
    edges = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before, state = None, _state(edges)
    while state != before:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b")
        edges = stored(smaller.unionAll(least.select("a", F.col("least").alias("b"))).distinct(), "edges")
        before, state = state, _state(edges)
    links = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return links.unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
