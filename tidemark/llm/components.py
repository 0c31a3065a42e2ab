"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import saved


def _to_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node (the larger ones, or the smaller ones and itself) to its least neighbour."""
    both = edges.union(edges.select("b", "a")) if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = saved(both.groupBy("a").agg(F.min("b").alias("least")), "components-least").withColumn("least", F.least("a", "least"))
    linked = both.join(least, "a")
    out = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if larger else linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
    return out.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least reachable node) for each node of ``edges`` (a, b).

    Alternates two steps that pull neighbours towards the least node they know
    until nothing changes, which takes a number of rounds that grows with the
    logarithm of the graph's size. Each round is written to the shared folder.
    Nodes without an edge to another node do not appear.
    """
    edges, last = saved(edges.toDF("a", "b").where("a != b").distinct(), "components"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64(F.greatest("a", "b"), F.least("a", "b")))).first()
        if state == last or not state[0]:
            return edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
        last = state
        edges = saved(_to_least(saved(_to_least(edges, larger=True), "components"), larger=False), "components")
