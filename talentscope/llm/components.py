"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentscope.llm.storage import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the edges (columns a, b) with the least node of its component.

    Alternates two steps until nothing changes: each node hands its larger neighbours to its
    least one, then its smaller ones. The number of rounds grows with the logarithm of the
    longest path, and no round holds a component in one task. Returns node and component;
    nodes without an edge to another node are not listed.
    """
    edges, state = checkpointed(_pairs(edges)), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
        either = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = either.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = _pairs(either.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        handed = larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = checkpointed(_pairs(handed.unionByName(smallest.select("a", F.col("least").alias("b")))))


def _pairs(edges: DataFrame) -> DataFrame:
    """Distinct edges between different nodes, from the larger to the smaller."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
