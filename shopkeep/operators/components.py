"""Connected components by alternating star contraction.

Every round replaces the edges of each node by edges to the smallest node in
its neighbourhood, first for the larger neighbours and then for the smaller
ones.  Long chains shorten by a constant factor per round, so even a chain
through the whole graph settles after a number of rounds that grows with the
logarithm of its length.  There is no limit on rounds: the loop ends when the
edges no longer change.

A hub with millions of neighbours is one key of a partial aggregation and of
a join; its neighbours are never paired with each other.  Adaptive execution can
split that join because the aggregate is checkpointed first: joined directly, it
would hold the edges in its own partitioning.  Edges are checkpointed every round, so lineage stays short
and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkeep.session import cut_lineage


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = cut_lineage(both.groupBy("u").agg(F.min("v").alias("low")))
    return (both.where("v > u").join(lowest, "u")
            .select(F.col("v").alias("u"), F.least("u", "low").alias("v")))


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = cut_lineage(edges.groupBy("u").agg(F.min("v").alias("low")))
    moved = edges.join(lowest, "u").where("v > low").select(F.col("v").alias("u"),
                                                            F.col("low").alias("v"))
    return moved.union(lowest.select("u", F.col("low").alias("v"))).distinct()


def linked_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node that ``edges`` links to another.

    ``component`` is the smallest node reachable.  Edges with a null end and
    loops are ignored, so a node without any other edge has no row.
    """
    edges = cut_lineage(edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
                        .where(F.col(left).isNotNull() & F.col(right).isNotNull())
                        .where("u > v").distinct())
    state = None
    while True:
        found = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
        if found == state or found.n == 0:
            break
        state = found
        edges = cut_lineage(_smaller_to_smallest(_larger_to_smallest(edges)))
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(edges.select("v", "v").distinct()))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``left, component`` for the left nodes of a bipartite graph.

    Left nodes (e.g. stock codes) are linked when they share a right node
    (e.g. an invoice); each right node links its left nodes to the smallest
    of them, never to one another.
    """
    edges = cut_lineage(edges.select(F.col(left).alias("l"), F.col(right).alias("r"))
                        .where(F.col("l").isNotNull() & F.col("r").isNotNull()).distinct())
    lowest = cut_lineage(edges.groupBy("r").agg(F.min("l").alias("low")))
    found = linked_components(edges.join(lowest, "r"), "l", "low")
    return (edges.select("l").distinct().join(found, F.col("l") == F.col("node"), "left")
            .select(F.col("l").alias(left), F.coalesce("component", "l").alias("component")))
