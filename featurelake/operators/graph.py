"""Connected components with DataFrame joins.

Every round hangs the neighbours of each node on the smallest one among them:
first the greater neighbours, then the smaller ones with the node itself. A
chain's length shrinks by a factor each time, so a chain of a million nodes
takes some twenty rounds, not a million. Smallest neighbours are partial
``min`` aggregates and the joins are plain, so Spark can split a node that a
large share of all edges meet in. Each round is checkpointed to the shared
folder; a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node in ``edges``: the smallest node it
    is linked to. Both columns hold non-NULL ids of one type; repeated edges,
    edges of a node with itself and an empty table are fine."""
    edges = edges.select(left, right).distinct().checkpoint()  # read twice below
    nodes = edges.select(F.explode(F.array(left, right)).alias("node")).distinct()
    links = (edges.where(F.col(left) != F.col(right))
             .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other")).distinct().checkpoint())
    before = None
    while before != (now := _digest(links)):
        before = now
        links = _hang_smaller(_hang_greater(links)).checkpoint()
    return nodes.join(links, "node", "left").select("node", F.coalesce("other", "node").alias("component"))


def _digest(links: DataFrame) -> tuple:
    """Tells two sets of links apart."""
    half = F.xxhash64("node", "other")
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(half), F.sum(half % 1_000_003)).first())


def _hang_greater(links: DataFrame) -> DataFrame:
    """Each node's greater neighbours linked to the smallest of its neighbours and itself."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.where(F.col("other") > F.col("node")).join(least, "node")
            .select(F.col("other").alias("node"), F.least("least", "node").alias("other")).distinct())


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours linked to the smallest of them."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    moved = links.join(least, "node").where(F.col("other") != F.col("least")).select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.unionByName(least.withColumnRenamed("least", "other")).distinct()


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``left``, ``component`` and the component's numbers of nodes on either
    side (``component_lefts``, ``component_rights``), for every left node of
    (left, right) pairs without NULLs. The component is the smallest left node
    that is reached through shared right nodes.

    Each right node stands for its smallest left neighbour, so the graph to
    solve has left nodes only.
    """
    pairs = edges.select(left, right).distinct().checkpoint()
    hubs = pairs.groupBy(right).agg(F.min(left).alias("hub"))
    nodes = connected_components(pairs.join(hubs, right).select(left, "hub"), left, "hub").checkpoint()
    lefts = nodes.groupBy("component").agg(F.count(F.lit(1)).alias("component_lefts"))
    rights = (hubs.join(nodes, F.col("hub") == F.col("node")).groupBy("component")
              .agg(F.count(F.lit(1)).alias("component_rights")))
    return nodes.withColumnRenamed("node", left).join(lefts.join(rights, "component"), "component").select(
        left, "component", "component_lefts", "component_rights")
