"""Connected components of large graphs by alternating star steps.

Each round rewires edges towards smaller ids: first every node hands its larger
neighbours to its smallest neighbour (large star), then every node joins itself
and its smaller neighbours to the smallest of them (small star). The edges end
as one star per component, around its smallest id, after a number of rounds
that grows with the logarithm of the longest chain.

A step is an aggregation (smallest neighbour per node, combined before the
shuffle) and a join back to the edges, which adaptive execution splits where
one node has very many neighbours. No neighbour list is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adega.session import pin


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    around = both.withColumnsRenamed({"high": "node", "low": "other"})
    least = around.groupBy("node").agg(F.min("other").alias("least"))
    wired = around.join(least, "node").where(F.col("other") > F.col("node"))
    return wired.select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    wired = edges.join(least, "high").where(F.col("low") > F.col("least"))
    rewired = wired.select(F.col("low").alias("high"), F.col("least").alias("low"))
    return rewired.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def link_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of ``links`` that has a link to another node.

    ``links`` holds pairs of node ids of one type, in any order, repeated or
    not; pairs with a null are ignored. ``component`` is the smallest id that a node reaches.
    """
    linked = links.where(F.col(a) != F.col(b))
    edges = pin(linked.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    digest = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == digest or not state[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        digest = state
        edges = pin(_small_star(_large_star(edges)))


def connected_components(nodes: DataFrame, links: DataFrame, node: str, attribute: str) -> DataFrame:
    """``(node, component)``: the smallest node id among those linked by shared attribute values.

    ``nodes`` lists every node (one column ``node``); ``links`` holds
    ``(node, attribute)`` pairs. A node without links is its own component.
    Nodes that share a value are linked to the smallest of them, so a value
    shared by many nodes adds one link per node.
    """
    pairs = links.select(node, attribute).where(F.col(attribute).isNotNull()).distinct()
    hubs = pairs.groupBy(attribute).agg(F.min(node).alias("_hub"))
    found = link_components(pairs.join(hubs, attribute), node, "_hub").withColumnRenamed("node", node)
    every = nodes.select(node).distinct()
    return every.join(found, node, "left").select(node, F.coalesce("component", node).alias("component"))
