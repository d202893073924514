"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _links(edges: DataFrame, high: str, low: str) -> DataFrame:
    return (edges.select(F.greatest(high, low).alias("high"), F.least(high, low).alias("low"))
                 .filter(F.col("high") != F.col("low")).distinct())


def _pull(edges: DataFrame, node: str, neighbour: str) -> DataFrame:
    """Each edge with ``_least``, the smallest neighbour of its ``node``."""
    least = edges.groupBy(F.col(node).alias("_node")).agg(F.min(neighbour).alias("_least"))
    return edges.join(least, F.col(node) == F.col("_node"))


def _numbered(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Every node and link end once, with a ``_number`` that rises in the order of the nodes.

    ``_asked`` tells which ones are in ``nodes``. The nodes are dealt by ranges and sorted within them,
    so numbers that start anew, but higher, in each partition follow that order.
    """
    ends = links.select(F.explode(F.array("high", "low")).alias("node"), F.lit(False).alias("_asked"))
    every = (nodes.select("node", F.lit(True).alias("_asked")).unionByName(ends)
             .groupBy("node").agg(F.max("_asked").alias("_asked")))
    return (every.repartitionByRange("node").sortWithinPartitions("node")
                 .withColumn("_number", F.monotonically_increasing_id()).checkpoint())


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst`` of the same type (either
    direction is enough; loops, repeated edges and null ends are ignored). Rounds alternate two
    steps until nothing changes: every node hands its larger neighbours to its smallest one, then
    its smaller neighbours. Trees of any shape flatten to stars in a number of rounds that grows
    with the logarithm of the longest chain. A node's neighbours are never gathered: only their
    minimum is, and joined back. Each round is checkpointed. The rounds run on numbers in the order of the
    nodes, so long node names are shuffled only before and after them. Output: node, component.
    """
    named = _links(edges.dropna(subset=["src", "dst"]), "src", "dst").checkpoint()
    names = _numbered(nodes, named)
    high, low = (names.select(F.col("node").alias(f"_{c}"), F.col("_number").alias(f"_{c}_number"))
                 for c in ("high", "low"))
    links = (named.join(high, F.col("high") == F.col("_high")).join(low, F.col("low") == F.col("_low"))
             .select(F.col("_high_number").alias("high"), F.col("_low_number").alias("low")).checkpoint())
    mark = None
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"),
                                              F.col("high").alias("low")))
        larger = _links(_pull(both, "high", "low").filter(F.col("low") > F.col("high"))
                        .select("low", F.least("_least", "high").alias("_to")), "low", "_to")
        smaller = _pull(larger, "high", "low")
        links = _links(smaller.select(F.explode(F.array("high", "low")).alias("_from"), "_least"),
                       "_from", "_least").checkpoint()
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")),
                        F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == mark or now[0] == 0:
            break
        mark = now
    least = names.select(F.col("_number").alias("_least"), F.col("node").alias("component"))
    return (names.filter("_asked")
                 .join(links.select(F.col("high").alias("_high"), "low"),
                       F.col("_number") == F.col("_high"), "left")
                 .select("node", F.coalesce("low", "_number").alias("_to"))
                 .join(least, F.col("_to") == F.col("_least")).select("node", "component"))
