"""Connected components of very large graphs, as iterated DataFrame joins.

Two alternating star steps (Kiveris et al., "Connected Components in MapReduce
and Beyond"): the large-star step links every larger neighbour of a node to the
node's smallest neighbour, the small-star step does so with the smaller ones.
Distances to the smallest node of a component halve about every round, so a
chain of thousands of nodes takes a dozen rounds.  Rounds go on until no link
changes; there is no limit on their number.

Every step is a grouped minimum (combined before the shuffle) and a join back
on the node, which adaptive execution splits where one node has very many
links.  Links are checkpointed to ``spark.checkpoint.dir`` each round, so a
lost executor never costs more than one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(links: DataFrame) -> tuple:
    """The number of links and a checksum over them: equal when no link changed."""
    row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")),
                    F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
    return tuple(row)


def _downwards(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node ``u`` to its smaller node ``v``."""
    return links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")) \
        .where(F.col("u") != F.col("v")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")) \
        .select("u", F.least("u", "m").alias("m"))
    return both.where(F.col("v") > F.col("u")).join(least, "u") \
        .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    others = links.join(least, "u").where(F.col("v") != F.col("m")) \
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def linked_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node with a link; component is its smallest node.

    ``links`` holds pairs of nodes of one orderable type; repeated pairs, pairs
    in both directions, a node linked to itself and NULLs are allowed (the last
    two link nothing).  Nodes without a link to another node are left out.
    """
    current = _downwards(links.select(F.col(a).alias("u"), F.col(b).alias("v"))
                         .where(F.col("u").isNotNull() & F.col("v").isNotNull())).checkpoint()
    state = _state(current)
    while state[0]:
        current = _small_star(_large_star(current)).checkpoint()
        previous, state = state, _state(current)
        if state == previous:
            break
    tops = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(tops)


def connected_components(edges: DataFrame, node: str, other: str) -> DataFrame:
    """(node, component) where component is the smallest node id linked to it.

    ``edges`` holds (node, other) pairs; ``other`` values only link nodes.  The
    nodes of one ``other`` value are linked through the smallest of them, so a
    value shared by many nodes never makes pairs.
    """
    pairs = edges.select(F.col(node).alias("n"), F.col(other).alias("o")) \
        .where(F.col("n").isNotNull()).distinct()
    hubs = pairs.where(F.col("o").isNotNull()).groupBy("o").agg(F.min("n").alias("hub"))
    found = linked_components(pairs.join(hubs, "o"), "n", "hub")
    return pairs.select("n").distinct() \
        .join(found, F.col("n") == F.col("node"), "left") \
        .select(F.col("n").alias(node), F.coalesce("component", "n").alias("component"))
