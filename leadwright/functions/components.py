"""Connected components of a graph given as a table of links.

Links are rewired until every node points straight at the smallest node of its
component. Two kinds of steps take turns: a node hands its larger neighbours to
the smallest one it knows, then its smaller ones. Each step is a grouped minimum
and a join, so a node with millions of neighbours is never gathered in one task,
and the number of steps grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .materialize import materialize


def _rewired(links: DataFrame, smaller: bool) -> DataFrame:
    """Point neighbours at each node's smallest one: those larger than the node, or the others."""
    down = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("neighbour"))
    if not smaller:
        down = down.unionByName(down.select(F.col("node").alias("neighbour"), F.col("neighbour").alias("node")))
    least = down.groupBy("node").agg(F.min("neighbour").alias("least"))
    least = least.withColumn("least", F.least("node", "least"))
    if smaller:
        moved = down.join(least, "node").select(F.col("neighbour").alias("a"), F.col("least").alias("b"))
        moved = moved.unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    else:
        moved = down.where(F.col("neighbour") > F.col("node")).join(least, "node")
        moved = moved.select(F.col("neighbour").alias("a"), F.col("least").alias("b"))
    return moved.where(F.col("a") != F.col("b")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), digest).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; ``component`` is its smallest node.

    Nodes may be of any type that has an order. Repeated links, both directions
    of a link and NULLs are fine; links of a node to itself give it no row.
    """
    current = materialize(links.where(F.col("a") != F.col("b")).select("a", "b").distinct())
    before = None
    while (now := _fingerprint(current)) != before:
        before = now
        current = materialize(_rewired(_rewired(current, smaller=False), smaller=True))
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.unionByName(roots)
