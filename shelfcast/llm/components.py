"""Connected components of a link table, without gathering any component.

Links are rewritten until each component is a star around its smallest node.
In one step every node hands its larger neighbours to the smallest node it
knows, then its smaller neighbours. Both halves are an aggregate and a join,
so the links of one busy node are spread over tasks, and the number of steps
grows with the logarithm of a component's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.sources import storage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)`` that has another neighbour.

    The component is its smallest node. Links may repeat and point either way;
    a link with a NULL end, or from a node to itself, links nothing.
    """
    edges = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    edges = storage.checkpointed(edges.where("a < b AND isnotnull(a) AND isnotnull(b)").distinct())
    before, state = None, _state(edges)
    while state != before:
        edges = storage.checkpointed(_smaller_to_smallest(_larger_to_smallest(edges)))
        before, state = state, _state(edges)
    centres = edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(centres)


def _state(edges: DataFrame) -> tuple:
    """Count and checksum, to see whether a step changed anything."""
    checksum = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), checksum).first())


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    ends = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
        edges.select(F.col("b").alias("node"), F.col("a").alias("other"))
    )
    lowest = ends.groupBy("node").agg(F.min("other").alias("low"))
    lowest = lowest.select(F.col("node").alias("a"), F.least("node", "low").alias("low"))
    return edges.join(lowest, "a").select(F.col("low").alias("a"), "b").distinct()


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("b").agg(F.min("a").alias("low"))
    moved = edges.join(lowest, "b").where("a > low").select(F.col("low").alias("a"), F.col("a").alias("b"))
    return moved.union(lowest.select(F.col("low").alias("a"), "b")).distinct()
