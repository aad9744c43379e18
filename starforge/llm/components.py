"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.storage import stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return (node, component) for every node that has a link; component is its smallest node.

    Every pass links the larger neighbours of a node, then the smaller ones, to the smallest
    neighbour, until each component is a star around its smallest node. The number of passes
    grows with the logarithm of the longest chain. Each pass is stored, so a lost executor
    costs one pass at most. Links with NULL and links of a node to itself are ignored.
    """
    stars = stored(
        links.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
        .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("low"))
        .distinct(),
        "links",
    )
    before = None
    while (now := _signature(stars)) != before:
        before = now
        stars = stored(_smaller_to_smallest(stored(_larger_to_smallest(stars), "stars")), "stars")
    nodes = stars.select("node", F.col("low").alias("component"))
    return nodes.union(nodes.select("component", "component").distinct())


def _signature(links: DataFrame) -> tuple:
    hashes = F.xxhash64("node", "low")
    return tuple(links.agg(F.count("*"), F.sum(hashes % 1_000_000_007), F.bit_xor(hashes)).first())


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    both = links.union(links.select("low", "node")).toDF("node", "other")
    # Stored, so that the join deals both sides anew and can split a node with very many links.
    smallest = stored(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low")), "smallest")
    larger = both.where(F.col("other") > F.col("node"))
    return larger.join(smallest, "node").select(F.col("other").alias("node"), "low").distinct()


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    smallest = stored(links.groupBy("node").agg(F.min("low").alias("smallest")), "smallest")
    moved = links.join(smallest, "node").select(F.col("low").alias("node"), F.col("smallest").alias("low"))
    return moved.where(F.col("node") != F.col("low")).union(smallest).distinct()
