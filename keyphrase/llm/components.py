"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyphrase.llm.storage import saved


def least_neighbours(links: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``least``, the smallest node among ``a`` and its neighbours."""
    least = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of the links (a, b) the smallest node it can reach: columns node, root.

    Alternates two steps until nothing changes: each node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows. Every link then points at a root. The number of
    rounds grows with the logarithm of the longest path. Links of a node to itself and repeated
    links do no harm; an empty table gives an empty result.
    """
    links = saved(links.where("a != b").distinct(), "components")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        larger = least_neighbours(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = larger.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        smaller = least_neighbours(down)
        moved = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).union(smaller.select("a", F.col("least").alias("b")))
        links = saved(moved.where("a != b").distinct(), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
