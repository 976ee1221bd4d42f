"""Connected components of a large graph given as an edge table.

Alternates two steps until nothing changes: every node links its larger
neighbours to its smallest neighbour, then every node links its smaller neighbours
and itself to the smallest of them.  Paths shrink to stars around the smallest node
of each component in a number of rounds that grows with the logarithm of its size.
Each step is an aggregate that combines before the shuffle and one join; no node's
neighbours are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickvault.llm.columns import stored


def components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) to one row (node, root) per node, root the smallest node it is linked to.

    Nodes without an edge to another node have no row.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.distinct())
    state = None
    while (now := _summary(links)) != state:
        state = now
        links = stored(_to_smallest_of_smaller(_larger_to_smallest(links)))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _summary(links: DataFrame) -> tuple:
    """Order-free fingerprint of a link table."""
    mixed = (F.bit_xor(F.xxhash64(F.lit(seed), "a", "b")) for seed in (1, 2))
    return tuple(links.agg(F.count(F.lit(1)), *mixed).first())


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """(a > b) links: for each node, its larger neighbours to the smallest among itself and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    larger = links.select(F.col("b").alias("a"), F.col("a").alias("larger"))
    return larger.join(smallest, "a").select(F.col("larger").alias("a"), F.col("root").alias("b")).distinct()


def _to_smallest_of_smaller(links: DataFrame) -> DataFrame:
    """(a > b) links: for each node, itself and its smaller neighbours to the smallest of these."""
    smallest = links.groupBy("a").agg(F.min("b").alias("root"))
    others = links.join(smallest, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return others.unionByName(smallest.select("a", F.col("root").alias("b"))).distinct()
