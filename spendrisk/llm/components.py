"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.session import stash


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node with a link.

    ``links`` has two columns of node ids; direction, repeats and links of a node to
    itself don't matter. Each round points a node's larger neighbours, then its
    smaller ones, to the smallest neighbour, until only stars are left. The rounds
    grow with the logarithm of the longest chain, and each is written to the shared
    folder.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    before = None
    while True:
        pairs = stash(pairs, "links")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())
        before = state
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = smaller.union(lowest).distinct()
