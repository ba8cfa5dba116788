"""Connected components of a graph kept in a table.

Alternates two steps until nothing changes: every node links its larger
neighbours to the smallest node it knows (large star), then its smaller ones
(small star).  Links only ever move to smaller nodes, and their number never
exceeds that of the input, so hubs with any number of links are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstar.session import freeze


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node it is connected to, for each node
    of `links` (columns `a` and `b`) that is not its own root."""
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    before = None
    while True:
        links = freeze(_small_star(_large_star(links)))
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
