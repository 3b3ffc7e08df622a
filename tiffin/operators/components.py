"""Connected components of a graph that is only held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.session import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest reachable id, ``component``, of every ``node`` in ``edges`` (columns ``a``, ``b``).

    Each round first links every neighbour larger than a node to the node's
    smallest neighbour, then every smaller one, until all edges lead straight
    to the smallest node of their component. Rounds grow with the logarithm of
    the longest chain. A node with very many neighbours is only ever grouped by
    a minimum, which is reduced before the shuffle. Rounds are written to
    ``scratch``, and each is removed once the next one stands.
    """
    edges = scratch.keep(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = scratch.keep(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        scratch.remove(edges)
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").unionByName(
            lowest.select("a", F.col("m").alias("b"))).distinct()
        edges = scratch.keep(small)
        scratch.remove(large)
        # The set of edges stops changing once every one leads to the smallest node.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
