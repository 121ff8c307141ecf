"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node it is connected with, for edges ``a``, ``b``.

    Nodes without an edge to another node are left out.  Each round first links
    the larger neighbours of a node, then the smaller ones, to the smallest
    neighbour, until every component is a star.  Rounds are cut by checkpoints,
    and only sums that tell whether anything changed reach the driver.
    """
    checkpoint_root(edges.sparkSession)

    def linked(pairs: DataFrame, larger: bool) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        near = pairs.join(least, "a")
        if larger:
            return near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return near.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))

    def settled(pairs: DataFrame) -> tuple:
        return tuple(pairs.select(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first())

    stars = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = settled(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = linked(both, larger=True).where("a != b").distinct()
        stars = linked(up.where("a > b"), larger=False).where("a != b").distinct().checkpoint()
        before, state = state, settled(stars)
        if state == before:
            break
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
