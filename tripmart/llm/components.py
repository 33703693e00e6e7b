"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Links in a partition. Few links in many partitions cost more files than data.
PARTITION_LINKS = 200_000


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node reachable, for every node in the links (a, b).

    Each round points all larger neighbours of a node at its smallest neighbour, then all
    smaller ones, until the links form stars. The number of rounds grows with the logarithm of
    the longest path. Rounds are cut by checkpoints, so lost executors never restart the loop.
    """
    stars = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    stars, state = stars.coalesce(stars.count() // PARTITION_LINKS + 1), None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = stars.select(F.col("b").alias("a"), F.col("a").alias("larger")).join(least, "a").select(F.col("larger").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a != b")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
        stars = smaller.where("a != b").distinct().checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        stars, state = stars.coalesce(now[0] // PARTITION_LINKS + 1), now
