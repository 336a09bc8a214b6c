"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node that can reach a smaller one.

    ``links`` has two columns of longs, ``a`` and ``b``. In each round every
    node hangs its larger neighbours, then its smaller ones, below the
    smallest; the number of rounds grows with the logarithm of the longest
    path. Each round is stored in the shared folder. Neighbours are never
    gathered, so a node may have any number of them.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("least"))
        joined = larger.join(lowest, "a")
        smaller = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        links = materialize(smaller.union(lowest.select("a", F.col("least").alias("b"))).distinct(), "links")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
