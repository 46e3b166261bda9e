"""Connected components of a graph, by joins and grouped minima."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.staging import stage


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, of every node in ``links``
    (a, b).

    Each step hangs every node's larger neighbours, then its smaller ones, on the smallest node
    next to it.  Paths shorten by at least half in a few steps, until each component is a star."""
    links = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "component-links")
    before = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
        around = _both_ways(links)
        least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        links = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        lower = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stage(lower.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "component-links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
