"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogforge.sources.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``links(a, b)``; the smallest node names a component.

    Each round hangs the larger neighbours of every node on its smallest one, then each
    node on the smallest it hangs on, until every node hangs on its component's smallest:
    a number of rounds that grows with the logarithm of the longest chain.
    """
    stars = staged(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        both = stars.union(stars.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        lowest = hung.groupBy("a").agg(F.min("b").alias("least"))
        moved = hung.join(lowest, "a").where("b <> least").select("b", "least")
        stars = staged(moved.union(lowest).toDF("a", "b").distinct(), "links")
    return stars.toDF("id", "component").union(
        stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
