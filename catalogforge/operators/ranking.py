"""Ranking helpers that stay distributed.

``top_k`` is a bounded top-k (Spark plans it as ``TakeOrderedAndProject``, a
per-task heap merged on one task that only ever holds k rows). ``global_rank``
numbers every row of an unbounded table in a total order without the
single-partition window that ``row_number().over(Window.orderBy(...))`` would
force: rows are range-partitioned and sorted by the order, each partition counts
its rows, and a row's rank is its position in its partition plus the rows of all
earlier partitions. Only the per-partition counts (one row per partition) are
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogforge.session import cut_lineage


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank; ``order`` must be total."""
    head = df.orderBy(*order).limit(k)
    # At most k rows reach this window, so its single partition is bounded by k.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Every row with its 1-based position in ``order``, which must be a total order."""
    sorted_df = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn("_gr_part", F.spark_partition_id())
                 .withColumn("_gr_mono", F.monotonically_increasing_id()))
    # Materialise once so that the counts and the numbered rows see the same split.
    sorted_df = cut_lineage(sorted_df)
    counts = sorted_df.groupBy("_gr_part").agg(F.count(F.lit(1)).alias("_gr_n"), F.min("_gr_mono").alias("_gr_first"))
    before = Window.orderBy("_gr_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: tiny, so the window and the broadcast are bounded.
    offsets = counts.select("_gr_part", "_gr_first",
                            F.coalesce(F.sum("_gr_n").over(before), F.lit(0)).alias("_gr_offset"))
    ranked = sorted_df.join(F.broadcast(offsets), "_gr_part")
    rank = (F.col("_gr_offset") + (F.col("_gr_mono") - F.col("_gr_first")) + 1)
    return ranked.withColumn(rank_col, rank).drop("_gr_part", "_gr_mono", "_gr_first", "_gr_offset")


def rank_within(df: DataFrame, keys: list[str], order: list[Column], limit: int | None = None,
                rank_col: str = "rank") -> DataFrame:
    """1-based rank inside each key group; with ``limit`` only ranks up to it.

    A filter on ``row_number`` lets Spark insert a window group limit, which keeps at
    most ``limit`` rows per group on each task before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    if limit is not None:
        out = out.where(F.col(rank_col) <= limit)
    return out
