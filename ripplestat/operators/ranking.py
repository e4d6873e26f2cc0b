"""Ranked results: bounded top-k and a distributed rank over a whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1 to k in a leading ``rank`` column.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every task keeps its
    own k best rows, so only k rows per task reach the final merge. The
    numbering then runs over at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(rank, *df.columns)


def rank_all(df: DataFrame, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """Every row numbered 1..n by ``order``, without moving the table into one task.

    The table is range-partitioned and sorted, each row takes its position in
    its partition, and a prefix sum over the per-partition counts (one row per
    partition) turns positions into ranks. The sorted, numbered rows are
    checkpointed first, so both uses read the same placement; this needs the
    session's checkpoint folder.
    """
    placed = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    ranked = placed.join(F.broadcast(offsets), "_part").withColumn(
        rank, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int")
    )
    return ranked.select(rank, *df.columns)
