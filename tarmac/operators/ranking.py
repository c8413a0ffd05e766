"""Exact ranks over a whole table without ordering it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.storage import write_table


def with_rank(df: DataFrame, *order: str | Column) -> DataFrame:
    """``df`` with ``rank``, the row's place from 0 in the given total order.

    Rows are dealt out by range and sorted within their partition; the sizes
    of the partitions, one row each, turn local places into global ones. The
    sorted table is written first, because a second run of the range sampling
    could cut elsewhere.
    """
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    placed = write_table(
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("rank_part", F.spark_partition_id()).withColumn("rank_place", place),
        "ranked",
    )
    before = Window.orderBy("rank_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("rank_part").agg(F.count("*").alias("n")).select(
        "rank_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rank_start")
    )
    return placed.join(F.broadcast(starts), "rank_part").withColumn(
        "rank", F.col("rank_start") + F.col("rank_place")
    ).drop("rank_part", "rank_place", "rank_start")
