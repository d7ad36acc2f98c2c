"""Sorting, global ranks and top-k selections.

A global rank is computed without funnelling rows into one task: rows are
range-partitioned and sorted on the order columns, each partition is counted,
and a partition's offset (the sum of the counts before it, one row per
partition) is added to the row's position within it. Top-k selections use
`orderBy().limit(k)`, which Spark runs as a per-partition top-k followed by a
k-row merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.sources.files import stored

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Adds a 1..n rank in `order`; ties are ranked in an arbitrary but fixed order.

    Give `order` a unique final column for a fully determined rank. The
    result stays range-partitioned and sorted by `order`, so a following
    `orderBy(*order)` needs no further shuffle.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored once: the counts and the rows then come from the same placement,
    # and row positions stay fixed if a task is retried.
    placed = stored(df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                      .withColumn("_pid", F.spark_partition_id())
                      .withColumn("_mid", F.monotonically_increasing_id()))
    counts = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    low = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    ranked = placed.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(rank_col, F.coalesce(F.col("_off"), F.lit(0)) + low + 1) \
                 .drop("_pid", "_mid", "_off")


def smallest(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in `order`, with a 1..k `rank`."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def ends(df: DataFrame, asc: Sequence[Column], desc: Sequence[Column], k: int,
         low_side: str, high_side: str, high_rank_ascending: bool = False) -> DataFrame:
    """The k first and k last rows of an order, tagged by side with ranks 1..k.

    `asc` is the order and `desc` its exact reverse. The high side is ranked
    from the end (rank 1 last) unless `high_rank_ascending`.
    """
    low = smallest(df, asc, k).withColumn("side", F.lit(low_side))
    high_top = df.orderBy(*desc).limit(k)
    high_order = asc if high_rank_ascending else desc
    high = high_top.withColumn("rank", F.row_number().over(Window.orderBy(*high_order)).cast("int")) \
                   .withColumn("side", F.lit(high_side))
    return low.unionByName(high)
