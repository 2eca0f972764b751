"""Distributed global ranking.

A window without ``partitionBy`` sorts everything in one task. Instead rows are
range-partitioned on the ordering columns, each partition is sorted, the
per-partition row counts (one small row per partition) give running offsets,
and each row's rank is its offset plus its place inside its partition.

The partition id and in-partition position are written with the rows to the
shared checkpoint folder before they are counted, so the counts and the rows
they are added to come from the same materialized partitioning even if a task
is re-run or adaptive execution coalesces partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _partitions_for(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def with_global_rank(
    df: DataFrame,
    order_cols: list,
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: 1-based position of each row in ``order_cols`` order.

    ``order_cols`` must order rows totally (add a unique column last if
    needed); otherwise equal rows get distinct ranks in an arbitrary order.
    """
    from reelstats.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    n = num_partitions or _partitions_for(df)
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    offsets = (
        ranged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(
            rank_col,
            F.col("_offset") + (F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)) + 1,
        )
        .drop("_part", "_row", "_offset")
    )
