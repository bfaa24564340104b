"""Positions (1, 2, 3, ...) over an ordering.

``take_ordered`` is for top-k: Spark plans ``orderBy(...).limit(k)`` as a
``TakeOrderedAndProject`` (each task keeps its own k best rows), so the window
that numbers the rows only ever sees k rows.

``with_position`` numbers an arbitrarily large ordered DataFrame without
moving it into one partition: the rows are range-partitioned and sorted, each
partition's row count is aggregated (one row per partition), and a row's
position is its partition's offset plus its index inside the partition.  The
ordered data is checkpointed first, so the two passes see identical
partitions even if executors are lost in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def take_ordered(df: DataFrame, order: Sequence[Column], k: int, pos_col: str = "pos") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position."""
    if k <= 0:
        return df.filter(F.lit(False)).withColumn(pos_col, F.lit(None).cast("bigint"))
    top = df.orderBy(*order).limit(k)
    return top.withColumn(pos_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def with_position(df: DataFrame, order: Sequence[Column], pos_col: str = "pos",
                  num_partitions: int | None = None) -> DataFrame:
    """Add a dense 1-based position in ``order`` to every row, fully distributed.

    ``order`` must be a total order for the positions to be reproducible.
    Needs a checkpoint folder (``spark.checkpoint.dir``).
    """
    # Without an explicit count the range exchange may be coalesced by adaptive
    # execution to fit the data.
    ranged = (df.repartitionByRange(num_partitions, *order) if num_partitions
              else df.repartitionByRange(*order))
    ordered = (
        ranged
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(pos_col, (F.col("_offset") + local + 1).cast("bigint"))
        .drop("_pid", "_mid", "_offset")
    )
