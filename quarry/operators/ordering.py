"""Dense 1-based positions over a global sort order, without a single-task window.

A window with no partition clause moves every row into one task. Instead the
rows are range-partitioned and sorted once, each task numbers its own rows,
and a tiny table of per-partition row counts (one row per partition, so its
size is bounded by the partition count) turns local numbers into global ones.
The sorted rows are checkpointed to the shared folder first so both passes
see exactly the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_position(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Add ``name`` (bigint): the 1-based position of each row in ``order`` (which must be total)."""
    staged = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _LOCAL_BITS)
    return (staged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + local + 1).cast("bigint"))
            .drop("_pid", "_mid", "_off"))
