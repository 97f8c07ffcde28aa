"""The row before each row of a long history, without one task per history.

Rows are dealt to tasks by ranges of key and order, so a history of any
length is spread over many. Inside a range a window finds the row before. Only
the first row of a range may continue the history that the range before it
ended with; the last values of all ranges, one row each, are carried over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str],
                  name: str = "previous", ranges: int | None = None) -> DataFrame:
    """Add ``name``: a struct of ``values`` from the row just before in ``order`` among rows of equal ``key``.

    It is NULL on the first row of a key. ``order`` must leave no ties within a
    key; a NULL key is a key of its own. ``ranges`` fixes the number of ranges.
    """
    by = [*key, *order]
    dealt = df.repartitionByRange(ranges, *by) if ranges else df.repartitionByRange(*by)
    rows = dealt.withColumn("_range", F.spark_partition_id()).checkpoint()
    place = F.struct(*order)
    ends = rows.groupBy("_range", *key).agg(F.max_by(F.struct(*values), place).alias("_last"), F.min(place).alias("_first"))
    before = F.lag("_last").over(Window.partitionBy(*key).orderBy("_range"))
    # At most one key runs on from one range to the next, so this has fewer rows than there are ranges.
    carried = ends.withColumn("_carried", before).where("_carried is not null").select(
        F.col("_range").alias("_to"), F.struct(*key).alias("_key"), "_first", "_carried")
    inside = F.lag(F.struct(*values)).over(Window.partitionBy("_range", *key).orderBy(*order))
    joined = rows.withColumn("_inside", inside).join(F.broadcast(carried), (F.col("_range") == F.col("_to")) & F.struct(*key).eqNullSafe(F.col("_key"))
                                                     & place.eqNullSafe(F.col("_first")), "left")
    return joined.select(*df.columns, F.coalesce("_inside", "_carried").alias(name))
