"""Global order with explicit positions, computed without one big task.

The rows are sorted by range partitioning, so each task holds one contiguous
slice of the order. The sorted slices are checkpointed, counted, and each
slice's first position is the sum of the counts before it: a table with one
row per slice, small by construction, that is broadcast back.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` plus ``name``: the 1-based place of each row in ``order``.

    Rows that tie on every order key take consecutive positions in some order;
    a row id breaks such ties, so even a huge group of equal keys is split
    across slices. The result's partitions are the sorted slices in order, so
    writing it keeps the order in file-name order.
    """
    tagged = (df.withColumn("__tie", F.monotonically_increasing_id())
              .orderBy(*order, F.col("__tie"))
              .select("*", F.spark_partition_id().alias("__slice"),
                      F.monotonically_increasing_id().alias("__id"))
              .checkpoint())
    row_in_slice = F.col("__id") - F.shiftleft(F.col("__slice").cast("bigint"), 33)
    before = Window.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (tagged.groupBy("__slice").agg(F.count(F.lit(1)).alias("__n"))
              .select("__slice", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")))
    # One row per slice: bounded by the number of partitions, so broadcasting is safe.
    numbered = tagged.join(F.broadcast(starts), "__slice")
    return numbered.select(*df.columns, (F.col("__start") + row_in_slice + 1).alias(name))
