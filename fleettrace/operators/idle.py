"""Shift breaks: each cab's longest idle spell of the day.

``longest_idle`` keeps the published rule: a segment is selected when its cab,
day of month and duration equal some daily maximum of idle time. Month and
year are not compared and the segment may be a trip. ``longest_idle_strict``
selects what that rule was meant to find: the longest idle spells of each cab
and calendar date. Ties are kept by both.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrace.operators.segments import select_segments

LONGEST_IDLE_COLUMNS = ("segment_id", "day", "month", "year", "duration_s")


def max_idle_per_day(segs: DataFrame) -> DataFrame:
    """Per cab and start date with idle spells: the longest idle duration."""
    return (select_segments(segs, "idle")
            .groupBy("cab_id", "year", "month", "day")
            .agg(F.max("duration_s").alias("max_idle_s")))


def _matching(segs: DataFrame, maxima: DataFrame) -> DataFrame:
    """Segments equal to a row of ``maxima`` in all its columns; a null date equals a null date."""
    renamed = maxima.select(*[F.col(c).alias(f"max_{c}") for c in maxima.columns])
    same = F.lit(True)
    for c in maxima.columns:
        same = same & F.col(c).eqNullSafe(F.col(f"max_{c}"))
    return segs.join(renamed, same, "left_semi").select(*LONGEST_IDLE_COLUMNS)


def longest_idle(segs: DataFrame, max_idle: DataFrame | None = None) -> DataFrame:
    """Segments matching a daily idle maximum on cab, day of month and duration."""
    if max_idle is None:
        max_idle = max_idle_per_day(segs)
    maxima = max_idle.select("cab_id", "day", F.col("max_idle_s").alias("duration_s"))
    return _matching(segs, maxima)


def longest_idle_strict(segs: DataFrame, max_idle: DataFrame | None = None) -> DataFrame:
    """Idle spells as long as the longest idle spell of their cab and date."""
    if max_idle is None:
        max_idle = max_idle_per_day(segs)
    maxima = max_idle.select("cab_id", "year", "month", "day", F.col("max_idle_s").alias("duration_s"))
    return _matching(select_segments(segs, "idle"), maxima)
