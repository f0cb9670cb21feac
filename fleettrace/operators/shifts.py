"""Each cab's shift per date: when it was on duty, what it did, and its break.

The shift break of a date is the longest idle spell that starts on it. A break
may run past midnight, so it can also take time from later dates. Spells of
one cab never overlap, hence only the cab's latest earlier break can.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleettrace.functions import calendar_columns
from fleettrace.operators.segments import segments_with_extras

DATE = ("year", "month", "day")


def _seconds_inside(spell: Column) -> Column:
    """Seconds of ``spell`` (start, end) between a row's first and last ping; 0 without a spell."""
    shared = F.try_subtract(F.least("last_ts", spell["end"]), F.greatest("first_ts", spell["start"]))
    return F.when(spell.isNotNull(), F.greatest(shared, F.lit(0))).otherwise(0)


def cab_shift_summary(enriched: DataFrame, tz: str = "UTC") -> DataFrame:
    """One row per cab and date with a ping: its ends, hours on duty, trips, idle spells and shift break.

    ``on_duty_h`` counts the time between the first and last ping that lies in no
    shift break, breaks begun on earlier dates included. ``break_ts`` and
    ``break_s`` are the start and whole length of the date's longest idle spell,
    the earliest one among equals. Times too far off to have a date form one row
    per cab, without hours. ``enriched`` holds distinct or repeated pings alike.
    """
    calendar = calendar_columns(F.col("ts"), tz)
    # No ping is both a pickup and a dropoff. Asking for it makes pings need what spells
    # need, so that both read one shuffle of the archive.
    stepped = enriched.where(F.col("pickup") + F.col("dropoff") < 2)
    pings = stepped.select("cab_id", *[calendar[c].alias(c) for c in DATE], "ts",
                            F.lit(0).alias("is_trip"), F.lit(0).alias("is_idle"), F.lit(0).cast("bigint").alias("duration_s"))
    spells = segments_with_extras(enriched, tz).select(*pings.columns)
    longest = F.min(F.when(F.col("is_idle") == 1, F.struct((-F.col("duration_s")).alias("shorter"), F.col("ts").alias("start"))))
    days = pings.unionByName(spells).groupBy("cab_id", *DATE).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.sum("is_trip").cast("bigint").alias("trips"), F.sum("is_idle").cast("bigint").alias("idle_spells"),
        longest.alias("longest"))
    start, length = F.col("longest.start"), -F.col("longest.shorter")
    own = F.when(start.isNotNull(), F.struct(start.alias("start"), (start + length).alias("end")))
    # A window over dates, not pings: a cab has one row here for each of its dates.
    earlier = Window.partitionBy("cab_id").orderBy("first_ts").rowsBetween(Window.unboundedPreceding, -1)
    with_breaks = days.withColumn("own", own).withColumn("carried", F.max("own").over(earlier))
    on_duty = (F.try_subtract(F.col("last_ts"), F.col("first_ts")) - _seconds_inside(F.col("own"))
               - _seconds_inside(F.col("carried")))
    return with_breaks.select(
        "cab_id", *DATE, "first_ts", "last_ts", F.when(F.col("day").isNotNull(), on_duty / F.lit(3600.0)).alias("on_duty_h"),
        "trips", "idle_spells", start.alias("break_ts"), length.alias("break_s"))
