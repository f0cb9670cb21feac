"""Fleet activity rollups over the facts table.

Occupancy is the mean of ``occ`` over pings, so it is weighted by pings, not
by time. The weekday-by-hour profile is built from the hourly rows: it
averages hourly occupancy, pickups and dropoffs (each date-hour counts once)
but sums distance. Weekday totals then average over the hours present. These
rules are kept on purpose; they define the published figures.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrace.functions import calendar_columns
from fleettrace.operators.enrich import weight
from fleettrace.operators.ordering import with_position

MEASURES = ("occupancy", "pickups", "dropoffs", "distance_km")
HOURS = tuple(range(24))


def _mean_occ(facts: DataFrame):
    w = weight(facts)
    occupied = F.col("occupied") if "occupied" in facts.columns else F.col("occ") * w
    return (F.sum(occupied) / F.sum(w)).alias("occupancy")


def hourly_sums(facts: DataFrame) -> DataFrame:
    """Facts summed per date and hour: all that the coarser rollups need.

    ``copies`` counts the pings and ``occupied`` sums their occupancy, so the
    rollups below give the same figures from these rows as from the facts.
    """
    w = weight(facts)
    return facts.groupBy("year", "month", "day", "dow", "hour").agg(
        F.sum(w).cast("bigint").alias("copies"), F.sum(F.col("occ") * w).cast("bigint").alias("occupied"),
        F.sum("pickup").cast("bigint").alias("pickup"), F.sum("dropoff").cast("bigint").alias("dropoff"),
        F.sum("distance_km").alias("distance_km"))


def _activity(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Facts may be one row per ping or distinct pings with ``copies``; the
    occupancy mean is weighted by copies, and only a first copy carries a step."""
    return facts.groupBy(*keys).agg(
        _mean_occ(facts),
        F.sum("pickup").cast("bigint").alias("pickups"),
        F.sum("dropoff").cast("bigint").alias("dropoffs"),
        F.sum("distance_km").alias("distance_km"),
    )


def hourly_activity(facts: DataFrame) -> DataFrame:
    """Per date and hour: mean occupancy, summed pickups, dropoffs and km."""
    return _activity(facts, ["year", "month", "day", "dow", "hour"]).select(
        "year", "month", "day", "dow", "hour", *MEASURES)


def daily_activity(facts: DataFrame) -> DataFrame:
    """Per date, from pings (not from hourly rows)."""
    return _activity(facts, ["year", "month", "day"])


def monthly_activity(facts: DataFrame) -> DataFrame:
    """Per month, from pings."""
    return _activity(facts, ["year", "month"])


def weekday_hour_profile(hourly: DataFrame) -> DataFrame:
    """Per month, weekday and hour: mean of the hourly rows' occupancy, pickups
    and dropoffs, and the sum of their distance."""
    return hourly.groupBy("year", "month", "dow", "hour").agg(
        F.avg("occupancy").alias("occupancy"),
        F.avg("pickups").alias("pickups"),
        F.avg("dropoffs").alias("dropoffs"),
        F.sum("distance_km").alias("distance_km"),
    )


def _cell():
    return F.struct(*[F.col(m).cast("double").alias(m) for m in MEASURES])


def _hour_cells() -> list:
    # At most one profile row per (year, month, dow, hour), so max picks it.
    return [F.max(F.when(F.col("hour") == h, _cell())).alias(f"h{h}") for h in HOURS]


def _totals() -> list:
    return [
        F.sum("pickups").cast("double").alias("total_pickups"),
        F.sum("dropoffs").cast("double").alias("total_dropoffs"),
        F.avg("occupancy").alias("avg_occupancy"),
        F.avg("distance_km").alias("avg_distance_km"),
    ]


def pivot_hours(profile: DataFrame) -> DataFrame:
    """One row per month and weekday with a measure cell ``h0``..``h23`` per hour."""
    return profile.groupBy("year", "month", "dow").agg(*_hour_cells())


def weekday_totals(profile: DataFrame) -> DataFrame:
    """Per month and weekday over the hours present: summed pickups and
    dropoffs, mean occupancy and mean distance."""
    return profile.groupBy("year", "month", "dow").agg(*_totals())


def weekday_stats(profile: DataFrame) -> DataFrame:
    """The weekday serving row: the 24 hour cells and the totals, in one pass."""
    return profile.groupBy("year", "month", "dow").agg(*_hour_cells(), *_totals())


def ordered_profile(profile: DataFrame) -> DataFrame:
    """Profile rows numbered by weekday name, month, year, hour (all ascending)."""
    return with_position(profile, [F.col(c).asc() for c in ("dow", "month", "year", "hour")])


# Published row order of each rollup table: ascending on these columns.
ROLLUP_ORDERS = {
    "hourly": ("hour", "day", "month", "year"),
    "daily": ("day", "month", "year"),
    "profile": ("dow", "month", "year", "hour"),
    "monthly": ("year", "month"),
}


def order_rollup(df: DataFrame, grain: str) -> DataFrame:
    """A rollup table sorted in its published order (weekdays sort by name).

    A range-partitioned sort: the order holds across part files, with no
    single task holding the table.
    """
    if grain not in ROLLUP_ORDERS:
        raise ValueError(f"grain is one of {sorted(ROLLUP_ORDERS)}")
    return df.orderBy(*[F.col(c).asc() for c in ROLLUP_ORDERS[grain]])


def cab_daily_activity(facts: DataFrame) -> DataFrame:
    """Per cab and date: pings, mean occupancy, pickups, dropoffs and km."""
    return facts.groupBy("cab_id", "year", "month", "day").agg(
        F.sum(weight(facts)).cast("bigint").alias("pings"),
        _mean_occ(facts),
        F.sum("pickup").cast("bigint").alias("pickups"),
        F.sum("dropoff").cast("bigint").alias("dropoffs"),
        F.sum("distance_km").alias("distance_km"),
    )


def hourly_active_cabs(facts: DataFrame) -> DataFrame:
    """Per date and hour: distinct cabs reporting, and pings.

    Counted in two hash aggregations (per cab-hour, then per hour) so a busy
    hour never has to hold a set of cab ids.
    """
    keys = ["year", "month", "day", "hour"]
    per_cab = facts.groupBy(*keys, "cab_id").agg(F.sum(weight(facts)).alias("pings"))
    return per_cab.groupBy(*keys).agg(F.count(F.lit(1)).alias("active_cabs"),
                                      F.sum("pings").cast("bigint").alias("pings"))


# log2 of the sketch's register count: about 0.8% standard error, exact for small sets.
HLL_LG_CONFIG_K = 14


def approx_hourly_active_cabs(facts: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Per date and hour, an HLL estimate of the distinct cabs reporting.

    The sketch is mergeable, so partial sketches are combined map-side and the
    memory per group is fixed however many cabs report.
    """
    keys = ["year", "month", "day", "hour"]
    return facts.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("cab_id", lg_config_k)).alias("active_cabs"))


def cab_time_utilisation(facts_with_prev: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per cab and date: seconds observed, seconds occupied and their ratio.

    Each step between two pings of one date counts as the time the cab spent in
    the state of the step's first ping. Steps that cross midnight count for
    neither date, so no date exceeds a day. Unlike the ping-weighted occupancy, long gaps weigh by
    their length. Needs the ``prev_ts`` and ``prev_occ`` helper columns of
    ``enrich_pings(keep_helpers=True)``.
    """
    step = F.col("ts") - F.col("prev_ts")
    before = calendar_columns(F.col("prev_ts"), tz)
    stepped = facts_with_prev.where((before["year"] == F.col("year")) & (before["month"] == F.col("month"))
                                    & (before["day"] == F.col("day")))
    return (stepped.groupBy("cab_id", "year", "month", "day")
            .agg(F.sum(step).cast("bigint").alias("observed_s"),
                 F.sum(F.when(F.col("prev_occ") > 0, step).otherwise(0)).cast("bigint").alias("occupied_s"))
            .withColumn("utilisation", F.when(F.col("observed_s") > 0,
                                              F.col("occupied_s") / F.col("observed_s"))))
