"""Trips and idle spells: the time between a cab's occupancy changes.

A transition is an enriched ping with a pickup or a dropoff. A pickup opens a
trip, a dropoff an idle spell; each lasts until the cab's next transition.
The cab's last transition has no end: as in a SQL ``lead(ts, 1, 0)`` its
duration is ``0 - ts``, and it is dropped with every zero-length spell when
segments are kept. A spell belongs wholly to the date it starts on.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrace.functions import calendar_columns
from fleettrace.operators.enrich import ping_order
from fleettrace.operators.series import BUCKET, DEFAULT_BUCKET_SECONDS, next_time, with_time_bucket
from fleettrace.schemas import SEGMENT_COLUMNS

SEGMENT_KINDS = ("trip", "idle")


def transitions(enriched: DataFrame) -> DataFrame:
    """Enriched pings where occupancy changed."""
    return enriched.where((F.col("pickup") == 1) | (F.col("dropoff") == 1))


def with_durations(enriched: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Transitions with ``duration_s``: seconds to the cab's next transition.

    The last transition of a cab gets ``-ts``. Extra input columns are kept.
    """
    rows = enriched if BUCKET in enriched.columns else with_time_bucket(enriched, "ts", bucket_seconds)
    nxt = next_time(transitions(rows), ["cab_id"], ping_order(), "ts", "next_ts")
    # Times more than 2^63 seconds apart have no exact duration; they count as that long.
    duration = F.try_subtract(F.coalesce(F.col("next_ts"), F.lit(0).cast("bigint")), F.col("ts"))
    return (nxt.withColumn("duration_s", F.coalesce(duration, F.lit(2**63 - 1)))
            .drop("next_ts"))


def transition_durations(enriched: DataFrame) -> DataFrame:
    """``cab_id, ts, pickup, dropoff, duration_s`` for every transition, none filtered."""
    return with_durations(enriched).select("cab_id", "ts", "pickup", "dropoff", "duration_s")


def segments_with_extras(enriched: DataFrame, tz: str = "UTC") -> DataFrame:
    """Segments plus the input's extra columns (such as ``ts_bucket``)."""
    d = with_durations(enriched).where(F.col("duration_s") > 0)
    cal = calendar_columns(F.col("ts"), tz)
    extras = [c for c in d.columns if c not in SEGMENT_COLUMNS
              and c not in ("pickup", "dropoff", "occ", "distance_km", "hour")]
    return d.select(
        F.concat(F.col("cab_id"), F.lit("_"), F.col("ts").cast("string")).alias("segment_id"),
        "cab_id",
        cal["year"].alias("year"), cal["month"].alias("month"), cal["day"].alias("day"),
        cal["dow"].alias("dow"),
        "ts",
        F.col("pickup").alias("is_trip"), F.col("dropoff").alias("is_idle"),
        "lat", "lng", "duration_s",
        *extras,
    )


def segments(enriched: DataFrame, tz: str = "UTC") -> DataFrame:
    """One row per trip or idle spell of positive length, keyed by ``<cab_id>_<ts>``.

    Date, weekday and place are those of the opening transition.
    """
    return segments_with_extras(enriched, tz).select(*SEGMENT_COLUMNS)


def select_segments(segs: DataFrame, kind: str) -> DataFrame:
    """Only trips (``kind="trip"``) or only idle spells (``kind="idle"``)."""
    if kind not in SEGMENT_KINDS:
        raise ValueError(f"kind is one of {SEGMENT_KINDS}")
    flag = "is_trip" if kind == "trip" else "is_idle"
    return segs.where(F.col(flag) == 1)
