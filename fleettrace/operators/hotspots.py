"""Where things happen: counts on a regular latitude-longitude grid.

A cell is named by its south-west corner, rounded to 6 decimals, so cells line up the same way in every engine. The
default size, 0.01 degree, is about 1.1 km north-south.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrace.functions import calendar_columns
from fleettrace.operators.enrich import ping_order
from fleettrace.operators.segments import select_segments, transitions
from fleettrace.operators.series import BUCKET, DEFAULT_BUCKET_SECONDS, shift, with_time_bucket

# Edge of a grid cell in degrees.
DEFAULT_CELL_DEGREES = 0.01


def cell_corner(coordinate: Column, size: float = DEFAULT_CELL_DEGREES) -> Column:
    """South-west corner of the grid cell holding ``coordinate``; a whole number of cells make a degree."""
    per_degree = F.lit(float(round(1 / size)))
    # Rounding first keeps a point on an edge, such as 37.76, in the cell it opens.
    return F.round(F.floor(F.round(coordinate * per_degree, 6)) / per_degree, 6)


def _events_by_cell(facts: DataFrame, flag: str, size: float) -> DataFrame:
    return (facts.where(F.col(flag) == 1)
            .groupBy("year", "month", "hour",
                     cell_corner(F.col("lat"), size).alias("cell_lat"),
                     cell_corner(F.col("lng"), size).alias("cell_lng"))
            .agg(F.count(F.lit(1)).alias(f"{flag}s")))


def pickup_hotspots(facts: DataFrame, size: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Pickups per month, hour of day and grid cell: where fares start, and when."""
    return _events_by_cell(facts, "pickup", size)


def dropoff_hotspots(facts: DataFrame, size: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Dropoffs per month, hour of day and grid cell: where fares end, and when."""
    return _events_by_cell(facts, "dropoff", size)


def trip_od_flows(enriched: DataFrame, size: float = DEFAULT_CELL_DEGREES, tz: str = "UTC",
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Trips per month and hour of start, by origin cell and destination cell.

    A trip runs from a pickup to the cab's next occupancy change (the same
    trips as the segments); its destination is where that change was seen.
    """
    rows = enriched if BUCKET in enriched.columns else with_time_bucket(enriched, "ts", bucket_seconds)
    closed = shift(transitions(rows), ["cab_id"], ping_order(), ["ts", "lat", "lng"], "next", "end_")
    trips = closed.where((F.col("pickup") == 1) & (F.col("end_ts") > F.col("ts")))
    cal = calendar_columns(F.col("ts"), tz)
    return (trips.groupBy(cal["year"].alias("year"), cal["month"].alias("month"), cal["hour"].alias("hour"),
                          cell_corner(F.col("lat"), size).alias("from_lat"),
                          cell_corner(F.col("lng"), size).alias("from_lng"),
                          cell_corner(F.col("end_lat"), size).alias("to_lat"),
                          cell_corner(F.col("end_lng"), size).alias("to_lng"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg(F.col("end_ts") - F.col("ts")).alias("avg_duration_s")))


def idle_hotspots(segs: DataFrame, size: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Idle spells per month and the grid cell they start in, with their count and lengths."""
    return (select_segments(segs, "idle")
            .groupBy("year", "month",
                     cell_corner(F.col("lat"), size).alias("cell_lat"),
                     cell_corner(F.col("lng"), size).alias("cell_lng"))
            .agg(F.count(F.lit(1)).alias("idle_spells"),
                 F.sum("duration_s").cast("bigint").alias("idle_s"),
                 F.avg("duration_s").alias("avg_idle_s")))
