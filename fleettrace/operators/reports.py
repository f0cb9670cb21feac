"""Per-cab reports for one month, and the JSON-shaped documents served from them.

Fleet totals are divided by the fleet size to give per-cab figures, and
occupancy is shown in percent. Every weekday (and every hour) gets a row even
without data; its figures are then null. Values are rounded half up to two
decimals with ``round2``, except the weekday dropoffs, which are published
unrounded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrace.functions import WEEKDAYS, round2
from fleettrace.operators.rollups import HOURS

# Cabs the per-cab figures are divided by.
DEFAULT_FLEET_SIZE = 500
WEEKDAY_TOPIC = "Cab Metrics By Day of Week"
HOURLY_TOPIC_PREFIX = "Cab Metrics by Hour of Day for "


def _weekday_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(enumerate(WEEKDAYS)), "position int, dow string")


def weekday_report(totals: DataFrame, year: int, month: int, fleet_size: int = DEFAULT_FLEET_SIZE) -> DataFrame:
    """Monday to Sunday of one month: per-cab pickups, dropoffs, distance, and occupancy %."""
    spark = totals.sparkSession
    # One row per weekday at most once the month is fixed, so the broadcast is bounded.
    month_rows = totals.where((F.col("year") == year) & (F.col("month") == month)).select(
        "dow",
        round2(F.col("total_pickups") / fleet_size).alias("pickups"),
        (F.col("total_dropoffs") / fleet_size).alias("dropoffs"),
        round2(F.col("avg_occupancy") * 100).alias("occ"),
        round2(F.col("avg_distance_km") / fleet_size).alias("distance"))
    return (_weekday_frame(spark).join(F.broadcast(month_rows), "dow", "left")
            .select("position", "dow", "pickups", "dropoffs", "occ", "distance")
            .orderBy("position"))


def hourly_report(profile: DataFrame, year: int, month: int, fleet_size: int = DEFAULT_FLEET_SIZE) -> DataFrame:
    """Every weekday and hour of one month: per-cab pickups, dropoffs, distance, and occupancy %."""
    spark = profile.sparkSession
    # At most 7 x 24 rows once the month is fixed.
    month_rows = profile.where((F.col("year") == year) & (F.col("month") == month)).select(
        "dow", "hour",
        round2(F.col("pickups") / fleet_size).alias("pickups"),
        round2(F.col("dropoffs") / fleet_size).alias("dropoffs"),
        round2(F.col("occupancy") * 100).alias("occ"),
        round2(F.col("distance_km") / fleet_size).alias("distance"))
    grid = spark.createDataFrame([(p, d, h) for p, d in enumerate(WEEKDAYS) for h in HOURS],
                                 "position int, dow string, hour int")
    return (grid.join(F.broadcast(month_rows), ["dow", "hour"], "left")
            .orderBy("position", "hour")
            .select("dow", "hour", "pickups", "dropoffs", "occ", "distance"))


def _series(sorted_rows: str, field: str):
    return F.transform(F.col(sorted_rows), lambda r: r[field])


def weekday_document(report: DataFrame) -> DataFrame:
    """One row: topic, the weekday keys and the four aligned series of the weekday report."""
    rows = F.array_sort(F.collect_list(F.struct("position", "dow", "pickups", "dropoffs", "occ", "distance")))
    return report.agg(rows.alias("__rows")).select(
        F.lit(WEEKDAY_TOPIC).alias("topic"),
        _series("__rows", "dow").alias("keys"),
        _series("__rows", "pickups").alias("pickups"),
        _series("__rows", "dropoffs").alias("dropoffs"),
        _series("__rows", "occ").alias("occ"),
        _series("__rows", "distance").alias("distances"))


def hourly_documents(report: DataFrame) -> DataFrame:
    """Per weekday: topic, hours 0-23 and the four aligned series of the hourly report."""
    rows = F.array_sort(F.collect_list(F.struct("hour", "pickups", "dropoffs", "occ", "distance")))
    return report.groupBy("dow").agg(rows.alias("__rows")).select(
        "dow",
        F.concat(F.lit(HOURLY_TOPIC_PREFIX), F.col("dow")).alias("topic"),
        _series("__rows", "hour").alias("keys"),
        _series("__rows", "pickups").alias("pickups"),
        _series("__rows", "dropoffs").alias("dropoffs"),
        _series("__rows", "occ").alias("occ"),
        _series("__rows", "distance").alias("distances"))


def position_document(positions: DataFrame) -> DataFrame:
    """One row holding every cab as ``{name, lat, lng}``, sorted by name.

    This document has one element per cab by definition, so it grows with the
    fleet, not with the pings; it is built by one final aggregate.
    """
    cabs = F.array_sort(F.collect_list(F.struct(F.col("cab_id").alias("name"), "lat", "lng")))
    return positions.agg(cabs.alias("cabs"))
