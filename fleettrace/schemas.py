"""Schemas of the tables the pipeline reads and writes."""

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


# Typed pings: one GPS report of one cab.
PINGS = _schema(("cab_id", StringType()), ("lat", DoubleType()), ("lng", DoubleType()),
                ("occ", IntegerType()), ("ts", LongType()))

# Pings plus the step from the cab's previous ping.
ENRICHED = StructType(PINGS.fields + _schema(
    ("distance_km", DoubleType()), ("pickup", IntegerType()), ("dropoff", IntegerType())).fields)

# Enriched pings plus calendar columns.
FACTS = StructType(ENRICHED.fields + _schema(
    ("year", IntegerType()), ("month", IntegerType()), ("day", IntegerType()),
    ("hour", IntegerType()), ("dow", StringType())).fields)

# Trips and idle spells between occupancy changes.
SEGMENTS = _schema(
    ("segment_id", StringType()), ("cab_id", StringType()), ("year", IntegerType()),
    ("month", IntegerType()), ("day", IntegerType()), ("dow", StringType()), ("ts", LongType()),
    ("is_trip", IntegerType()), ("is_idle", IntegerType()), ("lat", DoubleType()),
    ("lng", DoubleType()), ("duration_s", LongType()))

# Longest idle spells, as served by segment id.
LONGEST_IDLE = _schema(("segment_id", StringType()), ("day", IntegerType()), ("month", IntegerType()),
                       ("year", IntegerType()), ("duration_s", LongType()))

# Weekday-by-hour profile rows as served by row key.
SERVED_PROFILE = _schema(("row_key", StringType()), ("hour", StringType()), ("occupancy", DoubleType()),
                         ("pickups", DoubleType()), ("dropoffs", DoubleType()),
                         ("distance_km", DoubleType()))

# Latest position per cab.
POSITIONS = PINGS

PING_COLUMNS = PINGS.fieldNames()
ENRICHED_COLUMNS = ENRICHED.fieldNames()
FACT_COLUMNS = FACTS.fieldNames()
SEGMENT_COLUMNS = SEGMENTS.fieldNames()
