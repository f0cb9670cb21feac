"""Column-level building blocks: great-circle distance, calendars, rounding.

Every function here returns a ``pyspark.sql.Column`` built from Spark's own
expressions, so it stays inside whole-stage code generation.
"""

from fleettrace.functions.calendar import WEEKDAYS, calendar_columns, wall_clock
from fleettrace.functions.geo import EARTH_RADIUS_KM, globe_km, haversine_km
from fleettrace.functions.numbers import round2

__all__ = [
    "EARTH_RADIUS_KM",
    "WEEKDAYS",
    "calendar_columns",
    "globe_km",
    "haversine_km",
    "round2",
    "wall_clock",
]
