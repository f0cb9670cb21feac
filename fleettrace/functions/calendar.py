"""Calendar columns from epoch seconds, independent of the session time zone.

Epoch seconds are turned into a ``TIMESTAMP_NTZ`` holding UTC wall-clock time
by plain arithmetic, then shifted to the wanted zone with
``convert_timezone``. Field extraction on an NTZ value never consults the
session zone, so results are the same on every cluster.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter weekday names in the order of Spark's dayofweek (1 = Sunday).
WEEKDAYS_BY_DAYOFWEEK = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")
# Weekday names Monday first, the order reports use.
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

# Furthest seconds from 1970 with a calendar, about 292,000 years: timestamps count microseconds
# in 64 bits, and a day is left for the shift to another zone.
_MAX_SECONDS = 2**63 // 1_000_000 - 86_400


def wall_clock(ts: Column, tz: str = "UTC") -> Column:
    """Local wall-clock time of epoch seconds ``ts`` in zone ``tz``, as TIMESTAMP_NTZ.

    Null when ``ts`` is further from 1970 than timestamps reach. Times in a wrong
    unit, such as milliseconds, get the far date they name.
    """
    within = F.when(ts.between(-_MAX_SECONDS, _MAX_SECONDS), ts)
    utc = F.timestamp_add("SECOND", within, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return utc if tz.upper() == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def calendar_columns(ts: Column, tz: str = "UTC") -> dict[str, Column]:
    """``year, month, day, hour, dow`` of epoch seconds ``ts`` in zone ``tz``."""
    local = wall_clock(ts, tz)
    names = F.array(*[F.lit(d) for d in WEEKDAYS_BY_DAYOFWEEK])
    return {
        "year": F.year(local),
        "month": F.month(local),
        "day": F.dayofmonth(local),
        "hour": F.hour(local),
        "dow": F.when(local.isNotNull(), F.element_at(names, F.dayofweek(local))),
    }
