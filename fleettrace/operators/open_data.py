"""Trips as open data: hours and places just coarse enough that nobody's ride stands alone.

A start or end is published with as many decimals as let enough trips share
its hour and place. What no other trips share even at whole degrees is left
out. Starts and ends are judged apart.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Trips that have to share an hour and place before it is published.
MIN_SHARED = 5
# Decimals of a degree, finest first.
DECIMALS = (2, 1, 0)


def _coarse(side: str, decimals: int) -> dict[str, Column]:
    """The place of ``side`` in whole units of 10^-``decimals`` degrees."""
    return {f"__{c}_{decimals}": F.floor(F.lit(float(10**decimals)) * F.col(f"{side}_{c}")) for c in ("lat", "lng")}


def _publish_side(trips: DataFrame, side: str, min_shared: int) -> DataFrame:
    """Replace time and place of ``side`` by ``_hour``, ``_lat``, ``_lng`` and ``_decimals``.

    Trips are counted per finest place first, so a crowded hour is one row when
    the coarser places are judged.
    """
    hour = f"{side}_hour"
    units = {name: c for d in DECIMALS for name, c in _coarse(side, d).items()}
    placed = trips.withColumns({hour: F.col(f"{side}_ts") - F.pmod(f"{side}_ts", F.lit(3600)), **units})
    places = placed.groupBy(hour, *units).agg(F.count(F.lit(1)).alias("__trips")).withColumn("__decimals", F.lit(None).cast("int"))
    for d in DECIMALS:
        together = Window.partitionBy(hour, *_coarse(side, d))
        left = F.sum(F.when(F.col("__decimals").isNull(), F.col("__trips"))).over(together)
        places = places.withColumn("__decimals", F.coalesce("__decimals", F.when(left >= min_shared, F.lit(d))))
    shown = placed.join(places.drop("__trips"), [hour, *units], "left")
    published = {hour: F.when(F.col("__decimals").isNotNull(), F.col(hour)), f"{side}_decimals": F.col("__decimals")}
    for c in ("lat", "lng"):
        at = [F.when(F.col("__decimals") == d, F.col(f"__{c}_{d}") / F.lit(float(10**d))) for d in DECIMALS]
        published[f"{side}_{c}"] = F.coalesce(*at)
    return shown.withColumns(published).drop(f"{side}_ts", "__decimals", *units)


def open_trips(trips: DataFrame, min_shared: int = MIN_SHARED) -> DataFrame:
    """One row per trip record, without its cab, sorted by what is published.

    Every start hour and place that is not null, taken with its decimals, stands
    in at least ``min_shared`` rows, and so does every end. Sorting by all
    columns makes a row's place in the files tell nothing more than the row.
    """
    rows = trips.select(*[f"{side}_{c}" for side in ("start", "end") for c in ("ts", "lat", "lng")],
                        F.expr("(end_ts - start_ts) div 60").alias("minutes"))
    for side in ("start", "end"):
        rows = _publish_side(rows, side, min_shared)
    columns = [f"{side}_{c}" for side in ("start", "end") for c in ("hour", "lat", "lng", "decimals")] + ["minutes"]
    return rows.select(*columns).orderBy(*columns)
