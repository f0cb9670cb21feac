"""Free cabs near each pickup: where and when passengers have trouble getting a cab.

A ping says what its cab does until the next one. So a free ping makes its cab
available from its own second to that of the cab's next ping, for a limited
time. Pickups are matched to such pings through cells: cubes in space, as
coordinates on the globe need no care at the poles or the date line, and slices
of time. Only pickups, the fewer rows by far, are copied to neighbouring cells.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrace.functions import globe_km, haversine_km
from fleettrace.operators.enrich import ping_order
from fleettrace.operators.series import shift

PICKUP = ("cab_id", "ts", "occ", "lat", "lng")
# Edge of a cell in search radii: larger cells need fewer copies of a pickup but hold more cabs.
CELL_RADII = 2.0


def free_cabs_near_pickups(enriched: DataFrame, radius_km: float = 1.0, max_age_s: int = 600) -> DataFrame:
    """Per pickup, the other cabs that were free within ``radius_km``, and the distance of the nearest.

    A cab counts by its last ping up to the pickup's second, if that ping is free
    and at most ``max_age_s`` old. ``enriched`` holds distinct pings with the
    ``ts_bucket`` helper column. Pickups without such a cab get 0 and null.
    """
    cell = radius_km * CELL_RADII
    reach = radius_km * (1 + 1e-9) + 1e-6  # a straight line is never longer than the way over the globe
    # Whole division rounds towards zero, so times up to max_age_s apart are at most one slice apart.
    slice_of = F.expr(f"ts div {int(max_age_s)}")
    following = shift(enriched, ["cab_id"], ping_order(), ["ts"], "next", "next_")
    last_of_second = F.col("next_ts").isNull() | (F.col("next_ts") > F.col("ts"))
    free = following.where((F.col("occ") == 0) & last_of_second).select(
        slice_of.alias("slice"), *[F.floor(v / F.lit(cell)).alias(a) for a, v in globe_km(F.col("lat"), F.col("lng")).items()],
        F.col("cab_id").alias("free_cab"), F.col("ts").alias("free_ts"), F.col("next_ts").alias("free_until"),
        F.col("lat").alias("free_lat"), F.col("lng").alias("free_lng"))

    probes = enriched.where(F.col("pickup") == 1).select(*PICKUP, F.explode(F.array(slice_of - 1, slice_of)).alias("slice"))
    for axis, value in globe_km(F.col("lat"), F.col("lng")).items():
        cells = F.sequence(F.floor((value - reach) / F.lit(cell)), F.floor((value + reach) / F.lit(cell)))
        probes = probes.select("*", F.explode(cells).alias(axis))
    km = haversine_km(F.col("free_lat"), F.col("free_lng"), F.col("lat"), F.col("lng"))
    near = ((F.col("free_cab") != F.col("cab_id")) & (F.col("free_ts") <= F.col("ts"))
            & (F.col("free_until").isNull() | (F.col("free_until") > F.col("ts")))
            & (F.col("ts") - F.col("free_ts") <= max_age_s) & (km <= radius_km))
    same_cell = F.lit(True)
    for c in ("slice", "x", "y", "z"):
        same_cell = same_cell & (probes[c] == free[c])
    return (probes.join(free, same_cell & near, "left").groupBy(*PICKUP)
            .agg(F.count("free_cab").alias("free_cabs"), F.min(km).alias("nearest_km"))
            .select("cab_id", "ts", "lat", "lng", "free_cabs", "nearest_km"))
