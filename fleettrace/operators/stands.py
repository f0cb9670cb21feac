"""Taxi stands: places where free cabs stand and wait time and again.

Each cab's free pings are cut into stays wherever it drives off, so that stays
can be searched for stops apart from each other. Places where enough stops lie
close together are busy, and busy places within reach of each other form one
stand of any shape. Small cells, whose places are all within reach of each
other, stand in for their places when stands are joined up; so a crowded stand
is a few cells, however many cabs waited there.
"""

import math
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleettrace.functions import EARTH_RADIUS_KM, globe_km, haversine_km
from fleettrace.operators.enrich import PING_ORDER, ping_order
from fleettrace.operators.series import running

STOPS = "cab_id string, ts bigint, lat double, lng double, wait_s bigint"
PLACE = ("lat", "lng")


def _km(a: tuple, b: tuple) -> float:
    """Distance of two (ts, lat, lng) pings by the haversine formula."""
    lat1, lat2 = math.radians(a[1]), math.radians(b[1])
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, h)))


def stops_of(pings: Iterable[tuple], radius_km: float, min_wait_s: int) -> Iterator[tuple]:
    """(ts, lat, lng, wait_s) of each stop among one stay's (ts, lat, lng) pings.

    A stop takes the pings after its first while they are near it. Where they
    don't last long enough, the search goes on with the next ping. No more pings
    are held than fall into ``min_wait_s``.
    """
    pings, ahead = iter(pings), deque()
    while (first := ahead.popleft() if ahead else next(pings, None)) is not None:
        last, tried = first, []
        while (ping := ahead.popleft() if ahead else next(pings, None)) is not None and _km(first, ping) <= radius_km:
            last = ping
            if last[0] - first[0] < min_wait_s:
                tried.append(ping)
        left = [] if ping is None else [ping]
        if last[0] - first[0] >= min_wait_s:
            yield *first, last[0] - first[0]
        else:
            left = tried + left
        ahead.extendleft(reversed(left))


def find_stops(enriched: DataFrame, radius_km: float = 0.1, min_wait_s: int = 300) -> DataFrame:
    """Where and when free cabs stood for at least ``min_wait_s``: ``cab_id, ts, lat, lng, wait_s``.

    ``enriched`` holds distinct pings with the ``ts_bucket`` helper column. Two
    pings of a stop are at most two radii apart, so a longer step, like an
    occupied ping, ends every stop before it.
    """
    leaves = (F.col("occ") != 0) | (F.col("distance_km") > 2 * radius_km * (1 + 1e-9) + 1e-6)
    free = running(enriched, ["cab_id"], ping_order(), leaves.cast("int"), "stay").where("occ = 0")
    long_enough = free.groupBy("cab_id", "stay").agg(F.min("ts").alias("a"), F.max("ts").alias("b")).where(F.col("b") - F.col("a") >= min_wait_s)
    stays = (free.join(long_enough.select("cab_id", "stay"), ["cab_id", "stay"], "left_semi").select("cab_id", "stay", *PING_ORDER)
             .repartition("cab_id", "stay").sortWithinPartitions("cab_id", "stay", *PING_ORDER))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (r for batch in batches for r in batch[["cab_id", "stay", "ts", "lat", "lng"]].itertuples(index=False, name=None))
        stops = ((cab, *stop) for (cab, _), pings in groupby(rows, key=lambda r: r[:2])
                 for stop in stops_of((p[2:] for p in pings), radius_km, min_wait_s))
        names = ["cab_id", "ts", "lat", "lng", "wait_s"]
        while part := list(islice(stops, 10_000)):
            yield pd.DataFrame(part, columns=names)

    return stays.mapInPandas(search, STOPS)


def _neighbours(places: DataFrame, radius_km: float) -> DataFrame:
    """Every place with each place within ``radius_km`` of it, itself included; the other's columns start with ``o_``."""
    reach = radius_km * (1 + 1e-9) + 1e-6  # a straight line is never longer than the way over the globe
    cell, axes = F.lit(2 * reach), globe_km(F.col("lat"), F.col("lng"))
    others = places.select(*[F.col(c).alias(f"o_{c}") for c in places.columns], *[F.floor(v / cell).alias(f"__{a}") for a, v in axes.items()])
    here = places
    for axis, v in axes.items():
        here = here.select("*", F.explode(F.sequence(F.floor((v - reach) / cell), F.floor((v + reach) / cell))).alias(f"__{axis}"))
    near = haversine_km(F.col("lat"), F.col("lng"), F.col("o_lat"), F.col("o_lng")) <= radius_km
    return here.join(others, [f"__{a}" for a in axes]).where(near)


def _joined_up(links: DataFrame) -> DataFrame:
    """``node, root`` for all linked nodes but the roots; a root is the least node that links lead to.

    ``links`` has columns ``a`` and ``b``. Each round hangs every node's
    neighbours on the least of them, first the greater ones, then the lesser,
    so even long chains of links need few rounds.
    """
    edges, before = links.where("a <> b").select("a", "b").distinct().checkpoint(), None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
        least = F.least("a", F.min("b").over(Window.partitionBy("a")))
        greater = both.withColumn("m", least).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lesser = greater.withColumn("m", F.min("b").over(Window.partitionBy("a")))
        edges = (lesser.select("a", F.col("m").alias("b")).unionByName(lesser.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
                 .distinct().checkpoint())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def taxi_stands(stops: DataFrame, radius_km: float = 0.1, min_stops: int = 5) -> DataFrame:
    """One row per stand: ``stand_id, lat, lng, stops, cabs, wait_s``.

    A stop is busy if ``min_stops`` stops, itself included, lie within
    ``radius_km``; busy stops within that distance share a stand. Its id is the
    least ``<cab_id>_<ts>`` of its stops, its place their mean.
    """
    small = F.lit(radius_km / math.sqrt(3) * (1 - 1e-6))
    node = F.concat_ws(",", *[F.floor(v / small) for v in globe_km(F.col("lat"), F.col("lng")).values()])
    places = stops.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("n"))
    busy = (_neighbours(places, radius_km).groupBy(*PLACE).agg(F.sum("o_n").alias("near")).where(F.col("near") >= min_stops)
            .select(*PLACE, node.alias("node")).checkpoint())
    roots = _joined_up(_neighbours(busy, radius_km).select(F.col("node").alias("a"), F.col("o_node").alias("b")))
    stand = busy.join(roots, "node", "left").select(*PLACE, F.coalesce("root", "node").alias("stand"))
    by_cab = stops.join(stand, list(PLACE)).groupBy("stand", "cab_id").agg(
        F.min(F.concat("cab_id", F.lit("_"), F.col("ts").cast("string"))).alias("first"), F.sum("lat").alias("lat"), F.sum("lng").alias("lng"),
        F.count(F.lit(1)).alias("stops"), F.sum("wait_s").alias("wait_s"))
    return by_cab.groupBy("stand").agg(
        F.min("first").alias("stand_id"), (F.sum("lat") / F.sum("stops")).alias("lat"), (F.sum("lng") / F.sum("stops")).alias("lng"),
        F.sum("stops").alias("stops"), F.count(F.lit(1)).alias("cabs"), F.sum("wait_s").alias("wait_s")).drop("stand")
