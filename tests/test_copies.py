"""Identical pings are collapsed before windows and restored exactly afterwards."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleettrace.functions import haversine_km
from fleettrace.operators import enrich
from fleettrace.operators.enrich import enrich_pings, expand_copies
from fleettrace.operators.parse import parse_pings


def _lines(seed: int):
    rng = random.Random(seed)
    rows = []
    for cab in ("hot", "b", "c d"):
        ts = 1211184000
        for _ in range(60):
            ts += rng.choice([0, 1, 30, 600])
            line = f"{37.7 + rng.randint(0, 9) / 100:.2f} -122.4{rng.randint(0, 9)} {rng.randint(0, 1)} {ts}"
            # A few pings are stored many times over: one group of copies dominates.
            times = 3000 if (cab == "hot" and rng.random() < 0.05) else rng.choice([1, 1, 1, 2])
            rows += [(f"traces/{cab}.txt", line)] * times
    return rows


def _plain_enrichment(pings):
    w = Window.partitionBy("cab_id").orderBy("ts", "occ", "lat", "lng")
    lagged = pings.select("*", *[F.lag(c).over(w).alias(f"p_{c}") for c in ("lat", "lng", "occ", "ts")])
    has = F.col("p_ts").isNotNull()
    return lagged.select(
        "cab_id", "lat", "lng", "occ", "ts",
        F.when(has, haversine_km(F.col("p_lat"), F.col("p_lng"), F.col("lat"), F.col("lng"))).otherwise(0.0)
        .alias("distance_km"),
        F.when(has & (F.col("occ") > F.col("p_occ")), 1).otherwise(0).alias("pickup"),
        F.when(has & (F.col("occ") < F.col("p_occ")), 1).otherwise(0).alias("dropoff"))


@pytest.mark.parametrize("seed", [1, 2])
def test_collapsed_enrichment_equals_a_plain_window(spark, seed):
    pings = parse_pings(spark.createDataFrame(_lines(seed), "path string, line string"))
    got = sorted(enrich_pings(pings).collect())
    want = sorted(_plain_enrichment(pings).collect())
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[:5] == b[:5] and a[6:] == b[6:] and math.isclose(a[5], b[5], abs_tol=1e-9)


def test_expansion_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(enrich, "EXPAND_CHUNK", 4)
    compact = spark.createDataFrame([("a", 1.0, 2.0, 1, 5, 0.5, 1, 0, 10), ("b", 1.0, 2.0, 0, 6, 0.0, 0, 0, 1)],
                                    "cab_id string, lat double, lng double, occ int, ts bigint, distance_km double, "
                                    "pickup int, dropoff int, copies bigint")
    rows = expand_copies(compact).collect()
    a = [r for r in rows if r.cab_id == "a"]
    assert len(a) == 10 and len(rows) == 11
    assert sorted((r.distance_km, r.pickup) for r in a) == [(0.0, 0)] * 9 + [(0.5, 1)]


def test_many_tasks_make_the_copies_of_one_ping(spark):
    row = ("a", 1.0, 2.0, 1, 5, 40 * enrich.EXPAND_CHUNK + 3)
    rows = enrich.expand_rows(spark.createDataFrame([row], "cab_id string, lat double, lng double, occ int, ts bigint, copies bigint"))
    made = [r["count"] for r in rows.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(made) == row[-1] and len(made) > 4 and max(made) < row[-1] / 3


def _brute_trips(lines):
    by_cab = {}
    for path, line in lines:
        lat, lng, occ, ts = line.split(" ")
        by_cab.setdefault(path[len("traces/"):-len(".txt")], []).append((int(ts), int(occ), float(lat), float(lng)))
    out = {}
    for cab, pings in by_cab.items():
        pings.sort()
        flags = [i > 0 and pings[i][1] != pings[i - 1][1] for i in range(len(pings))]
        trans = [i for i, f in enumerate(flags) if f]
        for a, b in zip(trans, trans[1:]):
            start, end = pings[a], pings[b]
            if pings[a][1] > pings[a - 1][1] and end[0] - start[0] > 0:
                out[f"{cab}_{start[0]}"] = (end[0] - start[0], b - a)
    return out
