"""Stops and taxi stands against a plain search over all pairs. All rows are made up."""

import random

import pytest

from fleettrace.operators import stands
from fleettrace.operators.enrich import enrich_pings

KM = 1 / 111.195  # degrees of latitude
T = 1211155200


def plain_stops(pings):
    """Stops of one cab's ordered (ts, occ, lat, lng) pings, as defined."""
    at, found = 0, []
    while at < len(pings):
        end = at
        while pings[at][1] == 0 and end + 1 < len(pings) and pings[end + 1][1] == 0 and stands._km((0, *pings[at][2:]), (0, *pings[end + 1][2:])) <= 0.1:
            end += 1
        if pings[at][1] == 0 and pings[end][0] - pings[at][0] >= 300:
            found.append((pings[at][0], *pings[at][2:], pings[end][0] - pings[at][0]))
            at = end
        at += 1
    return found


def plain_stands(stops):
    near = {a: [b for b in stops if stands._km(a[1:4], b[1:4]) <= 0.1] for a in stops}
    busy, groups = {a for a in stops if len(near[a]) >= 5}, []
    while busy:
        group, todo = set(), [busy.pop()]
        while todo:
            a = todo.pop()
            group.add(a)
            todo += [b for b in near[a] if b in busy]
            busy -= set(near[a])
        groups.append(group)
    return sorted((min(f"{s[0]}_{s[1]}" for s in g), sum(s[2] for s in g) / len(g), sum(s[3] for s in g) / len(g), len(g),
                   len({s[0] for s in g}), sum(s[4] for s in g)) for g in groups)


def test_stops_equal_a_plain_search(spark):
    draw, cabs = random.Random(4), {}
    for cab in ("a", "b", "c"):
        lat, lng, ts, pings = 37.0, -122.0, T, set()
        for _ in range(600):
            ts += draw.choice([0, 30, 60, 90])
            lat += draw.choice([0, 0, 0.02, -0.03, 0.06, 0.5]) * KM
            pings.add((ts, int(draw.random() < 0.05), lat, lng))
        cabs[cab] = sorted(pings)
    rows = [(cab, lat, lng, occ, ts) for cab, pings in cabs.items() for ts, occ, lat, lng in pings]
    pings = enrich_pings(spark.createDataFrame(rows, "cab_id string, lat double, lng double, occ int, ts bigint"), keep_helpers=True, compact=True)
    want = sorted((cab, *stop) for cab, pings in cabs.items() for stop in plain_stops(pings))
    assert sorted(tuple(r) for r in stands.find_stops(pings).collect()) == want and len(want) > 20


@pytest.mark.parametrize("seed", [1, 2])
def test_stands_equal_a_plain_search(spark, seed):
    draw = random.Random(seed)
    stops = [(f"cab{draw.randrange(9)}", T + k, 37 + draw.uniform(0, 3) * KM, -122 + draw.uniform(0, 1) * KM, 300 + k) for k in range(300)]
    stops += [("row", T + k, 10 + 0.02 * k * KM, 179.9999 if k % 2 else -179.9999, 400) for k in range(200)]  # 4 km long, across the date line
    stops += [("one", T + k, 50.0, 8.0, 300) for k in range(5)] + [("few", T + k, 51.0, 8.0, 300) for k in range(4)]
    got = sorted(tuple(r) for r in stands.taxi_stands(spark.createDataFrame(stops, stands.STOPS)).select(
        "stand_id", "lat", "lng", "stops", "cabs", "wait_s").collect())
    want = plain_stands(stops)
    assert [(g[0], *g[3:]) for g in got] == [(w[0], *w[3:]) for w in want] and len(want) > 3
    assert [g[1:3] for g in got] == [pytest.approx(w[1:3]) for w in want]
    assert stands.taxi_stands(spark.createDataFrame([], stands.STOPS)).collect() == []
