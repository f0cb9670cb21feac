"""Shifts, cleaning, free cabs, archive merging and map tiles on small fleets worked out by hand. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from fleettrace.operators import merging, nearby, shifts, tiles
from fleettrace.operators.enrich import enrich_pings
from fleettrace.operators.parse import parse_pings
from fleettrace.schemas import PING_COLUMNS
from fleettrace.sources.feed import FEED_SCHEMA

PINGS = "cab_id string, lat double, lng double, occ int, ts bigint"
DAY = 1211155200  # 2008-05-19 00:00 UTC
HOUR = 3600
KM = 1 / 111.195  # degrees of latitude


def compact(spark, rows):
    return enrich_pings(spark.createDataFrame(rows, PINGS), keep_helpers=True, compact=True)


def test_a_break_past_midnight_takes_time_from_both_dates(spark):
    events = [(8, 1), (9, 0), (10, 1), (20, 0), (23, 0), (26, 0), (30, 1), (32, 1)]  # hours after midnight, occupancy
    rows = [("cab", 37.0, -122.0, occ, DAY + h * HOUR) for h, occ in events]
    got = {r.day: r for r in shifts.cab_shift_summary(compact(spark, rows + rows[:3])).collect()}
    assert set(got) == {19, 20}
    first, second = got[19], got[20]
    # The break runs from 20:00 to 06:00: three hours of the first date's pings, four of the second's.
    assert (first.break_ts, first.break_s, first.trips, first.idle_spells) == (DAY + 20 * HOUR, 10 * HOUR, 1, 2)
    assert first.on_duty_h == 12.0
    assert (second.break_ts, second.break_s, second.idle_spells) == (None, None, 0)
    assert second.on_duty_h == 2.0


def test_far_off_times_have_a_row_without_hours(spark):
    rows = [("cab", 0.0, 0.0, occ, ts) for occ, ts in [(0, -2**63), (1, 0), (0, 100), (1, 2**63 - 1)]]
    got = shifts.cab_shift_summary(compact(spark, rows)).collect()
    assert sorted(r.on_duty_h is None for r in got) == [False, True]


def test_only_cabs_whose_last_ping_is_free_near_and_recent_count(spark):
    t = DAY
    rows = [("asks", 37.0, 180.0, 0, t - 60), ("asks", 37.0, 180.0, 1, t),
            ("near", 37.0 + KM / 2, -180.0, 0, t - 600),  # across the date line, just recent enough
            ("nearest", 37.0 + KM / 4, 180.0, 0, t), ("nearest", 37.0 + KM / 4, 180.0, 0, t + 5),
            ("far", 37.0 + 1.1 * KM, 180.0, 0, t), ("old", 37.0, 180.0, 0, t - 601), ("later", 37.0, 180.0, 0, t + 1),
            ("busy", 37.0, 180.0, 0, t - 30), ("busy", 37.0, 180.0, 1, t),
            ("alone", -89.9, 10.0, 0, t - 1), ("alone", -89.9, 10.0, 1, t)]
    found = nearby.free_cabs_near_pickups(compact(spark, rows + rows)).collect()
    got = {r.cab_id: (r.free_cabs, r.nearest_km) for r in found}
    assert len(found) == 3 and got["alone"] == (0, None)
    assert got["asks"] == (2, pytest.approx(0.25, rel=1e-3))
    assert got["busy"] == got["asks"]


def test_the_merged_archive_reads_back_and_merges_again_unchanged(spark):
    lines = spark.createDataFrame([("traces/a b.txt", "37.0 -122 0 5"), ("traces/a b.txt", "37.00 -122.0 0 5"), ("traces/a b.txt", "junk"),
                                   ("traces/c.txt.txt", "0.00000001 12345678901 1 7"), ("traces/_cabs.txt", "a b")], "path string, line string")
    values = ["a b,37,-122,0,5", "(a b,37,-122,1,5)", "_x,1,1,0,1", "a/b,1,1,0,1", "junk", None]
    messages = spark.createDataFrame([(None, v, "t", 0, k, None) for k, v in enumerate(values)], FEED_SCHEMA)
    merged = merging.merge_feed(lines, messages)
    pings = sorted(merged.select(*PING_COLUMNS, "in_archive", "in_feed").collect())
    assert [tuple(r) for r in pings] == [("a b", 37.0, -122.0, 0, 5, True, True), ("a b", 37.0, -122.0, 1, 5, False, True),
                                         ("c.txt", 1e-8, 12345678901.0, 1, 7, True, False)]
    archive = merging.archive_lines(merged)
    assert sorted(parse_pings(archive).collect()) == [r[:5] for r in pings]
    assert sorted(merging.archive_lines(merging.merge_feed(archive, messages)).collect()) == sorted(archive.collect())
    assert sorted(r.offset for r in merging.unmergeable_messages(messages).collect()) == [2, 3, 4, 5]


def test_tiles_cover_the_whole_globe(spark):
    places = [("nw", 89.0, -180.0), ("se", -89.0, 179.99), ("wraps", 0.0, 180.0), ("sf", 37.7749, -122.4194)]
    rows = spark.createDataFrame([(n, lat, lng, 0, 1) for n, lat, lng in places], PINGS)
    got = {r.cabs[0].name: (r.tile_x, r.tile_y) for r in tiles.tile_documents(rows).collect()}
    assert got == {"nw": (0, 0), "se": (4095, 4095), "wraps": (0, 2048), "sf": (655, 1583)}


def test_documents_list_cabs_in_byte_order(spark):
    rows = spark.createDataFrame([(n, 1.0, 1.0, None, None) for n in ("é", "b", "B")], PINGS)
    assert [c.name for c in tiles.tile_documents(rows).select(F.explode("cabs").alias("c")).select("c.*").collect()] == ["B", "b", "é"]
