"""The hand-checked fleet through every stage of the pipeline."""

import pytest
from pyspark.sql import functions as F

from fleettrace.operators import idle, positions, rollups
from fleettrace.operators.enrich import enrich_pings, facts_of
from fleettrace.operators.parse import parse_pings
from fleettrace.operators.segments import segments
from fleettrace.sources.traces import read_trace_files
from tests.golden import GOLDEN, SEGMENTS, trace_rows, write_archive

TOL = 1e-6


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(trace_rows(), "path string, line string")


@pytest.fixture()
def enriched(lines):
    return enrich_pings(parse_pings(lines))


def test_enrichment_matches_hand_computed_steps(enriched):
    got = {(r.cab_id, r.ts): r for r in enriched.collect()}
    assert len(got) == len(GOLDEN)
    for cab, _, _, _, ts, dist, pick, drop in GOLDEN:
        row = got[(cab, ts)]
        assert row.distance_km == pytest.approx(dist, abs=TOL)
        assert (row.pickup, row.dropoff) == (pick, drop)


def test_text_files_give_the_same_pings_as_the_table(spark, scratch, lines):
    folder = write_archive(f"{scratch}/traces")
    from_files = parse_pings(read_trace_files(spark, folder + "/*"))
    assert sorted(from_files.collect()) == sorted(parse_pings(lines).collect())


def test_segments_and_both_idle_rules(enriched):
    segs = segments(enriched).cache()
    got = {r.segment_id: r for r in segs.collect()}
    assert set(got) == set(SEGMENTS)
    for sid, (kind, duration, _, _) in SEGMENTS.items():
        assert got[sid].duration_s == duration
        assert (got[sid].is_trip, got[sid].is_idle) == ((1, 0) if kind == "trip" else (0, 1))
    loose = {r.segment_id for r in idle.longest_idle(segs).collect()}
    strict = {r.segment_id for r in idle.longest_idle_strict(segs).collect()}
    assert loose == {s for s, v in SEGMENTS.items() if v[2]}
    assert strict == {s for s, v in SEGMENTS.items() if v[3]}
    assert strict <= loose


def _check(rows, expected):
    assert len(rows) == len(expected)
    for key, values in expected.items():
        row = rows[key]
        for name, value in zip(("occupancy", "pickups", "dropoffs", "distance_km"), values):
            assert row[name] == pytest.approx(value, abs=TOL), (key, name)


def test_rollups(enriched):
    facts = facts_of(enriched)
    hourly = rollups.hourly_activity(facts)
    _check({(r.month, r.day, r.hour): r for r in hourly.collect()}, {
        (5, 19, 8): (0.6, 2, 1, 3.102872), (5, 19, 9): (0, 0, 1, 1.417363),
        (5, 26, 8): (2 / 3, 1, 1, 1.111951), (5, 31, 23): (1, 0, 0, 0), (6, 26, 8): (0.5, 2, 2, 2.223902)})
    _check({(r.month, r.day): r for r in rollups.daily_activity(facts).collect()}, {
        (5, 19): (0.5, 2, 2, 4.520235), (5, 26): (2 / 3, 1, 1, 1.111951), (5, 31): (1, 0, 0, 0),
        (6, 26): (0.5, 2, 2, 2.223902)})
    _check({r.month: r for r in rollups.monthly_activity(facts).collect()}, {
        5: (0.6, 3, 3, 5.632186), 6: (0.5, 2, 2, 2.223902)})
    profile = rollups.weekday_hour_profile(hourly)
    _check({(r.month, r.dow, r.hour): r for r in profile.collect()}, {
        (5, "Mon", 8): (0.633333, 1.5, 1, 4.214823), (5, "Mon", 9): (0, 0, 1, 1.417363),
        (5, "Sat", 23): (1, 0, 0, 0), (6, "Thu", 8): (0.5, 2, 2, 2.223902)})
    totals = {(r.month, r.dow): r for r in rollups.weekday_totals(profile).collect()}
    expected = {(5, "Mon"): (0.316667, 1.5, 2, 2.816093), (5, "Sat"): (1, 0, 0, 0), (6, "Thu"): (0.5, 2, 2, 2.223902)}
    assert set(totals) == set(expected)
    for key, (occ, pick, drop, dist) in expected.items():
        r = totals[key]
        assert (r.avg_occupancy, r.total_pickups, r.total_dropoffs, r.avg_distance_km) == pytest.approx(
            (occ, pick, drop, dist), abs=TOL)


def test_latest_and_free_positions(lines):
    latest = positions.latest_positions(parse_pings(lines))
    got = {r.cab_id: (r.ts, r.occ) for r in latest.collect()}
    assert got == {"new_alpha": (1211188200, 0), "new_bravo": (1214468820, 1), "new_charlie": (1212278399, 1)}
    free = [r.cab_id for r in positions.available_cabs(latest).collect()]
    assert free == ["new_alpha"]


def test_pacific_calendar_whatever_the_session_zone(spark):
    from fleettrace.functions import calendar_columns
    cal = calendar_columns(F.col("ts"), "America/Los_Angeles")
    row = spark.range(1).select(F.lit(1211184000).cast("bigint").alias("ts")).select(
        *[c.alias(n) for n, c in cal.items()]).first()
    assert (row.year, row.month, row.day, row.hour, row.dow) == (2008, 5, 19, 1, "Mon")
