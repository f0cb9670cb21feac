"""Laws that hold between the outputs, on real tables."""

import math

import pytest
from pyspark.sql import functions as F

from fleettrace.operators import idle, rollups
from fleettrace.operators.enrich import enrich_pings, facts_of
from fleettrace.operators.feed import decode_messages, quarantine_messages
from fleettrace.operators.parse import parse_pings, quarantine_trace_lines
from fleettrace.operators.segments import segments
from fleettrace.sources.feed import read_feed_table
from fleettrace.sources.traces import read_trace_lines, read_trace_table


@pytest.fixture(scope="module")
def lines(spark, data_root):
    return read_trace_table(spark, str(data_root / "sf0.01" / "trace_lines.parquet"))


@pytest.fixture(scope="module")
def facts(lines):
    return facts_of(enrich_pings(parse_pings(lines), keep_helpers=True, compact=True)).cache()


def _close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_daily_sums_equal_hourly_sums_and_monthly_equal_daily(facts):
    hourly = rollups.hourly_activity(facts).groupBy("year", "month", "day").agg(
        F.sum("pickups").alias("p"), F.sum("dropoffs").alias("d"), F.sum("distance_km").alias("k"))
    daily = {(r.year, r.month, r.day): r for r in rollups.daily_activity(facts).collect()}
    for r in hourly.collect():
        day = daily[(r.year, r.month, r.day)]
        assert (day.pickups, day.dropoffs) == (r.p, r.d) and _close(day.distance_km, r.k)
    monthly = {(r.year, r.month): r for r in rollups.monthly_activity(facts).collect()}
    for (y, m), row in monthly.items():
        days = [d for k, d in daily.items() if k[:2] == (y, m)]
        assert row.pickups == sum(d.pickups for d in days)
        assert _close(row.distance_km, sum(d.distance_km for d in days))


def test_cab_days_add_up_to_fleet_days(facts):
    per_cab = rollups.cab_daily_activity(facts).groupBy("year", "month", "day").agg(
        F.sum("pickups").alias("p"), F.sum("dropoffs").alias("d"), F.sum("distance_km").alias("k"),
        F.sum("pings").alias("n"))
    daily = {(r.year, r.month, r.day): r for r in rollups.daily_activity(facts).collect()}
    active = rollups.hourly_active_cabs(facts).groupBy("year", "month", "day").agg(F.sum("pings").alias("n"))
    pings = {(r.year, r.month, r.day): r.n for r in active.collect()}
    for r in per_cab.collect():
        day = daily[(r.year, r.month, r.day)]
        assert (day.pickups, day.dropoffs) == (r.p, r.d) and _close(day.distance_km, r.k)
        assert pings[(r.year, r.month, r.day)] == r.n


def test_pickups_and_dropoffs_alternate_per_cab(facts):
    per_cab = facts.groupBy("cab_id").agg(F.sum("pickup").alias("p"), F.sum("dropoff").alias("d")).collect()
    assert all(abs(r.p - r.d) <= 1 for r in per_cab)


def test_strict_shift_breaks_are_a_subset(facts):
    segs = segments(facts)
    loose = {r.segment_id for r in idle.longest_idle(segs).collect()}
    strict = {r.segment_id for r in idle.longest_idle_strict(segs).collect()}
    assert strict <= loose and strict


def test_every_line_and_message_lands_exactly_once(spark, data_root, lines):
    assert parse_pings(lines).count() + quarantine_trace_lines(lines).count() == read_trace_lines(lines).count()
    feed = read_feed_table(spark, str(data_root / "odd" / "feed_messages.parquet"))
    assert decode_messages(feed).count() + quarantine_messages(feed).count() == feed.count()


def test_results_ignore_input_partitioning(lines):
    once = sorted(rollups.hourly_activity(facts_of(enrich_pings(parse_pings(lines)))).collect())
    shuffled = sorted(rollups.hourly_activity(facts_of(enrich_pings(parse_pings(lines.repartition(13))))).collect())
    assert len(once) == len(shuffled)
    for a, b in zip(once, shuffled):
        assert a[:5] == b[:5] and a[6:8] == b[6:8] and _close(a[5], b[5]) and _close(a[8], b[8])
