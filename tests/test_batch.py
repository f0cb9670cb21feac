"""The batch chain: restarts, repeated runs, strict mode, tables written alongside, far-off times."""

import os

import pytest
from pyspark.sql import functions as F

from fleettrace.functions import calendar_columns
from fleettrace.operators import idle, rollups
from fleettrace.operators.enrich import enrich_pings, facts_of
from fleettrace.operators.parse import parse_pings
from fleettrace.operators.segments import segments
from fleettrace.plans import batch, queries
from fleettrace.sources.tables import TableStore
from fleettrace.sources.text_tables import read_ordered_text
from fleettrace.sources.traces import read_trace_table
from tests.compare import diff, rows_of_spark

STEPS = ["prepare_trace_data", "build_master_table", "build_segments_table", "build_idle_tables", "build_trip_duration_table",
         "build_rollup_tables", "publish_profile_serving", "publish_idle_serving", "build_weekday_stats"]
TABLES = ["facts", "segments", "max_idle", "longest_idle", "trip_duration", "hourly", "daily", "monthly", "profile",
          "served_profile", "served_idle", "weekday_stats"]


def made_up_lines(spark):
    """Three made-up cabs over three days, with a repeated ping and a line that does not parse."""
    rows = [(f"traces/c{c}.txt", f"37.7{c} -122.4{k % 10} {(k // 3 + c) % 2} {1211184000 + 5000 * k}") for c in range(3) for k in range(50)]
    return spark.createDataFrame([*rows, rows[7], ("traces/c0.txt", "no ping")], "path string, line string")


def tables_of(store):
    return {name: rows_of_spark(store.read(name).select(*sorted(store.read(name).columns))) for name in TABLES}


def test_a_chain_stopped_anywhere_can_be_run_again(spark, scratch, monkeypatch):
    lines = made_up_lines(spark)
    whole = TableStore(spark, f"{scratch}/whole")
    report = rows_of_spark(batch.run_batch_jobs(whole, lines))
    want = tables_of(whole)
    stopped = TableStore(spark, f"{scratch}/stopped")
    for step in STEPS[2::3]:
        with monkeypatch.context() as patch:
            patch.setattr(batch, step, lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
            with pytest.raises(RuntimeError, match="stopped"):
                batch.run_batch_jobs(stopped, lines)
    for _ in range(2):
        assert diff(rows_of_spark(batch.run_batch_jobs(stopped, lines)), report) == []
        for name, rows in tables_of(stopped).items():
            assert diff(rows, want[name]) == [], name


def test_strict_mode_stops_on_a_bad_line(spark, scratch):
    with pytest.raises(Exception):
        batch.run_batch_jobs(TableStore(spark, scratch), made_up_lines(spark), config=batch.BatchConfig(strict=True))


def test_rollup_tables_equal_their_own_queries(spark, scratch):
    facts = facts_of(enrich_pings(parse_pings(made_up_lines(spark))))
    store = TableStore(spark, scratch)
    batch.build_rollup_tables(store, facts)
    hourly = rollups.hourly_activity(facts)
    for name, own in {"hourly": hourly, "daily": rollups.daily_activity(facts), "monthly": rollups.monthly_activity(facts),
                      "profile": rollups.weekday_hour_profile(hourly)}.items():
        assert store.read(name).columns == own.columns
        assert diff(rows_of_spark(store.read(name)), rows_of_spark(own)) == [], name


def test_times_in_milliseconds_keep_their_segments(spark):
    lines = spark.createDataFrame([("traces/a.txt", f"37.7 -122.4 {k % 2} {1211184000000 + 60 * k}") for k in range(6)],
                                  "path string, line string")
    segs = segments(enrich_pings(parse_pings(lines)))
    assert segs.where("year = 40350").count() == 4
    assert idle.longest_idle(segs).count() == 4 and idle.longest_idle_strict(segs).count() == 2


def test_times_without_a_calendar_have_no_weekday(spark):
    cal = calendar_columns(F.col("ts"))
    row = spark.createDataFrame([(2**62,)], "ts long").select(*[c.alias(n) for n, c in cal.items()]).first()
    assert list(row) == [None] * 5
    nowhere = spark.createDataFrame([("traces/a.txt", f"37.7 -122.4 {k % 2} {2**62 + 60 * k}") for k in range(6)], "path string, line string")
    segs = segments(enrich_pings(parse_pings(nowhere)))
    assert idle.longest_idle(segs).count() == 4 and idle.longest_idle_strict(segs).count() == 2


def test_a_managed_table_survives_registration(spark, data_root):
    spark.sql("CREATE TABLE IF NOT EXISTS enriched USING parquet AS SELECT 1 AS own")
    try:
        assert queries.register_enriched_table(spark, str(data_root / "sf0.001")).count() > 0
        assert [r.own for r in spark.table("enriched").collect()] == [1]
        from fleettrace.sources.tables import register_external_table
        with pytest.raises(ValueError, match="not an external table"):
            register_external_table(spark, "enriched", "/nowhere")
    finally:
        spark.sql("DROP TABLE enriched")  # made by this test


def test_exported_rollups_read_back_in_published_order(spark, data_root, scratch):
    store = TableStore(spark, scratch)
    facts = facts_of(enrich_pings(parse_pings(read_trace_table(spark, str(data_root / "odd" / "trace_lines.parquet"))), compact=True))
    for _ in range(2):  # a second run replaces the texts of the first
        batch.build_rollup_tables(store, facts)
        exported = batch.export_rollup_tables(store)
    for rollup, order in rollups.ROLLUP_ORDERS.items():
        if rollup == "profile":
            continue
        table = store.read(rollup)
        path = store.latest(f"{rollup}_text")
        lines = [line for name in sorted(os.listdir(path)) if name.startswith("part-") for line in open(f"{path}/{name}", encoding="utf-8").read().splitlines()]
        years = [line.split(",")[0] for line in lines]
        rows = exported.where(F.col("rollup") == rollup).orderBy("position").collect()
        assert [r.position for r in rows] == list(range(1, table.count() + 1)) and [str(r.year) for r in rows] == years
        keys = [[r[c] for c in order] for r in rows]
        assert keys == sorted(keys)
        back = read_ordered_text(store, f"{rollup}_text", table.schema)
        assert sorted(map(str, back.collect())) == sorted(map(str, table.collect()))
