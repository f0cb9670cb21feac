"""Activity tables that are kept current equal those worked out at once."""

import re

import pytest
from pyspark.sql import functions as F

from fleettrace.operators import rollups
from fleettrace.operators.enrich import enrich_pings, facts_of
from fleettrace.operators.feed import decode_messages
from fleettrace.operators.merging import merge_feed, unmergeable_messages
from fleettrace.operators.parse import parse_pings
from fleettrace.schemas import PING_COLUMNS
from fleettrace.sources.feed import export_feed_files, read_feed_stream, read_feed_table
from fleettrace.sources.tables import TableStore
from fleettrace.sources.traces import read_trace_table
from fleettrace.streaming.rollups import GRAINS, RollupTables, start_rollup_stream
from tests.compare import diff, rows_of_spark

WHOLE = {"hourly": rollups.hourly_activity, "daily": rollups.daily_activity, "monthly": rollups.monthly_activity}


def _check(tables: RollupTables, pings) -> None:
    facts = facts_of(enrich_pings(pings.select(*PING_COLUMNS).distinct(), compact=True)).persist()
    for grain in GRAINS:
        assert not diff(rows_of_spark(tables.read(grain)), rows_of_spark(WHOLE[grain](facts).select(*tables.read(grain).columns)))


@pytest.mark.parametrize("files", [1, 4])
def test_tables_equal_a_full_run_for_any_split_and_restart(spark, data_root, scratch, files):
    lines = read_trace_table(spark, str(data_root / "odd" / "trace_lines.parquet"))
    messages = read_feed_table(spark, str(data_root / "odd" / "feed_messages.parquet"))
    # The archive lacks every second date, so messages fall between its pings, before and after them.
    archive = parse_pings(lines).where(F.expr("ts div 86400 % 2 = 0"))
    export_feed_files(messages, f"{scratch}/feed", files)
    store = TableStore(spark, f"{scratch}/tables")
    for _ in range(2):  # the second start finds the stream's work done
        tables = RollupTables(store, archive)
        start_rollup_stream(read_feed_stream(spark, f"{scratch}/feed", 1), tables, f"{scratch}/ck", {"availableNow": True}).awaitTermination()
    merged = merge_feed(lines, messages).where(F.expr("in_feed OR ts div 86400 % 2 = 0"))
    _check(tables, merged)
    rejects = spark.read.parquet(store.table_path("rollup_rejects"))
    assert rejects.count() == unmergeable_messages(messages).count()
    assert tables.apply(messages) == []  # the same messages again change nothing


def _pings(spark, *rows):
    return spark.createDataFrame([(cab, 37.0 + k / 100, -122.0, occ, ts) for k, (cab, occ, ts) in enumerate(rows)],
                                 "cab_id string, lat double, lng double, occ int, ts bigint")


def test_only_dates_that_a_ping_changes_are_worked_out_again(spark, scratch):
    day = 86400
    old = _pings(spark, ("a", 0, 100), ("a", 1, day + 100), ("a", 0, 5 * day), ("b", 0, day), ("b", 1, 5 * day), ("c", 0, 9 * day))
    tables = RollupTables(TableStore(spark, scratch), old)
    _check(tables, old)
    late = _pings(spark, ("a", 1, day + 50)).withColumn("lat", F.lit(36.0))
    assert tables.add(late) == [1]  # the cab's next ping is on the same date
    last = _pings(spark, ("a", 0, day + 200)).withColumn("lat", F.lit(35.0))
    assert tables.add(last) == [1, 5]  # now its next one is on a later date
    newer = _pings(spark, ("d", 0, 12 * day), ("c", 1, 12 * day))
    assert tables.add(newer) == [12]
    _check(tables, old.union(late).union(last).union(newer))


def test_an_interrupted_batch_is_worked_out_again(spark, scratch, monkeypatch):
    day = 86400
    old, new = _pings(spark, ("a", 0, 100), ("a", 0, 3 * day)), _pings(spark, ("a", 1, 200)).withColumn("lat", F.lit(36.0))
    tables = RollupTables(TableStore(spark, scratch), old)

    def stop(dates):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(tables, "_update_activity", stop)
        with pytest.raises(KeyboardInterrupt):
            tables.add(new)
    tables = RollupTables(TableStore(spark, scratch))
    assert tables.add(new) == [0, 3]
    _check(tables, old.union(new))


def test_a_batch_of_known_and_new_pings_changes_what_the_new_ones_change(spark, scratch):
    day = 86400
    old = _pings(spark, ("a", 0, 100), ("a", 1, day + 100), ("b", 0, 3 * day), ("b", 1, 5 * day))
    tables = RollupTables(TableStore(spark, scratch), old.union(old))
    assert spark.read.parquet(tables.store.table_path("rollup_pings")).count() == 4
    new = _pings(spark, ("b", 1, 4 * day)).withColumn("lat", F.lit(36.0))
    assert tables.add(old.union(new).union(new)) == [4, 5]
    _check(tables, old.union(new))


def test_pings_are_never_moved_to_be_compared(spark, scratch, monkeypatch):
    tables, plans, write = RollupTables(TableStore(spark, scratch), _pings(spark, ("a", 0, 100), ("b", 1, 200))), [], TableStore.write

    def explained(store, name, df, *args, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(store, name, df, *args, **options)

    monkeypatch.setattr(TableStore, "write", explained)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to be sent to every task
    try:
        assert tables.add(_pings(spark, ("a", 1, 300))) == [0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plans and not [p for p in plans if re.search(r"hashpartitioning\([^)]*\blat#", p)]


def test_rejected_messages_are_found_without_a_join(spark, data_root):
    messages = read_feed_table(spark, str(data_root / "odd" / "feed_messages.parquet"))
    assert "Exchange" not in unmergeable_messages(messages)._jdf.queryExecution().executedPlan().toString()
