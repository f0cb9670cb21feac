"""Versioned tables, text round trips, external tables and keyed serving upserts."""

import csv
import hashlib
import io
import os

from pyspark.sql import functions as F

from fleettrace.operators.enrich import enrich_pings
from fleettrace.operators.parse import parse_pings
from fleettrace.operators.segments import segments
from fleettrace.sources import serving
from fleettrace.sources.tables import TableStore, committed_versions
from fleettrace.sources.text_tables import (read_enriched_csv, read_segments_text, register_enriched_table,
                                            write_enriched_csv, write_segments_text)


def _lines(spark):
    rows = [("traces/ a b+c .txt", "37.75 -122.40 0 1211184000"),
            ("traces/ a b+c .txt", "37.76 -122.40 1 1211184600"),
            ("traces/ a b+c .txt", "37.76 -122.40 1 1211184600"),
            ("traces/ a b+c .txt", "37.77 -122.41 0 1211185200"),
            ("traces/ a b+c .txt", "37.77 -122.41 1 4102444800"),
            ('traces/q"u,o te.txt', "1e-4 0.0001 0 999999999"),
            ('traces/q"u,o te.txt', "0.0001 0.00012 1 999999999"),
            ("traces/été.txt", "-0.5 179.99999 0 5"),
            ("traces/été.txt", "-0.5 -179.99999 1 6"),
            ("traces/été.txt", "-0.5 -179.99990 0 7")]
    return spark.createDataFrame(rows, "path string, line string")


def test_enriched_csv_round_trip_is_exact_and_sorted(spark, scratch):
    store = TableStore(spark, scratch)
    enriched = enrich_pings(parse_pings(_lines(spark)))
    path = write_enriched_csv(store, enriched)
    back = read_enriched_csv(spark, path)
    assert sorted(back.collect()) == sorted(enriched.collect())
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in files)
    times = [int(row[4]) for row in csv.reader(io.StringIO(text), escapechar="\\", doublequote=False)]
    assert len(times) == 9 and times == sorted(times)


def test_external_table_drop_keeps_files(spark, scratch):
    store = TableStore(spark, scratch)
    path = write_enriched_csv(store, enrich_pings(parse_pings(_lines(spark))))
    table = register_enriched_table(spark, "enriched_test", path)
    assert table.count() == 9
    spark.sql("DROP TABLE enriched_test")
    assert read_enriched_csv(spark, path).count() == 9


def test_segments_text_round_trip(spark, scratch):
    store = TableStore(spark, scratch)
    segs = segments(enrich_pings(parse_pings(_lines(spark))))
    path = write_segments_text(store, segs)
    assert sorted(read_segments_text(spark, path).collect()) == sorted(segs.collect())
    assert {r.cab_id for r in segs.collect()} == {" a b+c ", "été"}


def test_versions_replace_without_deleting(spark, scratch):
    store = TableStore(spark, scratch)
    store.write("t", spark.range(3))
    store.write("t", spark.range(5))
    assert store.read("t").count() == 5
    assert len(committed_versions(spark, store.table_path("t"))) == 2
    os.makedirs(f"{store.table_path('t')}/v=99999999999999999999-dead", exist_ok=True)
    assert store.read("t").count() == 5


def test_serving_upsert_keeps_other_keys_and_is_idempotent(spark, scratch):
    store = TableStore(spark, scratch)
    old = spark.createDataFrame([("k1", 1.0), ("k2", 2.0)], "row_key string, v double")
    new = spark.createDataFrame([("k2", 20.0), ("k3", 30.0)], "row_key string, v double")
    first = serving.publish(store, "served", new, ["row_key"], old)
    assert sorted(first.collect()) == sorted([("k1", 1.0), ("k2", 20.0), ("k3", 30.0)])
    again = serving.publish(store, "served", new, ["row_key"], old)
    assert sorted(again.collect()) == sorted(first.collect())


def test_lookup_is_exact(spark, scratch):
    df = spark.createDataFrame([("2008_5_Mon-8", 1), ("2008_5_mon-8", 2), ("2008_5_Mon-08", 3)], "row_key string, v int")
    df.write.parquet(f"{scratch}/served")
    got = serving.lookup(spark, f"{scratch}/served", "row_key", ["2008_5_Mon-8"]).collect()
    assert [r.v for r in got] == [1]
    plan = serving.lookup(spark, f"{scratch}/served", "row_key", ["a", "b"])._jdf.queryExecution().executedPlan().toString()
    assert "In(row_key" in plan


def _rows_scanned(df) -> int:
    """Rows that the scan of a collected query gave out, before its filter."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        plan = plan.executedPlan()
    return plan.collectLeaves().apply(0).metrics().apply("numOutputRows").value()


def test_a_lookup_reads_few_row_groups(spark, scratch):
    store = TableStore(spark, scratch)
    rows = spark.range(200_000).select(F.sha2(F.col("id").cast("string"), 256).alias("row_key"), "id")
    path = serving.write_indexed(store, "served", rows, ["row_key"], {"parquet.block.size": "262144"})
    wanted, absent = (hashlib.sha256(text).hexdigest() for text in (b"77", b"no such key"))
    found = serving.lookup(spark, path, "row_key", [wanted])
    assert _rows_scanned(found) < 20_000 and [r.id for r in found.collect()] == [77]
    assert _rows_scanned(serving.lookup(spark, path, "row_key", [absent])) == 0
