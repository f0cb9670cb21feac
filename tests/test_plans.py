"""Plan shape: no Python evaluation, pruned scans, and one big shuffle from pings to segments."""

import re

import pytest

from fleettrace.operators.segments import segments
from fleettrace.plans import batch, queries
from fleettrace.sources.tables import TableStore

BATCH_QUERIES = [n for n in dir(queries) if not n.startswith("_") and callable(getattr(queries, n))
                 and n not in {"profile_keys"} and getattr(getattr(queries, n), "__module__", "") == queries.__name__
                 and not n.startswith(("stream_", "resume_", "available_cabs", "export_rollup", "serve_map", "serve_position_report",
                                       "build_", "prepare_", "register_", "publish_", "run_", "quarantine_",
                                       "segments_text", "order_pings", "ordered_profile"))]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_evaluation(spark, data_root, name):
    plan = _plan(getattr(queries, name)(spark, str(data_root / "sf0.001")))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_trace_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(queries.parse_pings(spark, str(data_root / "sf0.001")))
    assert "ReadSchema: struct<path:string,line:string>" in plan


def test_segments_shuffle_the_pings_once(spark, data_root):
    df = queries._segments(spark, str(data_root / "sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    plan = _plan(df)
    final = plan.split("Initial Plan")[0]
    shuffles = [line for line in final.splitlines() if "ReusedExchange" not in line
                and re.search(r"Exchange hashpartitioning\(cab_id#\d+, ts_bucket#\d+L?, \d+\)", line)]
    # Both series steps and their edge branches read one shuffle of the pings;
    # every other reading of it is a reused exchange.
    assert len(shuffles) == 1
    assert "ReusedExchange" in final


@pytest.mark.parametrize("name", ["hourly_activity", "weekday_report", "cab_shift_summary",
                                  "free_cabs_near_pickups"])
def test_the_archive_is_read_and_shuffled_once(spark, data_root, name):
    df = getattr(queries, name)(spark, str(data_root / "sf0.001"))
    df.collect()
    final = _plan(df).split("Initial Plan")[0]
    assert len(re.findall(r"FileScan parquet", final)) == 1


def test_segments_of_the_stored_facts_do_not_shuffle_pings(spark, data_root, scratch):
    store = TableStore(spark, scratch)
    batch.prepare_trace_data(store, queries._lines(spark, str(data_root / "sf0.001")))
    batch.build_master_table(store)
    df = segments(batch.stored_facts(store))
    df.collect()
    final = _plan(df).split("Initial Plan")[0]
    assert "Bucketed: true" in final
    # All that moves is the first time of each cab and hour.
    moved = re.findall(r"Exchange hashpartitioning.*\n.*", final)
    assert len(moved) == 1 and re.search(r"HashAggregate\(keys=\[cab_id#\d+, ts_bucket#\d+L\], functions=\[min\(ts", moved[0])


def test_listing_every_ping_reads_and_shuffles_the_archive_once(spark, data_root):
    df = queries.calendar_facts_pacific(spark, str(data_root / "sf0.001"))
    df.collect()
    final = _plan(df).split("Initial Plan")[0]
    assert len(re.findall(r"FileScan parquet", final)) == 1
    assert not re.search(r"Exchange hashpartitioning\(cab_id#\d+, lat#", final)
