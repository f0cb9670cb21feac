"""The bucketed series operators equal a plain per-key window, for any bucket width."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleettrace.operators.series import running, shift, with_time_bucket


def _rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        # One hot key holds most rows; times repeat so ties are common.
        key = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", "c", "d e", "été"])
        ts = rng.randint(-50, 400)
        rows.append((key, ts, rng.randint(0, 2), rng.choice([0.5, 1.25, -3.0]), rng.randint(0, 9)))
    rows.append(("lonely", 7, 0, 0.0, 1))
    return rows


ORDER_COLUMNS = ("ts", "occ", "x", "v")


@pytest.mark.parametrize("seed,width", [(1, 1), (2, 7), (3, 50), (4, 10_000)])
@pytest.mark.parametrize("direction", ["previous", "next"])
def test_shift_equals_unbucketed_window(spark, seed, width, direction):
    df = spark.createDataFrame(_rows(seed), "k string, ts bigint, occ int, x double, v int")
    got = shift(with_time_bucket(df, "ts", width), ["k"], list(ORDER_COLUMNS), ["ts", "v"], direction, "n_")
    fn = F.lag if direction == "previous" else F.lead
    w = Window.partitionBy("k").orderBy(*ORDER_COLUMNS)
    want = df.select("*", fn("ts").over(w).alias("n_ts"), fn("v").over(w).alias("n_v"))
    cols = ["k", "ts", "occ", "x", "v", "n_ts", "n_v"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


@pytest.mark.parametrize("seed,width", [(5, 1), (6, 13), (7, 10_000)])
@pytest.mark.parametrize("how,inclusive", [("sum", True), ("sum", False), ("max", False), ("max", True)])
def test_running_equals_unbucketed_window(spark, seed, width, how, inclusive):
    df = spark.createDataFrame(_rows(seed), "k string, ts bigint, occ int, x double, v int")
    got = running(with_time_bucket(df, "ts", width), ["k"], list(ORDER_COLUMNS), F.col("v"), "r", how, inclusive)
    agg = F.sum if how == "sum" else F.max
    w = Window.partitionBy("k").orderBy(*ORDER_COLUMNS).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    expr = agg("v").over(w)
    if how == "sum":
        expr = F.coalesce(expr, F.lit(0))
    want = df.select("*", expr.alias("r"))
    cols = ["k", "ts", "occ", "x", "v", "r"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_window_is_partitioned_by_key_and_bucket(spark):
    df = spark.createDataFrame(_rows(8), "k string, ts bigint, occ int, x double, v int")
    plan = shift(with_time_bucket(df, "ts", 60), ["k"], list(ORDER_COLUMNS), ["ts"])._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(k#" in plan and "ts_bucket" in plan


@pytest.mark.parametrize("seed,width", [(9, 1), (10, 20), (11, 10_000)])
def test_next_time_equals_unbucketed_lead(spark, seed, width):
    from fleettrace.operators.series import next_time
    df = spark.createDataFrame(_rows(seed), "k string, ts bigint, occ int, x double, v int")
    got = next_time(with_time_bucket(df, "ts", width), ["k"], list(ORDER_COLUMNS))
    w = Window.partitionBy("k").orderBy(*ORDER_COLUMNS)
    want = df.select("*", F.lead("ts").over(w).alias("next_ts"))
    cols = ["k", "ts", "occ", "x", "v", "next_ts"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
