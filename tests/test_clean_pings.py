"""The cleaned archive that stands and trips are built from."""

import random
from fleettrace.operators.enrich import collapse_copies, ping_order
from fleettrace.operators.series import neighbours, shift
from fleettrace.plans import queries


def _pings(spark):
    rng = random.Random(5)
    rows = [(rng.choice("abc"), rng.choice([0.0, 37.7, 37.71, 39.0]), rng.choice([0.0, -122.4]), rng.randint(0, 1), rng.randint(0, 40) * 900)
            for _ in range(300)]
    return spark.createDataFrame(rows, "cab_id string, lat double, lng double, occ int, ts bigint")


def test_neighbours_equal_two_shifts(spark):
    pings, cols = collapse_copies(_pings(spark)), ["lat", "ts"]
    want = shift(shift(pings, ["cab_id"], ping_order(), cols, "previous", "previous_"), ["cab_id"], ping_order(), cols, "next", "next_")
    got = neighbours(pings, ["cab_id"], ping_order(), cols)
    assert got.columns == want.columns and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
