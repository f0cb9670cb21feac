"""Reproducible sharding: a keyed permutation of global row numbers.

Rows are numbered 0..n-1 in a fixed order. A Feistel network permutes the
numbers, and the permuted number gives the shard and the slot within it by
division. So the place of any row can be computed from its number alone, every
shard is a uniform sample of the corpus, and shard sizes differ by one row at
most. All of it is Spark SQL expressions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrace.operators.ordering import with_position

ROUNDS = 6
# Walk lengths tried in turn before the longest possible one.
SHORT_WALKS = (1, 8, 64)


def _feistel(x: Column, side: int, seed: int) -> Column:
    """One pass of the network over numbers below ``side`` squared, a permutation of them."""
    start = F.struct(F.floor(x / side).cast("long").alias("left"), F.pmod(x, F.lit(side)).alias("right"))

    def mix(s: Column, i: Column) -> Column:
        moved = s["left"] + F.pmod(F.xxhash64(s["right"], i, F.lit(seed)), F.lit(side))
        return F.struct(s["right"].alias("left"), F.pmod(moved, F.lit(side)).alias("right"))

    return F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), start, mix,
                       lambda s: s["left"] * F.lit(side) + s["right"])


def permuted(number: Column, n: int, seed: int) -> Column:
    """A permutation of 0..n-1 as a column expression.

    The network works on the smallest square that holds n. A value that falls
    outside 0..n-1 is fed in again until it falls inside (cycle walking). A
    walk visits each outside value at most once, which bounds its length; the
    long bound is only evaluated for rows that shorter walks leave outside.
    """
    side = max(1, math.isqrt(max(0, n - 1)) + 1)
    size = F.lit(n).cast("long")
    number = number.cast("long")
    side_squared = side * side

    def step(v: Column) -> Column:
        return F.when(v < size, v).otherwise(_feistel(v, side, seed))

    lengths = F.array(*[F.lit(k) for k in (*SHORT_WALKS, side_squared - n + 1)])
    return F.aggregate(lengths, _feistel(number, side, seed), lambda v, steps: F.when(v < size, v).otherwise(
        F.aggregate(F.sequence(F.lit(1), steps), v, lambda u, _: step(u))))


def assign_shards(rows: DataFrame, shards: int, order: Sequence[str], seed: int = 42) -> DataFrame:
    """``rows`` plus ``shard`` (int, 0..shards-1) and ``slot`` (long, gapless from 0 in each shard).

    Rows are numbered by the columns ``order``, then by a hash of the whole
    row, so the result depends on the rows, ``shards`` and ``seed``, not on
    files or partitions. Rows equal in every column take neighbouring numbers
    and are interchangeable. Nulls sort first. An empty table stays empty.
    Columns of ``rows`` named shard or slot are replaced. The rows are sorted
    once, so pass only the columns that are wanted in the result.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    rows = rows.drop("shard", "slot")
    hashable = [c for c, kind in rows.dtypes if "map<" not in kind and "variant" not in kind]
    ranked = with_position(rows, [*[F.col(c) for c in order], F.xxhash64(*hashable)], "__position")
    n = ranked.count()
    place = ranked.withColumn("__place", permuted(F.col("__position") - 1, n, seed))
    return place.select(*rows.columns,
                        F.pmod("__place", F.lit(shards)).cast("int").alias("shard"),
                        F.floor(F.col("__place") / F.lit(shards)).cast("long").alias("slot"))
