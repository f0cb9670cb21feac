"""Per-cab time-series steps that stay parallel when one cab dominates.

A window partitioned by cab alone puts a cab's whole history into one task,
which fails once a single cab holds a large share of the data. These
operators partition windows by ``(key, bucket)`` instead, where the bucket is
a coarse time slice (an hour by default) that never decreases along the
series order. Work inside a bucket is an ordinary window. What crosses a
bucket boundary - the previous row of a bucket's first row, the running total
of earlier buckets - is computed on a small table with one row per non-empty
bucket and joined back on ``(key, bucket)``. That join keeps the big side's
partitioning, so only the small table moves.

Callers add the bucket column once (``with_time_bucket``) and keep it: later
steps partitioned the same way then need no new shuffle.

A series is identified by a non-null key and lives in non-null buckets; rows
with a null key or bucket belong to no series and are left out. Stating that
filter up front also keeps the two branches of a step identical below their
shuffle, so Spark computes the shuffle once and reuses it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of a series bucket in seconds.
DEFAULT_BUCKET_SECONDS = 3600
BUCKET = "ts_bucket"


def time_bucket(ts: Column, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """The slice of ``seconds`` that epoch second ``ts`` falls in."""
    return F.floor(ts / F.lit(seconds))


def with_time_bucket(df: DataFrame, ts: str = "ts", seconds: int = DEFAULT_BUCKET_SECONDS,
                     name: str = BUCKET) -> DataFrame:
    return df.withColumn(name, time_bucket(F.col(ts), seconds))


def in_series(df: DataFrame, key: Sequence[str], bucket: str = BUCKET) -> DataFrame:
    """The rows that belong to a series."""
    condition = F.col(bucket).isNotNull()
    for k in key:
        condition = condition & F.col(k).isNotNull()
    return df.where(condition)


def shift(df: DataFrame, key: Sequence[str], order: Sequence[Column], cols: Sequence[str],
          direction: str = "previous", prefix: str | None = None, bucket: str = BUCKET) -> DataFrame:
    """Add ``<prefix><c>``: the value of ``c`` in the previous or next row of the series.

    A series is the rows of one ``key`` in ``order``; ``order`` must begin with
    the time the ``bucket`` column was derived from. The first (or last) row of
    a series gets nulls. All input columns are kept.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction is 'previous' or 'next'")
    prefix = prefix if prefix is not None else ("prev_" if direction == "previous" else "next_")
    step, back = (F.lag, F.lead) if direction == "previous" else (F.lead, F.lag)
    key = list(key)
    df = in_series(df, key, bucket)
    in_bucket = Window.partitionBy(*key, bucket).orderBy(*order)
    # The other columns travel as one, and both branches below look at it. So they
    # need the same input whatever the caller uses, and it is read, aggregated and
    # shuffled once.
    rest = [c for c in df.columns if c not in (*key, bucket, *cols)]
    packed = df.withColumn("__rest", F.struct(*rest, F.lit(True).alias("__row")))
    x = packed.select(
        "*",
        *[step(c).over(in_bucket).alias(f"__in_{c}") for c in cols],
        # The row whose neighbour lies in another bucket ...
        step("__rest").over(in_bucket).isNull().alias("__open"),
        # ... and the row that is such a neighbour for another bucket.
        back(F.lit(1)).over(in_bucket).isNull().alias("__edge"),
    )
    across = Window.partitionBy(*key).orderBy(bucket)
    carried = (x.where("__edge")
               .select(*key, bucket, step(F.struct(*cols, "__rest")).over(across).alias("__row"))
               .where(F.col("__row").isNotNull())
               .select(*key, bucket, *[F.col("__row")[c].alias(f"__c_{c}") for c in cols]))
    joined = x.join(carried, on=[*key, bucket], how="left")
    out = [F.when(F.col("__open"), F.col(f"__c_{c}")).otherwise(F.col(f"__in_{c}")).alias(prefix + c)
           for c in cols]
    return joined.select(*[F.col("__rest")[c].alias(c) if c in rest else F.col(c) for c in df.columns], *out)


def neighbours(df: DataFrame, key: Sequence[str], order: Sequence[Column], cols: Sequence[str], bucket: str = BUCKET) -> DataFrame:
    """Add ``previous_<c>`` and ``next_<c>``: the values of ``cols`` in the rows before and after.

    The same as two ``shift`` steps, with one sort and one edge table for both.
    """
    key = list(key)
    df = in_series(df, key, bucket)
    in_bucket, row = Window.partitionBy(*key, bucket).orderBy(*order), F.struct(*cols)
    x = df.withColumns({"__previous": F.lag(row).over(in_bucket), "__next": F.lead(row).over(in_bucket)})
    # One row of each bucket has none before it, and one has none after it.
    edges = x.where(F.col("__previous").isNull() | F.col("__next").isNull()).groupBy(*key, bucket).agg(
        F.first(F.when(F.col("__previous").isNull(), row), True).alias("first"), F.first(F.when(F.col("__next").isNull(), row), True).alias("last"))
    across = Window.partitionBy(*key).orderBy(bucket)
    carried = edges.select(*key, bucket, F.lag("last").over(across).alias("__c_previous"), F.lead("first").over(across).alias("__c_next"))
    joined = x.join(carried, on=[*key, bucket], how="left")
    return joined.select(*[F.col(c) for c in df.columns],
                         *[F.coalesce(f"__{side}", f"__c_{side}")[c].alias(f"{side}_{c}") for side in ("previous", "next") for c in cols])


def next_time(df: DataFrame, key: Sequence[str], order: Sequence[Column], ts: str = "ts",
              name: str = "next_ts", bucket: str = BUCKET) -> DataFrame:
    """Add ``name``: the time of the next row of the series (null for the last row).

    The same as ``shift(..., [ts], "next")`` when ``order`` begins with ``ts``,
    but cheaper: the first time of each bucket is its minimum, so the edge
    table is a hash aggregate rather than a second sorted window.
    """
    key = list(key)
    df = in_series(df, key, bucket)
    in_bucket = Window.partitionBy(*key, bucket).orderBy(*order)
    x = df.withColumn("__in", F.lead(ts).over(in_bucket))
    across = Window.partitionBy(*key).orderBy(bucket)
    carried = (df.groupBy(*key, bucket).agg(F.min(ts).alias("__first"))
               .select(*key, bucket, F.lead("__first").over(across).alias("__c"))
               .where(F.col("__c").isNotNull()))
    joined = x.join(carried, on=[*key, bucket], how="left")
    return joined.select(*[F.col(c) for c in df.columns], F.coalesce("__in", "__c").alias(name))


def running(df: DataFrame, key: Sequence[str], order: Sequence[Column], value: Column, name: str,
            how: str = "sum", include_current: bool = True, bucket: str = BUCKET) -> DataFrame:
    """Add ``name``: the running sum or max of ``value`` along each series.

    With ``include_current=False`` only earlier rows count (null when there
    are none, for ``max``; 0 for ``sum``). Earlier buckets contribute through a
    per-bucket total that is a plain hash aggregate, so no row is sorted twice.
    """
    if how not in ("sum", "max"):
        raise ValueError("how is 'sum' or 'max'")
    agg = F.sum if how == "sum" else F.max
    key = list(key)
    df = in_series(df, key, bucket)
    upto = 0 if include_current else -1
    in_bucket = (Window.partitionBy(*key, bucket).orderBy(*order)
                 .rowsBetween(Window.unboundedPreceding, upto))
    x = df.withColumn("__in", agg(value).over(in_bucket))
    earlier = (Window.partitionBy(*key).orderBy(bucket)
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (df.groupBy(*key, bucket).agg(agg(value).alias("__total"))
               .select(*key, bucket, agg("__total").over(earlier).alias("__before")))
    joined = x.join(offsets, on=[*key, bucket], how="left")
    if how == "sum":
        combined = F.coalesce(F.col("__in"), F.lit(0)) + F.coalesce(F.col("__before"), F.lit(0))
    else:
        combined = F.greatest(F.col("__in"), F.col("__before"))
    return joined.select(*[F.col(c) for c in df.columns], combined.alias(name))
