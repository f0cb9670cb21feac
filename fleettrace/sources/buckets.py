"""Keyed tables of which a change rewrites only the buckets it touches.

The rows lie in Parquet partitions by ``bucket``, a number worked out from the
key (a hash, or a day). ``replace`` exchanges the rows of some keys: Spark's
dynamic partition overwrite writes the buckets of these keys anew and leaves
the files of all others alone, however large the table is.

Overwriting a partition is not atomic, so the new contents of the buckets are
first written as a table of their own. A run that finds such a table takes
these buckets from it, and a job may therefore die at any point. Every run
works on a version of its own, copied from the newest one when it opens the
table, and so never changes files of an earlier run.
"""

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleettrace.sources.tables import TableStore

BUCKET = "bucket"
# Buckets of tables that are split by the hash of their key.
HASH_BUCKETS = 32


def hash_bucket(*key: Column, buckets: int = HASH_BUCKETS) -> Column:
    """The bucket of a key when keys are dealt evenly."""
    return F.pmod(F.xxhash64(*key), F.lit(buckets))


class BucketedTable:
    """A table in ``store`` whose rows belong to ``key``; ``bucket`` computes a row's bucket from the key columns."""

    def __init__(self, store: TableStore, name: str, schema: str, key: list[str], bucket: Column):
        self.store, self.name, self.key, self.bucket = store, name, key, bucket.cast("bigint")
        self.schema = StructType.fromDDL(schema)
        self.files_schema = StructType([*self.schema.fields, StructField(BUCKET, LongType())])
        self.path: str | None = None

    def _stored(self, path: str) -> DataFrame:
        return self.store.spark.read.schema(self.files_schema).parquet(path)

    def _redo_table(self, path: str) -> str:
        return f"{self.name}-redo/{os.path.basename(path)}"

    def _whole(self, path: str) -> DataFrame:
        """The rows at ``path``, with the buckets that an interrupted change may have left half-written taken from its copy."""
        rows, redo = self._stored(path), self.store.latest(self._redo_table(path))
        if redo is None:
            return rows
        again = self._stored(redo)
        return rows.join(F.broadcast(again.select(BUCKET).distinct()), BUCKET, "left_anti").select(*rows.columns).unionByName(again)

    def open(self, first: DataFrame | None = None) -> "BucketedTable":
        """Start this run's version, with the newest contents, or with ``first`` if there are none."""
        if self.path is None:
            before = self.store.latest(self.name)
            if before is not None:
                rows = self._whole(before).where(F.col(self.key[0]).isNotNull())
            elif first is not None:
                rows = first.select(*self.schema.fieldNames(), self.bucket.alias(BUCKET))
            else:
                rows = self.store.spark.createDataFrame([], self.files_schema)
            self.path = self.store.write(self.name, rows.hint("rebalance", BUCKET), partition_by=[BUCKET])
        return self

    def exists(self) -> bool:
        return self.store.latest(self.name) is not None

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The newest rows, of all buckets or of some.

        While a stream replaces a bucket, a reader that listed its files before
        finds them gone and has to read again.
        """
        path = self.path or self.store.latest(self.name)
        if path is None:
            raise FileNotFoundError(f"table {self.name} has no finished version under {self.store.root}")
        rows = self._stored(path)
        if buckets is not None:
            rows = rows.where(F.col(BUCKET).isin(buckets))
        return rows.where(F.col(self.key[0]).isNotNull()).select(*self.schema.fieldNames())

    def buckets_of(self, keys: DataFrame) -> list[int]:
        """The buckets of ``keys``: at most as many numbers as the table has buckets."""
        return sorted(r[0] for r in keys.select(self.bucket.alias(BUCKET)).distinct().collect())

    def replace(self, keys: DataFrame, rows: DataFrame) -> list[int]:
        """Remove the rows of ``keys``, add ``rows``, and return the buckets written.

        The keys of ``rows`` must be among ``keys``, so that doing it again
        changes nothing. Keys without rows are gone afterwards.
        """
        self.open()
        touched = self.buckets_of(keys)
        if not touched:
            return []
        spark, names = self.store.spark, self.schema.fieldNames()
        kept = self.read(touched).join(keys.select(*self.key).distinct(), self.key, "left_anti").select(*names)
        # A row without a key in each bucket, as a bucket that got no row at all would not be overwritten.
        marks = spark.createDataFrame([(b,) for b in touched], f"{BUCKET} bigint")
        after = (kept.unionByName(rows.select(*names)).withColumn(BUCKET, self.bucket)
                 .unionByName(marks, allowMissingColumns=True))
        redo = self.store.write(self._redo_table(self.path), after)
        (self._stored(redo).hint("rebalance", BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET).parquet(self.path))
        self.store.remove_version(redo)
        return touched
