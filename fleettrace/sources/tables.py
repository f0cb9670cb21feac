"""Versioned tables on plain files.

Every write of a table goes to a new version folder ``<root>/<name>/v=<n>``;
readers take the newest version whose write finished (it holds ``_SUCCESS``).
A replaced table is therefore switched atomically, a write that died half way
is simply ignored, and no path ever has to be deleted to replace a table. Old
versions stay until an operator removes them.

Optionally each written version is also registered in Spark's catalog as an
external table of the same name; dropping that table keeps the files.
"""

import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folder_names(spark: SparkSession, path: str, prefix: str = VERSION_PREFIX) -> list[str]:
    """Names of the folders in ``path`` that start with ``prefix``, in order; none if it does not exist."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def _finished(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def committed_versions(spark: SparkSession, table_path: str) -> list[str]:
    """Version folder names of ``table_path`` whose write finished, oldest first."""
    return [v for v in folder_names(spark, table_path) if _finished(spark, f"{table_path}/{v}")]


def version_name(number: int) -> str:
    """A fresh folder name for version ``number``; names sort in numeric order.

    Each attempt gets its own suffix, so a retried write never lands on the
    folder of an attempt that died half way.
    """
    return f"{version_prefix(number)}-{uuid.uuid4().hex[:12]}"


def version_prefix(number: int) -> str:
    return f"{VERSION_PREFIX}{number:020d}"


class TableStore:
    """Tables kept as versioned folders under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def latest(self, name: str) -> str | None:
        """Path of the newest finished version of ``name``, or None."""
        table = self.table_path(name)
        newest_first = reversed(folder_names(self.spark, table))
        return next((f"{table}/{v}" for v in newest_first if _finished(self.spark, f"{table}/{v}")), None)

    def next_number(self, name: str) -> int:
        """One more than the newest version, whatever the clocks of the writers say."""
        versions = folder_names(self.spark, self.table_path(name))
        return int(versions[-1].removeprefix(VERSION_PREFIX).split("-")[0]) + 1 if versions else 0

    def write(self, name: str, df: DataFrame, fmt: str = "parquet", partition_by=(),
              options: dict | None = None, number: int | None = None) -> str:
        """Write ``df`` as a new version of ``name``; return the version's path.

        ``number`` fixes the version number; by default it follows the newest one.
        """
        if number is None:
            number = self.next_number(name)
        path = f"{self.table_path(name)}/{version_name(number)}"
        writer = df.write.mode("errorifexists").format(fmt)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return path

    def _buckets(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def deal(self, df: DataFrame, bucket_by: list[str]) -> DataFrame:
        """``df`` with one task for each bucket of a table that ``write_bucketed`` writes by the same columns."""
        return df.repartition(self._buckets(), *bucket_by)

    def write_bucketed(self, name: str, df: DataFrame, bucket_by: list[str], sort_by: list[str], partition_by=()) -> str:
        """Write ``df`` as a new version whose files are dealt by ``bucket_by``, and declare it in Spark's catalog.

        Joins, windows and aggregates of ``read_bucketed`` rows on these columns
        need no shuffle. There are as many buckets as the session has shuffle
        partitions. Rows should come from ``deal``, maybe by way of steps that
        leave them in their task; otherwise each task writes a file for every bucket.
        """
        path = f"{self.table_path(name)}/{version_name(self.next_number(name))}"
        table = self.catalog_name(name)
        _drop_external_table(self.spark, table)
        (df.write.format("parquet").option("compression", "zstd").option("path", path).partitionBy(*partition_by)
         .bucketBy(self._buckets(), *bucket_by).sortBy(*bucket_by, *sort_by).saveAsTable(table))
        return path

    def read_bucketed(self, name: str) -> DataFrame:
        """The newest version of ``name``, with its buckets where this catalog knows them."""
        table = self.catalog_name(name)
        return self.spark.table(table) if self.spark.catalog.tableExists(table) else self.read(name)

    def remove_version(self, path: str) -> None:
        """Delete one version folder. Callers pass only versions they wrote in this run."""
        p, fs = _fs(self.spark, path)
        if not (path.startswith(self.root + "/") and p.getName().startswith(VERSION_PREFIX)):
            raise ValueError(f"{path} is not a version folder of this store")
        fs.delete(p, True)

    def read(self, name: str, fmt: str = "parquet", schema: StructType | None = None,
             options: dict | None = None) -> DataFrame:
        """The newest finished version of ``name``."""
        path = self.latest(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no finished version under {self.root}")
        reader = self.spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load(path)

    def register(self, name: str, fmt: str = "parquet", schema: StructType | None = None,
                 options: dict | None = None, catalog_name: str | None = None) -> str:
        """Point the external catalog table ``catalog_name`` at the newest version of ``name``.

        The table is external: dropping it leaves the files in place.
        """
        path = self.latest(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no finished version under {self.root}")
        return register_external_table(self.spark, catalog_name or self.catalog_name(name), path, fmt, schema, options)

    def catalog_name(self, name: str) -> str:
        """A catalog name for ``name`` that belongs to this store alone."""
        return f"{name}_{zlib.crc32(self.root.encode()):08x}"


def _drop_external_table(spark: SparkSession, name: str) -> None:
    """Forget the external table ``name`` if there is one; its files stay."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql(f"DROP TABLE {name}")


def register_external_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                            schema: StructType | None = None, options: dict | None = None) -> str:
    """Declare ``name`` as an external table over the files at ``path``.

    An earlier external table of the same name is replaced; being external, its
    files stay. Any other table or view of that name is an error.
    """
    _drop_external_table(spark, name)
    kwargs = dict(options or {})
    if schema is not None:
        spark.catalog.createTable(name, path=path, source=fmt, schema=schema, **kwargs)
    else:
        spark.catalog.createTable(name, path=path, source=fmt, **kwargs)
    return name
