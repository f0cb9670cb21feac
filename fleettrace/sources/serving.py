"""Keyed serving tables with upsert.

A serving table maps a unique key to one row. Publishing rows replaces the
rows of their keys and keeps every other key, as puts into a key-value store
do. Each publish writes the merged table as a new version (see
``TableStore``), so readers never see half a publish and publishing the same
rows again yields the same table.

The rows are written in key order, and with a Parquet bloom filter on each key
column. A lookup therefore reads only the row groups whose range holds a wanted
key, and none of those for a key that the table lacks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrace.sources.tables import TableStore


def upsert(current: DataFrame, new_rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """``current`` with the rows of ``new_rows`` replacing those of the same key."""
    kept = current.join(new_rows.select(*key), list(key), "left_anti")
    return kept.unionByName(new_rows.select(*current.columns))


def write_indexed(store: TableStore, name: str, rows: DataFrame, key: Sequence[str], options: dict | None = None) -> str:
    """Write ``rows`` as a new version of ``name`` that is quick to search by ``key``."""
    filters = {f"parquet.bloom.filter.enabled#{k}": "true" for k in key}
    return store.write(name, rows.orderBy(*key), options=filters | (options or {}))


def publish(store: TableStore, name: str, new_rows: DataFrame, key: Sequence[str],
            initial: DataFrame | None = None) -> DataFrame:
    """Upsert ``new_rows`` into serving table ``name`` and return the new version.

    ``initial`` is the table's content before its first publish here, such as
    a table loaded from another store; it is used only while ``name`` has no
    version yet.
    """
    if store.latest(name) is not None:
        current = store.read(name)
    elif initial is not None:
        current = initial
    else:
        current = new_rows.limit(0)
    write_indexed(store, name, upsert(current, new_rows, key), key)
    return store.read(name)


def lookup(spark: SparkSession, path: str, key: str, values: Sequence[str]) -> DataFrame:
    """Rows of a serving table whose ``key`` is one of ``values``; exact match.

    The key list is a literal ``IN`` predicate, which Parquet scans push down.
    """
    return spark.read.parquet(path).where(F.col(key).isin(list(values)))
