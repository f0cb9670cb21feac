"""Bucketed tables: replacing keys, empty buckets, and changes that were interrupted."""

import os

import pytest
from pyspark.sql import functions as F

from fleettrace.sources.buckets import BucketedTable
from fleettrace.sources.tables import TableStore


def _table(spark, scratch) -> BucketedTable:
    return BucketedTable(TableStore(spark, scratch), "things", "id bigint, name string", ["id"], F.col("id") % 4)


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "id bigint, name string")


def test_replace_adds_changes_and_removes_keys(spark, scratch):
    table = _table(spark, scratch).open(_rows(spark, (1, "a"), (2, "b"), (3, "c"), (5, "e")))
    assert table.replace(_rows(spark, (1, None), (5, None), (6, None)), _rows(spark, (1, "new"), (6, "f"))) == [1, 2]
    assert sorted(map(tuple, table.read().collect())) == [(1, "new"), (2, "b"), (3, "c"), (6, "f")]
    # A bucket whose last row goes is empty afterwards.
    assert table.replace(_rows(spark, (3, None)), _rows(spark)) == [3]
    assert sorted(r.id for r in table.read().collect()) == [1, 2, 6]
    assert table.replace(_rows(spark), _rows(spark)) == []


def test_an_interrupted_change_is_finished_by_the_next_run(spark, scratch, monkeypatch):
    table = _table(spark, scratch).open(_rows(spark, (1, "a"), (2, "b"), (5, "e")))
    first = table.path

    def stop(path):
        raise KeyboardInterrupt

    monkeypatch.setattr(table.store, "remove_version", stop)
    with pytest.raises(KeyboardInterrupt):
        table.replace(_rows(spark, (1, None)), _rows(spark, (1, "new")))
    # As if the job had died after Spark removed the old bucket and before it put the new one in place.
    os.rename(f"{first}/bucket=1", f"{scratch}/lost")
    again = _table(spark, scratch).open()
    assert sorted(map(tuple, again.read().collect())) == [(1, "new"), (2, "b"), (5, "e")]
    assert again.path != first
    # The copy belongs to the first run's version and is not applied to later ones.
    again.replace(_rows(spark, (1, None)), _rows(spark, (1, "newer")))
    assert sorted(map(tuple, _table(spark, scratch).open().read().collect())) == [(1, "newer"), (2, "b"), (5, "e")]


def test_an_empty_table_can_be_read(spark, scratch):
    assert _table(spark, scratch).open().read().count() == 0
