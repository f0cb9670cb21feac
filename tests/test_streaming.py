"""Streams equal their batch answer for any split into micro-batches, restarts and replays."""

import datetime
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from fleettrace.operators.feed import decode_messages, quarantine_messages
from fleettrace.operators.positions import latest_positions, merge_positions
from fleettrace.schemas import PING_COLUMNS
from fleettrace.sources.feed import FEED_SCHEMA, read_feed_stream, read_feed_table
from fleettrace.sources.tables import TableStore, committed_versions
from fleettrace.streaming import landing
from fleettrace.streaming import positions as stream


def _split_feed(spark, source: str, folder: str, parts: int) -> list[str]:
    """Write the feed as ``parts`` files, oldest arrivals first; return their paths."""
    arrival = Window.orderBy("timestamp", "topic", "partition", "offset")
    feed = read_feed_table(spark, source).withColumn("__part", F.ntile(parts).over(arrival))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/staging/part{i}"
        feed.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _publish(paths: list[str], folder: str, first: int = 0) -> None:
    """Link finished part files into the watched folder, one file per part, in order."""
    os.makedirs(folder, exist_ok=True)
    for i, path in enumerate(paths, start=first):
        part = next(f for f in os.listdir(path) if f.endswith(".parquet"))
        os.link(os.path.join(path, part), os.path.join(folder, f"feed-{i:03d}.parquet"))


def _batch_answer(spark, source: str, served: str, order: str):
    msgs = decode_messages(read_feed_table(spark, source))
    stored = spark.read.parquet(served)
    return sorted(merge_positions(stored, msgs, order).select(*PING_COLUMNS).collect())


@pytest.mark.parametrize("order", ["event", "arrival"])
def test_positions_stream_survives_restarts_and_equals_batch(spark, data_root, scratch, order):
    source = str(data_root / "odd" / "feed_messages.parquet")
    served = str(data_root / "odd" / "served_positions.parquet")
    paths = _split_feed(spark, source, scratch, 5)
    watched = f"{scratch}/feed"
    store = TableStore(spark, f"{scratch}/tables")
    checkpoint = f"{scratch}/checkpoint"
    stored = spark.read.parquet(served)
    # First run sees two files, one per micro-batch; then the stream stops.
    _publish(paths[:2], watched)
    stream.run_until_caught_up(spark, read_feed_stream(spark, watched, 1), store, checkpoint, stored, order)
    # A half-written version is left behind by a crash.
    os.makedirs(f"{store.table_path('positions')}/v=00000000000000000003-crashed", exist_ok=True)
    # The rest arrives; the stream resumes from its checkpoint, twice.
    _publish(paths[2:4], watched, first=2)
    stream.run_until_caught_up(spark, read_feed_stream(spark, watched, 1), store, checkpoint, stored, order)
    _publish(paths[4:], watched, first=4)
    got = stream.run_until_caught_up(spark, read_feed_stream(spark, watched, 2), store, checkpoint, stored, order)
    assert sorted(got.collect()) == _batch_answer(spark, source, served, order)


def test_replayed_batch_changes_nothing(spark, data_root, scratch):
    source = str(data_root / "sf0.001" / "feed_messages.parquet")
    store = TableStore(spark, scratch)
    tables = stream.PositionTables(store)
    msgs = read_feed_table(spark, source)
    assert stream.apply_batch(tables, msgs)["positions"]
    first = sorted(stream.read_positions(store).collect())
    assert stream.apply_batch(tables, msgs) == {}
    assert sorted(stream.read_positions(store).collect()) == first


# Made-up messages: one cab reports free at 100, busy at 300, then a late free ping at 200.
LATE = [("cab", "cab,1.0,1.0,0,100", 0), ("cab", "cab,3.0,3.0,1,300", 1), ("cab", "cab,2.0,2.0,0,200", 2)]


@pytest.mark.parametrize("order,expected", [("event", (3.0, 1, 300)), ("arrival", (2.0, 0, 200))])
def test_late_message_in_each_order(spark, scratch, order, expected):
    store = TableStore(spark, scratch)
    tables = stream.PositionTables(store, order=order)
    base = datetime.datetime(2008, 5, 19, 8, 0, 0)
    for key, value, i in LATE:
        batch = spark.createDataFrame([(key, value, "t", 0, i, base + datetime.timedelta(seconds=i))], FEED_SCHEMA)
        stream.apply_batch(tables, batch)
    row = stream.read_positions(store).first()
    assert (row.lat, row.occ, row.ts) == expected


def test_landing_stream_lands_each_message_once(spark, data_root, scratch):
    source = str(data_root / "odd" / "feed_messages.parquet")
    paths = _split_feed(spark, source, scratch, 12)
    watched = f"{scratch}/feed"
    store = TableStore(spark, f"{scratch}/tables")
    for first, last in ((0, 11), (11, 12)):  # the sink's log is compacted after ten batches
        _publish(paths[first:last], watched, first)
        landing.start_landing_stream(read_feed_stream(spark, watched, 1), store, f"{scratch}/ck", {"availableNow": True}).awaitTermination()
        # The last batch is replayed, as after a stop before Spark noted that it was done.
        for name in (f"{last - 1}", f".{last - 1}.crc"):
            os.remove(f"{scratch}/ck/commits/{name}")
        landing.start_landing_stream(read_feed_stream(spark, watched, 1), store, f"{scratch}/ck", {"availableNow": True}).awaitTermination()
    messages = read_feed_table(spark, source)
    assert sorted(landing.read_landed(spark, store).collect()) == sorted(decode_messages(messages).collect())
    rejects = [sorted(map(str, df.collect())) for df in (landing.read_quarantine(spark, store), quarantine_messages(messages))]
    assert rejects[0] == rejects[1]


def test_batch_latest_positions_ignore_duplicates_and_order(spark, data_root):
    msgs = decode_messages(read_feed_table(spark, str(data_root / "odd" / "feed_messages.parquet")))
    once = sorted(latest_positions(msgs.select(*PING_COLUMNS)).collect())
    twice = sorted(latest_positions(msgs.union(msgs).repartition(7).select(*PING_COLUMNS)).collect())
    assert once == twice


def test_long_stream_keeps_one_version_for_each_start(spark, data_root, scratch):
    source = str(data_root / "sf0.001" / "feed_messages.parquet")
    served = str(data_root / "sf0.001" / "served_positions.parquet")
    paths = _split_feed(spark, source, scratch, 5)
    watched = f"{scratch}/feed"
    _publish(paths, watched)
    store = TableStore(spark, f"{scratch}/tables")
    got = stream.run_until_caught_up(spark, read_feed_stream(spark, watched, 1), store, f"{scratch}/ck",
                                     spark.read.parquet(served))
    assert len(committed_versions(spark, store.table_path("positions"))) == 1
    assert sorted(got.collect()) == _batch_answer(spark, source, served, "event")


def _files(path: str) -> dict[str, set[str]]:
    """Data files by bucket folder."""
    return {name: {f for f in os.listdir(f"{path}/{name}") if f.startswith("part-")} for name in os.listdir(path) if "=" in name}


def test_a_batch_rewrites_only_the_buckets_of_its_cabs(spark, scratch):
    store = TableStore(spark, scratch)
    known = spark.range(2000).select(F.concat(F.lit("cab"), "id").alias("cab_id"), F.lit(1.0).alias("lat"), F.lit(2.0).alias("lng"),
                                     F.lit(0).alias("occ"), F.lit(100).cast("bigint").alias("ts"))
    tables = stream.PositionTables(store, known, derived={"payloads": stream.PAYLOADS})
    before = _files(tables.positions.path)
    assert len(before) == 32
    # Made-up messages: ten cabs report, but two of them only what is known to be older.
    values = [f"cab{k},3.0,4.0,1,{200 if k > 1 else 50}" for k in range(10)]
    batch = spark.createDataFrame([(None, v, "t", 0, k, None) for k, v in enumerate(values)], FEED_SCHEMA)
    written = stream.apply_batch(tables, batch)
    after = _files(tables.positions.path)
    changed = {int(name.split("=")[1]) for name in before if before[name] != after[name]}
    assert changed == set(written["positions"]) and 1 <= len(changed) <= 8 and len(written["payloads"]) <= 8
    moved = {r.cab_id for r in stream.read_positions(store).where("ts = 200").collect()}
    assert moved == {f"cab{k}" for k in range(2, 10)} and stream.read_positions(store).count() == 2000
    payloads = stream.read_derived(store, "payloads", stream.PAYLOADS)
    assert payloads.count() == 2000 and payloads.where("payload LIKE '%3.0%'").count() == 8


def test_the_state_hands_on_one_row_for_each_cab_of_a_batch(spark, data_root, scratch, monkeypatch):
    paths = _split_feed(spark, str(data_root / "odd" / "feed_messages.parquet"), scratch, 3)
    _publish(paths, f"{scratch}/feed")
    handed = []
    apply = stream.PositionTables.apply
    monkeypatch.setattr(stream.PositionTables, "apply", lambda self, batch: handed.append(batch.count()) or apply(self, batch))
    stream.run_until_caught_up(spark, read_feed_stream(spark, f"{scratch}/feed", 1), TableStore(spark, f"{scratch}/tables"), f"{scratch}/ck")
    named = [decode_messages(spark.read.schema(FEED_SCHEMA).parquet(p)).select("cab_id").distinct().count() for p in paths]
    assert handed == named


def test_a_new_checkpoint_applies_every_position(spark, scratch):
    base = datetime.datetime(2008, 5, 19, 8, 0, 0)
    store = TableStore(spark, f"{scratch}/tables")
    for k in range(2):  # made-up messages, each run with a checkpoint of its own
        row = ("cab", f"cab,{k}.0,1.0,0,{100 + k}", "t", 0, k, base)
        spark.createDataFrame([row], FEED_SCHEMA).write.parquet(f"{scratch}/feed{k}")
        got = stream.run_until_caught_up(spark, read_feed_stream(spark, f"{scratch}/feed{k}"), store, f"{scratch}/ck{k}")
        assert got.first().ts == 100 + k


def test_landing_refuses_the_checkpoint_of_another_stream(spark, scratch):
    base = datetime.datetime(2008, 5, 19, 8, 0, 0)
    spark.createDataFrame([("cab", "cab,1.0,1.0,0,100", "t", 0, 0, base)], FEED_SCHEMA).write.parquet(f"{scratch}/feed")
    store = TableStore(spark, f"{scratch}/tables")
    start = lambda checkpoint: landing.start_landing_stream(read_feed_stream(spark, f"{scratch}/feed"), store, f"{scratch}/{checkpoint}",
                                                            {"availableNow": True})
    for _ in range(2):
        start("ck").awaitTermination()
        assert landing.read_landed(spark, store).count() == 1
    with pytest.raises(ValueError, match="was filled by stream"):
        start("other")
    assert landing.read_landed(spark, store).count() == 1


def test_map_tiles_drop_cabs_that_moved_on(spark, scratch):
    store = TableStore(spark, scratch)
    tables = stream.PositionTables(store, derived={"map_tiles": stream.MAP_TILES})
    # Made-up messages: a cab leaves its tile, and the tile is empty then. Another cab stays where it is.
    for offset, value in enumerate(["far,10.0,10.0,0,100", "cab,37.0,-122.0,0,100", "cab,38.0,-121.0,1,200"]):
        batch = spark.createDataFrame([("cab", value, "t", 0, offset, None)], FEED_SCHEMA)
        stream.apply_batch(tables, batch)
    documents = stream.read_derived(store, "map_tiles", stream.MAP_TILES).collect()
    assert sorted([tuple(c) for c in tile.cabs] for tile in documents) == [[("cab", 38.0, -121.0, 1)], [("far", 10.0, 10.0, 0)]]
