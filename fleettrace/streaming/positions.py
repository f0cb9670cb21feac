"""Keep each cab's latest position current from the position topic.

Spark's state store holds each cab's latest message, so a micro-batch hands on
one row for each cab it names, whatever came before. These rows are compared
with the stored positions; only cabs that really moved on are written, and only
the buckets that hold them. Tables derived from the positions, such as map
tiles, are worked out again for the keys that a changed cab left or entered.

The positions are written last. A batch that is interrupted before that finds
the same changes when Spark replays it, and one that was done finds none. The
same holds for a stream that starts over with a new checkpoint.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleettrace.operators.feed import decode_messages
from fleettrace.operators.positions import STORED_COLUMNS, latest_positions, merge_positions, position_payloads, stored_form
from fleettrace.operators.tiles import tile_columns, tile_documents
from fleettrace.schemas import PING_COLUMNS
from fleettrace.sources.buckets import BucketedTable, hash_bucket
from fleettrace.sources.tables import TableStore

# Micro-batch interval of the live job.
TRIGGER_INTERVAL = "2 seconds"
POSITIONS_TABLE = "positions"
_POSITIONS_SCHEMA = ("cab_id string, lat double, lng double, occ int, ts bigint, "
                     "arrival timestamp_ntz, topic string, partition int, offset bigint")


@dataclass(frozen=True)
class Derived:
    """A table worked out from the positions.

    ``key`` gives its key columns from a position, ``rows_of`` its rows from
    all positions that share a key.
    """

    schema: str
    key: Callable[[], dict[str, Column]]
    rows_of: Callable[[DataFrame], DataFrame]


# The JSON payload of each cab, and the map document of each tile that holds a cab.
PAYLOADS = Derived("cab_id string, payload string", lambda: {"cab_id": F.col("cab_id")}, position_payloads)
MAP_TILES = Derived("tile_x int, tile_y int, cabs array<struct<name:string,lat:double,lng:double,occ:int>>",
                    lambda: tile_columns(F.col("lat"), F.col("lng")), tile_documents)


def positions_table(store: TableStore, name: str = POSITIONS_TABLE) -> BucketedTable:
    return BucketedTable(store, name, _POSITIONS_SCHEMA, ["cab_id"], hash_bucket(F.col("cab_id")))


def derived_table(store: TableStore, name: str, derived: Derived) -> BucketedTable:
    key = list(derived.key())
    return BucketedTable(store, name, derived.schema, key, hash_bucket(*[F.col(k) for k in key]))


class PositionTables:
    """The positions and the tables derived from them, as one run keeps them."""

    def __init__(self, store: TableStore, stored: DataFrame | None = None, order: str = "event", derived: dict[str, Derived] | None = None):
        self.store, self.order, self.derived = store, order, derived or {}
        self.positions = positions_table(store).open(None if stored is None else stored_form(stored))
        self.tables = {}
        for name, table in self.derived.items():
            self.tables[name] = derived_table(store, name, table)
            self.tables[name].open(None if self.tables[name].exists() else table.rows_of(self.positions.read()))

    def apply(self, latest: DataFrame) -> dict[str, list[int]]:
        """Take over the positions in ``latest`` that win over the stored ones; return the buckets written by table."""
        # Written, as a streaming batch is otherwise worked out anew for each use, and Spark learns how small it is.
        latest, first = self._stored("batch_positions", latest)
        changed, second = self._stored("changed_positions", self._changed(latest))
        written = self._apply(changed)
        for path in (first, second):
            self.store.remove_version(path)
        return written

    def _stored(self, name: str, rows: DataFrame) -> tuple[DataFrame, str]:
        path = self.store.write(name, rows)
        return self.store.spark.read.schema(rows.schema).parquet(path), path

    def _changed(self, latest: DataFrame) -> DataFrame:
        """The rows of ``latest`` that replace a stored position, with that position as ``old``."""
        named = self.positions.read(self.positions.buckets_of(latest)).join(latest.select("cab_id"), "cab_id", "left_semi")
        old = named.select("cab_id", F.struct(*STORED_COLUMNS).alias("old"))
        return (merge_positions(named, latest, self.order).join(old, "cab_id", "left")
                .where(~F.struct(*STORED_COLUMNS).eqNullSafe(F.col("old"))).select(*STORED_COLUMNS, "old"))

    def _apply(self, changed: DataFrame) -> dict[str, list[int]]:
        now, before = changed.select(*STORED_COLUMNS), changed.where(F.col("old").isNotNull()).select("old.*")
        if now.isEmpty():
            return {}
        after = self.positions.read().join(now.select("cab_id"), "cab_id", "left_anti").select(*STORED_COLUMNS).unionByName(now)
        written = {}
        for name, table in self.derived.items():
            key = [c.alias(k) for k, c in table.key().items()]
            keys = now.unionByName(before).select(*key).distinct()
            cabs = (after.select(F.struct(*PING_COLUMNS).alias("__cab"), *key)
                    .join(keys, list(table.key()), "left_semi").select("__cab.*"))
            written[name] = self.tables[name].replace(keys, table.rows_of(cabs))
        written[self.positions.name] = self.positions.replace(now, now)
        return written


def apply_batch(tables: PositionTables, messages: DataFrame) -> dict[str, list[int]]:
    """Apply a batch of raw messages; return the buckets written by table."""
    return tables.apply(latest_positions(stored_form(decode_messages(messages)), tables.order))


def start_position_stream(messages: DataFrame, store: TableStore, checkpoint: str,
                          stored: DataFrame | None = None, order: str = "event",
                          trigger: dict | None = None, derived: dict[str, Derived] | None = None) -> StreamingQuery:
    """Start the stream that upserts ``store``'s positions table every micro-batch.

    ``messages`` is a streaming DataFrame of raw topic records, ``stored`` the
    positions known before the first start. ``trigger`` defaults to a 2-second
    processing-time trigger; pass ``{"availableNow": True}`` to process what is
    there and stop. Cabs never leave the state, which holds one row for each.
    """
    tables = PositionTables(store, stored, order, derived)
    latest = latest_positions(stored_form(decode_messages(messages)), order)
    return (latest.writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: tables.apply(batch) and None)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL}))
            .start())


def read_positions(store: TableStore, name: str = POSITIONS_TABLE) -> DataFrame:
    """The newest stored positions, one row per cab."""
    return positions_table(store, name).read().select(*PING_COLUMNS)


def read_derived(store: TableStore, name: str, derived: Derived) -> DataFrame:
    """The newest rows of a derived table."""
    return derived_table(store, name, derived).read()


def run_until_caught_up(spark: SparkSession, messages: DataFrame, store: TableStore, checkpoint: str,
                        stored: DataFrame | None = None, order: str = "event",
                        derived: dict[str, Derived] | None = None) -> DataFrame:
    """Process every message available now, stop, and return the positions."""
    start_position_stream(messages, store, checkpoint, stored, order, {"availableNow": True}, derived).awaitTermination()
    return read_positions(store)
