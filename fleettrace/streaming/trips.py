"""Keep a table of completed trips current from the position topic.

Pings are kept as a growing set, in a Parquet table split by day. Each
micro-batch adds its pings and works out again only what they can change: for
every cab it names, the trips after the last one that ended before the cab's
earliest new ping. A late ping therefore corrects trips written long ago, and
the usual batch of recent pings reads recent days only.

Everything is a set, so a batch that Spark replays, or a stream that starts
over with a new checkpoint, adds nothing twice. Trips lie in buckets by four
weeks of their start and by cab; a batch writes only those buckets in which a
trip is new, corrected or gone.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleettrace.operators.enrich import enrich_pings
from fleettrace.operators.feed import decode_messages, quarantine_messages
from fleettrace.operators.trips import trip_records
from fleettrace.schemas import PING_COLUMNS
from fleettrace.sources.buckets import HASH_BUCKETS, BucketedTable, hash_bucket
from fleettrace.sources.tables import TableStore

# Micro-batch interval: trips last minutes, and a batch takes several seconds to work out.
TRIGGER_INTERVAL = "10 seconds"
PERIOD_SECONDS, LAST_PERIOD = 28 * 86400, 4095  # the last period reaches the year 2284, and takes what is later
PINGS_TABLE, REJECTS_TABLE, TRIPS_TABLE = "trip_pings", "trip_rejects", "trips"
NAMED_TABLE, CHANGED_TABLE = "trip_cabs", "changed_trips"
_PINGS_SCHEMA = "cab_id string, lat double, lng double, occ int, ts bigint, day bigint"
_REJECTS_SCHEMA = "topic string, partition int, offset bigint, key string, value string"
_TRIPS_SCHEMA = ("trip_id string, cab_id string, start_ts bigint, start_lat double, start_lng double, "
                 "end_ts bigint, end_lat double, end_lng double, distance_km double")


def _day():
    return F.expr("ts div 86400")


def _named_cabs(pings: DataFrame, trips: DataFrame) -> DataFrame:
    """The cabs of a batch, and for each ``settled``: the start of its last trip that the batch cannot change."""
    first = pings.groupBy("cab_id").agg(F.min("ts").alias("first_ts"))
    before = F.when(F.col("end_ts") < F.col("first_ts"), F.col("start_ts"))
    return (first.join(trips.select("cab_id", "start_ts", "end_ts"), "cab_id", "left")
            .groupBy("cab_id").agg(F.max(before).alias("settled")))


def trips_table(store: TableStore) -> BucketedTable:
    period = F.greatest(F.lit(0), F.least(F.lit(LAST_PERIOD), F.floor(F.col("start_ts") / PERIOD_SECONDS)))
    return BucketedTable(store, TRIPS_TABLE, _TRIPS_SCHEMA, ["cab_id", "start_ts"],
                         period * HASH_BUCKETS + hash_bucket(F.col("cab_id")))


def apply_batch(table: BucketedTable, messages: DataFrame) -> list[int]:
    """Add one micro-batch of raw messages; return the buckets of the trip table that were written."""
    store, spark = table.store, table.store.spark
    pings = decode_messages(messages).select(*PING_COLUMNS)
    # Rebalancing gathers a day in few files, and still splits a day that is large.
    pings.distinct().withColumn("day", _day()).hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(
        store.table_path(PINGS_TABLE))
    quarantine_messages(messages).write.mode("append").parquet(store.table_path(REJECTS_TABLE))

    trips = table.read()
    scratch = [store.write(NAMED_TABLE, _named_cabs(pings, trips))]
    named, written = store.read(NAMED_TABLE), []
    oldest = named.agg(F.min(F.coalesce("settled", F.lit(-2**63))).alias("ts")).first()["ts"]
    if oldest is not None:  # else no message of the batch decodes
        history = spark.read.schema(_PINGS_SCHEMA).parquet(store.table_path(PINGS_TABLE)).where(
            F.col("day") >= F.lit(oldest).cast("bigint") / 86400 - 1)
        open_, columns = F.col("settled").isNull(), trips.columns
        unsettled = open_ | (F.col("start_ts") > F.col("settled"))
        pings_of_named = history.join(named, "cab_id").where(open_ | (F.col("ts") >= F.col("settled"))).select(*PING_COLUMNS)
        found = trip_records(enrich_pings(pings_of_named, keep_helpers=True, compact=True)).join(named, "cab_id").where(unsettled)
        known = trips.join(named, "cab_id").where(unsettled)
        # A trip that only one side holds is new or gone; one that differs is on both sides.
        both = (found.select(*columns, F.lit(1).alias("side")).unionByName(known.select(*columns, F.lit(-1).alias("side")))
                .groupBy(*columns).agg(F.sum("side").alias("side")).where(F.col("side") != 0))
        scratch.append(store.write(CHANGED_TABLE, both))
        changed = store.read(CHANGED_TABLE)
        written = table.replace(changed.select(*table.key), changed.where(F.col("side") > 0))
    for path in scratch:
        store.remove_version(path)
    return written


def start_trip_stream(messages: DataFrame, store: TableStore, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the stream that updates the trip table every micro-batch; ``trigger`` defaults to every 10 seconds."""
    table = trips_table(store).open()
    return (messages.writeStream.foreachBatch(lambda batch, batch_id: apply_batch(table, batch) and None)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL}))
            .start())


def read_trips(store: TableStore) -> DataFrame:
    """The completed trips known so far."""
    return trips_table(store).read()


def read_rejects(store: TableStore) -> DataFrame:
    """The messages that did not decode, each once."""
    return store.spark.read.schema(_REJECTS_SCHEMA).parquet(store.table_path(REJECTS_TABLE)).distinct()
