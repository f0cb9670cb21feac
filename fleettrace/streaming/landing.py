"""Land the position topic as a typed table, setting rejected messages aside.

Spark's own file sink writes every message once: its log in the table's folder
lists the files of each finished micro-batch, so a replayed batch is skipped
and the files of one that died half way are never read. Readers take the file
list from that log, which Spark compacts, however many batches there were.
Decoded and rejected messages come from one pass over the topic and lie in
partitions of their own.

The sink's log counts the batches of one stream. The table therefore remembers
the stream that fills it, and refuses another, whose first batches would be
taken for replays.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleettrace.operators.feed import DECODED_COLUMNS, classify_messages
from fleettrace.sources.tables import TableStore, path_exists

LANDED_TABLE = "landed"
STREAM_TABLE = "landing_stream"
REJECT_COLUMNS = ("topic", "partition", "offset", "key", "value")
_SCHEMA = ("cab_id string, lat double, lng double, occ int, ts bigint, topic string, partition int, offset bigint, "
           "arrival timestamp_ntz, key string, value string, decoded boolean")


def landed_rows(messages: DataFrame) -> DataFrame:
    """Typed pings of the messages that decode; of the others the text, with ``decoded`` false."""
    rejected = {c: F.when(~F.col("decoded"), F.col(c)).alias(c) for c in ("key", "value")}
    return classify_messages(messages).select(*DECODED_COLUMNS, *rejected.values(), "decoded")


def _stream_of(spark: SparkSession, checkpoint: str) -> str | None:
    """The id of the stream that ``checkpoint`` belongs to; None if it is new."""
    path = f"{checkpoint.rstrip('/')}/metadata"
    return json.loads(spark.read.text(path).first()[0])["id"] if path_exists(spark, path) else None


def start_landing_stream(messages: DataFrame, store: TableStore, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Start the landing stream; ``trigger`` defaults to every 2 seconds.

    An error if another stream than that of ``checkpoint`` has filled the table.
    """
    spark = store.spark
    known = store.read(STREAM_TABLE).first()["stream"] if store.latest(STREAM_TABLE) else None
    if known is not None and known != (stream := _stream_of(spark, checkpoint)):
        raise ValueError(f"{store.root} was filled by stream {known}, not by {stream or 'the new one'} of {checkpoint}: "
                         "go on from its checkpoint, or land into a new folder")
    query = (landed_rows(messages).writeStream.format("parquet").outputMode("append").partitionBy("decoded")
             .option("path", store.table_path(LANDED_TABLE)).option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"processingTime": "2 seconds"}))
             .start())
    if known is None:
        store.write(STREAM_TABLE, spark.createDataFrame([(query.id,)], "stream string"))
    return query


def _read(spark: SparkSession, store: TableStore) -> DataFrame:
    path = store.table_path(LANDED_TABLE)
    return spark.read.schema(_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _SCHEMA)


def read_landed(spark: SparkSession, store: TableStore) -> DataFrame:
    """All landed pings."""
    return _read(spark, store).where("decoded").select(*DECODED_COLUMNS)


def read_quarantine(spark: SparkSession, store: TableStore) -> DataFrame:
    """All rejected messages."""
    return _read(spark, store).where("NOT decoded").select(*REJECT_COLUMNS)
