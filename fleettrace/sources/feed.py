"""The position topic: keyed messages of ``cab,lat,lng,occ,ts`` text.

A message batch or stream has the columns of a Kafka record:
``key, value, topic, partition, offset, timestamp``. Stored topics can be
read as a table or a file stream; a live broker through Spark's Kafka source
when that connector is on the classpath.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)


# Columns of one stored topic message.
FEED_SCHEMA = StructType([
    StructField("key", StringType()),
    StructField("value", StringType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampNTZType()),
])


def read_feed_table(spark: SparkSession, path: str) -> DataFrame:
    """Stored topic messages as a batch DataFrame."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored topic messages as a stream, from the earliest file.

    ``path`` may be a folder of Parquet files or one Parquet file; for a single
    file the stream watches its folder and takes only files of that name.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def export_feed_files(messages: DataFrame, path: str, files: int) -> None:
    """Write stored messages as about ``files`` files by arrival time, so that a stream can take them in steps."""
    messages.repartitionByRange(files, "timestamp").write.parquet(path)


def utc_wall_clock(instant: Column) -> Column:
    """A timestamp as UTC wall-clock time, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: str, **options) -> DataFrame:
    """Messages from a broker, subscribed to comma-separated ``topics`` from the earliest offset.

    Needs Spark's Kafka connector on the classpath. ``options`` pass through,
    e.g. ``maxOffsetsPerTrigger`` to bound a micro-batch.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics)
              .option("startingOffsets", "earliest"))
    for k, v in options.items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"),
                      "topic", "partition", "offset",
                      utc_wall_clock(F.col("timestamp")).alias("timestamp"))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish ``key, value`` records to a topic in bulk, without pacing.

    Needs Spark's Kafka connector on the classpath.
    """
    (messages.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .save())
