"""Folding the recorded position feed into the trace archive.

A ping is the same in both sources when cab, place, occupancy and time are
equal by value. It is written once, with its numbers as a source spelled them,
so that reading the merged archive gives back exactly these pings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrace.operators.feed import classify_messages, decode_messages
from fleettrace.operators.parse import parse_pings
from fleettrace.schemas import PING_COLUMNS
from fleettrace.sources.traces import INDEX_FILE, INDEX_PREFIX, TRACE_SUFFIX

FOLDER = "traces"


def has_file_name(cab_id: Column) -> Column:
    """Whether a trace file can carry the cab's name: index files and folders cannot."""
    return ~cab_id.startswith(INDEX_PREFIX) & ~cab_id.contains("/")


def merge_feed(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Every distinct ping of both sources, with ``in_archive``, ``in_feed`` and ``fields_text``."""
    archive = parse_pings(lines, keep_text=True).withColumns({"in_archive": F.lit(True), "in_feed": F.lit(False)})
    feed = (decode_messages(messages, keep_text=True).where(has_file_name(F.col("cab_id")))
            .select(*PING_COLUMNS, "fields_text", F.lit(False).alias("in_archive"), F.lit(True).alias("in_feed")))
    return archive.unionByName(feed).groupBy(*PING_COLUMNS).agg(
        F.max("in_archive").alias("in_archive"), F.max("in_feed").alias("in_feed"), F.min("fields_text").alias("fields_text"))


def archive_lines(merged: DataFrame) -> DataFrame:
    """``path, line`` rows of the merged archive: one line per ping, and the index with one per cab."""
    traces = merged.select(F.concat(F.lit(f"{FOLDER}/"), "cab_id", F.lit(TRACE_SUFFIX)).alias("path"),
                           F.translate("fields_text", ",", " ").alias("line"))
    index = merged.select("cab_id").distinct().select(F.lit(f"{FOLDER}/{INDEX_FILE}").alias("path"), F.col("cab_id").alias("line"))
    return traces.unionByName(index)


def unmergeable_messages(messages: DataFrame) -> DataFrame:
    """Messages that do not decode, or name a cab that no trace file can."""
    nameless = ~has_file_name(F.col("cab_id"))
    return classify_messages(messages).where(~F.col("decoded") | nameless).select("topic", "partition", "offset", "key", "value")
