"""Headerless text tables read by column position.

The enriched pings are exchanged as an eight-column CSV sorted by time, the
format other engines load as an external table; segments can be kept as
space-delimited text. Both are written so that reading them back through the
declared schema gives the same values: whitespace is never trimmed, values
holding the separator are quoted, doubles are written in full precision.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleettrace.schemas import ENRICHED, ENRICHED_COLUMNS, SEGMENTS
from fleettrace.sources.tables import TableStore, register_external_table

# Options that make a CSV round trip exact.
_EXACT_TEXT = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
ENRICHED_CSV_OPTIONS = {**_EXACT_TEXT, "sep": ","}
SEGMENT_TEXT_OPTIONS = {**_EXACT_TEXT, "sep": " "}


def enriched_csv_order() -> list:
    """Time, then cab, then the cab's own ping order."""
    return [F.col(c).asc() for c in ("ts", "cab_id", "occ", "lat", "lng")]


def write_enriched_csv(store: TableStore, enriched: DataFrame, name: str = "enriched_csv") -> str:
    """Write the eight enriched columns as headerless CSV, globally sorted by time.

    The sort range-partitions the rows, so part files in name order hold the
    rows in time order. Returns the folder written.
    """
    # A row id breaks ties, so even a huge group of equal pings is split across ranges.
    rows = (enriched.select(*ENRICHED_COLUMNS).withColumn("__tie", F.monotonically_increasing_id())
            .orderBy(*enriched_csv_order(), "__tie").drop("__tie"))
    return store.write(name, rows, fmt="csv", options=ENRICHED_CSV_OPTIONS)


def read_enriched_csv(spark: SparkSession, path: str) -> DataFrame:
    """The enriched CSV folder with its columns taken by position."""
    return spark.read.schema(ENRICHED).options(**ENRICHED_CSV_OPTIONS).csv(path)


def register_enriched_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Declare ``name`` as a typed external table over an enriched CSV folder.

    Dropping the table keeps the files.
    """
    register_external_table(spark, name, path, "csv", ENRICHED, ENRICHED_CSV_OPTIONS)
    return spark.table(name)


def write_segments_text(store: TableStore, segs: DataFrame, name: str = "segments_text") -> str:
    """Write segments as space-delimited text under the segments schema."""
    return store.write(name, segs.select(*SEGMENTS.fieldNames()), fmt="csv", options=SEGMENT_TEXT_OPTIONS)


def read_segments_text(spark: SparkSession, path: str) -> DataFrame:
    """Segments text read back through the declared schema."""
    return spark.read.schema(SEGMENTS).options(**SEGMENT_TEXT_OPTIONS).csv(path)


def register_segments_text(spark: SparkSession, name: str, path: str) -> DataFrame:
    register_external_table(spark, name, path, "csv", SEGMENTS, SEGMENT_TEXT_OPTIONS)
    return spark.table(name)


def write_text_feed(store: TableStore, lines: DataFrame, name: str = "ordered_feed",
                    single_file: bool = False) -> str:
    """Write an already ordered one-column frame of text lines, keeping its order.

    Part files hold consecutive slices of the order, so reading them in name
    order replays the feed. ``single_file`` merges the slices into one file
    through a single task; use it only when the feed is small enough for one
    task to write.
    """
    out = lines.coalesce(1) if single_file else lines
    return store.write(name, out, fmt="text")


def write_ordered_text(store: TableStore, rows: DataFrame, name: str) -> str:
    """Write rows that are already in order as comma-separated text, keeping it over all part files in name order."""
    return store.write(name, rows, fmt="csv", options=ENRICHED_CSV_OPTIONS)


def read_ordered_text(store: TableStore, name: str, schema: StructType) -> DataFrame:
    """Rows of ``write_ordered_text`` with their columns taken by position."""
    return store.read(name, fmt="csv", schema=schema, options=ENRICHED_CSV_OPTIONS)
