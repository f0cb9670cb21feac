"""The trace archive: one text file per cab, one ping per line.

The archive reaches Spark either as text files (``read_trace_files``) or as
an already loaded table of ``(path, line)`` rows (``read_trace_table``). Both
give the same ``(path, line)`` frame, which ``with_cab_id`` tags with the cab
the file belongs to. A file whose base name starts with ``_`` is the
archive's index and holds no pings.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Base names starting with this prefix are archive metadata, not trace files.
INDEX_PREFIX = "_"
# The archive's index file: one cab id per line.
INDEX_FILE = "_cabs.txt"
# Trace files end in this suffix, which is not part of the cab id.
TRACE_SUFFIX = ".txt"


def read_trace_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of ``path string, line string`` rows."""
    return spark.read.parquet(path).select("path", "line")


def read_trace_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files matching ``path``, with the file's path.

    The line reader splits files, so a large trace file is read by many tasks.
    Spark reports paths URL-encoded; they are decoded back (a literal ``+`` is
    protected first, since URL decoding would turn it into a space).
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    file_path = F.col("_metadata.file_path")
    decoded = F.url_decode(F.regexp_replace(file_path, r"\+", "%2B"))
    return lines.select(F.regexp_replace(decoded, r"^file:", "").alias("path"),
                        F.regexp_replace(F.col("value"), "\r$", "").alias("line"))


def base_name(path: Column) -> Column:
    """The text after the last ``/``."""
    return F.substring_index(path, "/", -1)


def cab_id_of(path: Column) -> Column:
    """The base name with one trailing ``.txt`` removed, otherwise unchanged."""
    name = base_name(path)
    return F.when(name.endswith(TRACE_SUFFIX), F.left(name, F.length(name) - len(TRACE_SUFFIX))).otherwise(name)


def is_index_path(path: Column) -> Column:
    """True for archive metadata files such as the cab index."""
    return base_name(path).startswith(INDEX_PREFIX)


def with_cab_id(lines: DataFrame) -> DataFrame:
    """Trace-file rows only (index files skipped), with ``cab_id`` from the file name."""
    return (lines.where(~is_index_path(F.col("path")))
            .withColumn("cab_id", cab_id_of(F.col("path"))))


def read_trace_lines(lines: DataFrame) -> DataFrame:
    """``cab_id, line`` for every trace-file line, bad lines included."""
    return with_cab_id(lines).select("cab_id", "line")
