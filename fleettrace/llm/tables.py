"""Reading input tables and keeping intermediate ones on shared storage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrace.session import new_run_dir

ROW = "__row"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh folder below ``spark.checkpoint.dir`` and read back.

    This cuts the lineage, so a lost executor costs one file read rather than a
    recomputation. It also gives Spark the table's true size: a join with it is
    broadcast only when it is small, and is otherwise a shuffle join whose
    skewed partitions adaptive execution splits.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_ids(df: DataFrame) -> DataFrame:
    """``df`` plus ``__row``, a different number for each row.

    It tells apart rows that are equal in every column, so exactly one of them
    can be kept. The numbers come from how the files are split for this scan,
    and another scan may split them otherwise, as when an executor is lost or
    joins. So write them once, and have later steps read what was written.
    """
    return df.withColumn(ROW, F.monotonically_increasing_id())


def numbered(df: DataFrame) -> DataFrame:
    """``df`` stored together with its row ids, which are then the same in every read."""
    return stored(with_row_ids(df), "numbered-rows")


def keep_rows(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The ``numbered`` rows whose id is in ``kept``, without the id.

    Only the narrow side is hashed, so the wide rows are shuffled once and never sorted.
    """
    return rows.join(kept.select(ROW).hint("shuffle_hash"), ROW, "left_semi").drop(ROW)


def text_of(column: str = "text") -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))
