"""The training corpus pipeline: from raw documents to packed token sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. ``run``
writes what a stage returns as Parquet and reads it back as the next one's
documents, so a stage reads stored files and a failed run can go on from the
last table. All stages but the last keep the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrace.llm.exact_dedup import drop_copies
from fleettrace.llm.mixing import mix_sources
from fleettrace.llm.packing import pack_documents
from fleettrace.llm.quality import fit_quality, score_quality
from fleettrace.llm.queries import THRESHOLD, tokenizer_file
from fleettrace.llm.simhash import drop_near_duplicates
from fleettrace.llm.tables import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    scored = score_quality(docs, model, keep=tuple(docs.columns), name="__score")
    return scored.where(F.col("__score") >= THRESHOLD).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that sources have their target weights, in random order."""
    return mix_sources(docs, copy_column="__copy").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus-" + name.replace(" ", "-"))
    return docs
