"""Queries over whole corpus tables, one function of (spark, tables_dir) for each operator.

Each applies its operator with production parameters and returns one row per
document, page, piece or match, with digests in place of texts.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrace.llm.exact_dedup import find_copies
from fleettrace.llm.html_text import extract_text
from fleettrace.llm.infilling import fill_in_middle, restore_texts
from fleettrace.llm.manifest import build_manifest, folded, path_digest, row_digest
from fleettrace.llm.mixing import mix_sources
from fleettrace.llm.packing import pack_documents
from fleettrace.llm.quality import fit_quality, score_quality
from fleettrace.llm.reply_trees import format_replies, linked_turns, loss_text, parse_turns
from fleettrace.llm.sharding import assign_shards
from fleettrace.llm.simhash import near_duplicates
from fleettrace.llm.tables import read_table, stored, text_of
from fleettrace.llm.token_counts import count_prefixes, fit_tokens
from fleettrace.llm.toxicity import fit_toxicity, score_toxicity
from fleettrace.llm.vector_search import search

SHARDS = 24
TOKEN_LIMIT = 4096
THRESHOLD = 0.3  # score from which a document is predicted to have the label


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def crc32(column: str) -> Column:
    return F.crc32(F.col(column).cast("string").cast("binary"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, in 24 shards of equal row counts."""
    text = text_of().cast("binary")
    return assign_shards(read_table(spark, tables_dir, "documents"), SHARDS, ["doc_id"]).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector, the 5 others of highest inner product."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return search(vectors, F.coalesce(F.col("vec_id") % 50 == 0, F.lit(False)), 5)


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact token counts of every document, and how much of it fits in 4096 tokens."""
    counted = count_prefixes(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return fit_tokens(stored(counted, "prefix-counts"), TOKEN_LIMIT)


def pack_training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 1024."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, by a model fitted without a held-out fifth of the labels."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = fit_quality(docs, labels.where(crc32("doc_id") % 5 != 0))
    return score_quality(docs, model).select(
        "doc_id", F.coalesce(crc32("doc_id") % 5 == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model fitted without a held-out quarter of the labels."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = fit_toxicity(docs, labels.where(crc32("doc_id") % 4 != 2))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(crc32("doc_id") % 4 == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts that every document belongs to, and whether it stays."""
    return find_copies(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def mix_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents repeated so that small sources gain weight, in random order."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def find_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by SimHash."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).select("doc_id", "fingerprint", "component_id")


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_text(read_table(spark, tables_dir, "pages"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation formatted for training, with figures read back from the formatted text and its loss mask."""
    linked = linked_turns(turns.select("conv_id", "turn", "role", text_of().alias("text")))
    formatted, spans = F.col("formatted"), F.col("loss_spans")
    lines = F.transform(parse_turns(formatted), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (format_replies(linked).withColumns({"turns": lines, "loss": loss_text(formatted, spans)})
            .select(F.col("root.conversation").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"), F.length(formatted).cast("long").alias("formatted_chars")))


def verify_documents(docs: DataFrame, received: str) -> DataFrame:
    """The manifest of ``docs``, and whether each row still leads to its root with the text of column ``received``."""
    row = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    leaves = docs.select("doc_id", "source", row_digest(row).alias("leaf"), row_digest([*row[:-1], F.col(received)]).alias("received"))
    proven = build_manifest(leaves, "leaf", "source", ["doc_id"])
    return (proven.withColumn("folded_root", folded(F.col("received"), F.col("path")))
            .select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))


def infill_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut and reordered to train infilling, with digests of the result and of the text restored from it."""
    restored = restore_texts(fill_in_middle(read_table(spark, tables_dir, "documents")))
    return restored.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2("restored", 256).alias("restored_sha256"))
