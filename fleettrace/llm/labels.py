"""A bounded sample of labelled documents to fit a classifier on."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrace.llm.tables import text_of


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``id, text, label`` of up to ``rows`` labelled documents, chosen by a hash of their id.

    Ids or labels that are null are left out. An id that ``labels`` repeats
    counts as 1 if any of its rows says so; of documents that share an id, one
    text is taken. The result is bounded, so it may be collected.
    """
    chosen = _known(labels, label, id_column).orderBy(F.xxhash64("id"), "id").limit(rows)
    return _texts(docs, chosen, id_column, text_column)


def sample_by_label(docs: DataFrame, labels: DataFrame, label: str, rows: int, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """As ``labelled_sample``, for a label that is rare: a quarter of ``rows`` is kept for 1, the rest for 0.

    What one label leaves free goes to the other. ``weight`` is the number of
    labelled documents that a row stands for.
    """
    known = _known(labels, label, id_column).withColumn("label", (F.col("label") > 0).cast("int"))
    found = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    ones, zeros = found.get(1, 0), found.get(0, 0)
    taken = {1: min(ones, max(rows // 4, rows - zeros)), 0: min(zeros, max(rows - rows // 4, rows - ones))}
    one, zero = (known.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(n)
                 .withColumn("weight", F.lit(found.get(k, 0) / max(1, n))) for k, n in taken.items())
    return _texts(docs, one.union(zero), id_column, text_column)


def _known(labels: DataFrame, label: str, id_column: str) -> DataFrame:
    return (labels.where(F.col(id_column).isNotNull() & F.col(label).isNotNull())
            .groupBy(F.col(id_column).alias("id")).agg(F.max(F.col(label).cast("int")).alias("label")))


def _texts(docs: DataFrame, chosen: DataFrame, id_column: str, text_column: str) -> DataFrame:
    texts = docs.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"))
    return texts.join(F.broadcast(chosen), "id").groupBy(*chosen.columns).agg(F.min("text").alias("text"))
