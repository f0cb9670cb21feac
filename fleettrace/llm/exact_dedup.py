"""Exact deduplication of arriving batches against immutable snapshots.

A snapshot is a table with one row per distinct text, and a static binary fuse
filter for each of its digest buckets. The filters, about nine bits a text,
screen the digests of an arriving batch. A digest that a filter rejects is new
for certain. The others are looked up in the snapshot's exact bucket by all of
their SHA-256, which settles the filters' rare false positives, and the texts
of both sides are then compared byte by byte. Repeats inside the batch are
grouped first, on their own.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrace.llm.tables import ROW, keep_rows, numbered, stored, text_of

WHITE_SPACE = " \t\n\x0b\f\r"
BUCKET_KEYS = 200_000  # digests per filter, on average
BEST = "best struct<shorter:long, no_id:boolean, id:long, row:long>"


# --- binary fuse filter -------------------------------------------------------------------------

def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Keys scrambled with ``seed``, by multiply and shift."""
    x = keys.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2 ** 64)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ (x >> np.uint64(31))) * np.uint64(factor)
    return x ^ (x >> np.uint64(32))


def _slots(hashes: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """The three slots of each key, in three neighbouring segments."""
    first = ((hashes >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    inside = np.stack([hashes, hashes >> np.uint64(18), hashes >> np.uint64(36)]) % np.uint64(segment)
    return ((first + np.arange(3, dtype=np.uint64)[:, None]) * np.uint64(segment) + inside).astype(np.int64)


def _marks(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(24))).astype(np.uint8)


def build_filter(keys: np.ndarray) -> bytes:
    """A static filter that holds every key of ``keys``, as bytes.

    Each key has three slots whose bytes xor to the key's own mark. Keys are
    peeled off a whole round at a time: a slot that only one key uses can be
    set last, so it frees that key. The bytes are set in the reverse order.
    """
    keys = np.unique(keys)
    n = max(2, len(keys))
    segment = 1 << max(2, int(np.floor(np.log(n) / np.log(3.33) + 2.25)))
    room = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n)) + 32
    segments = max(1, int(np.ceil(room / segment)) - 2)
    size = (segments + 2) * segment
    for seed in range(1000):
        hashes = _mixed(keys, seed)
        slots = _slots(hashes, segment, segments)
        left, rounds = np.arange(len(keys)), []
        while len(left):
            used = slots[:, left]
            count = np.bincount(used.ravel(), minlength=size)
            alone = count[used] == 1
            free = alone.any(0)
            if not free.any():
                break
            rounds.append((left[free], used[alone.argmax(0)[free], np.flatnonzero(free)]))
            left = left[~free]
        if not len(left):
            table, marks = np.zeros(size, np.uint8), _marks(hashes)
            for who, own in reversed(rounds):
                table[own] = 0
                table[own] = marks[who] ^ np.bitwise_xor.reduce(table[slots[:, who]], axis=0)
            return np.array([seed, segment, segments], np.int64).tobytes() + table.tobytes()
    raise RuntimeError("no seed gives a filter for these keys")


def in_filter(blob: bytes, keys: np.ndarray) -> np.ndarray:
    """False for keys that are surely not in the filter; true for every key that is."""
    seed, segment, segments = np.frombuffer(blob, np.int64, 3).tolist()
    table, hashes = np.frombuffer(blob, np.uint8, offset=24), _mixed(keys, seed)
    return np.bitwise_xor.reduce(table[_slots(hashes, segment, segments)], axis=0) == _marks(hashes)


# --- snapshots and batches ----------------------------------------------------------------------

def without_white_space(text: Column) -> Column:
    for c in WHITE_SPACE:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def digests(rows: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per numbered document: ``__row``, ``doc_id``, ``chars`` and the ``sha`` of its text without white space."""
    text = text_of(text_column)
    return rows.select(ROW, F.col(id_column).cast("long").alias("doc_id"), F.length(text).cast("long").alias("chars"),
                       F.sha2(without_white_space(text).cast("binary"), 256).alias("sha"))


def distinct_texts(rows: DataFrame) -> DataFrame:
    """One row per distinct text: ``sha``, the ``best`` row and the number of ``copies``.

    The best row is the longest, then the one of smallest id (null ids last),
    then the first. The aggregate combines before the shuffle, so a group of
    copies of any size reaches its task as one row per task.
    """
    best = F.min(F.struct((-F.col("chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"),
                          F.col("doc_id").alias("id"), F.col(ROW).alias("row")))
    return rows.groupBy("sha").agg(best.alias("best"), F.count(F.lit(1)).alias("copies"))


def _keyed(texts: DataFrame, buckets: int) -> DataFrame:
    key = F.xxhash64("sha")
    return texts.withColumns({"key": key, "bucket": F.pmod(key, F.lit(buckets))})


def snapshot_filters(texts: DataFrame, buckets: int) -> DataFrame:
    """One filter for each bucket of a snapshot's distinct texts."""

    def build(bucket: tuple, part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"bucket": [bucket[0]], "filter": [build_filter(part["key"].to_numpy())]})

    return _keyed(texts, buckets).select("bucket", "key").groupBy("bucket").applyInPandas(
        build, "bucket long, filter binary")


def screened(texts: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """``texts`` plus ``seen``: whether the snapshot's filters may hold the text."""

    def look(new: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        seen = in_filter(known["filter"].iloc[0], new["key"].to_numpy()) if len(known) and len(new) else False
        return new[["sha", "best", "copies"]].assign(seen=seen)

    return (_keyed(texts, buckets).groupBy("bucket").cogroup(filters.groupBy("bucket"))
            .applyInPandas(look, f"sha string, {BEST}, copies long, seen boolean"))


def check_bytes(found: DataFrame, texts: DataFrame) -> None:
    """Raise ValueError unless the texts at ``rows`` are the same for each ``sha`` of ``found``.

    ``texts`` has every row's text without white space. Only one row of the
    batch and one of the snapshot are read for each text that both hold.
    """
    # Only the narrow side is hashed, so the texts are shuffled once and never sorted.
    compared = (texts.join(found.select("sha", F.explode("rows").alias(ROW)).hint("shuffle_hash"), ROW)
                .groupBy("sha").agg((F.min("text") != F.max("text")).alias("differ")))
    if compared.where("differ").count():
        raise ValueError("different texts share a SHA-256 digest, so digests cannot tell copies here")


def merge_batch(snapshot: DataFrame, batch: DataFrame, texts: DataFrame) -> DataFrame:
    """The next snapshot: the distinct texts of ``snapshot`` and ``batch`` together.

    ``texts``: ``__row`` and ``text``, without white space, of the rows that both stand for.
    """
    buckets = max(1, -(-snapshot.count() // BUCKET_KEYS))
    new = stored(screened(batch, snapshot_filters(snapshot, buckets), buckets), "dedup-screened")
    found = new.where("seen").join(snapshot.select("sha", F.col("best.row").alias("old")), "sha")
    check_bytes(stored(found.select("sha", F.array("best.row", "old").alias("rows")), "dedup-positives"), texts)
    maybe = new.where("seen").select("sha", F.col("best").alias("new_best"), F.col("copies").alias("new_copies"))
    held = snapshot.join(maybe, "sha", "left").select(
        "sha", F.least("best", F.coalesce("new_best", "best")).alias("best"),
        (F.col("copies") + F.coalesce("new_copies", F.lit(0))).alias("copies"))
    added = new.where(~F.col("seen")).union(new.where("seen").join(snapshot, "sha", "left_anti"))
    return stored(held.union(added.drop("seen")), "dedup-snapshot")


def find_copies(docs: DataFrame, batches: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents whose texts are equal but for white space.

    The documents are taken as ``batches`` arrivals, dealt by row: the first
    founds the snapshot, each later one is screened against it. The result does
    not depend on their number. One row per document, dropped ones too:
    ``__row``, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. Exactly one row of a group is kept, also among rows equal
    in every column. Null texts count as empty; empty texts are one group.
    Ids and texts are stored once with their row ids; other columns are not read.
    """
    return copies_among(numbered(docs.select(id_column, text_column)), batches, id_column, text_column)


def copies_among(docs: DataFrame, batches: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``find_copies`` over documents that are ``numbered`` already."""
    rows = stored(digests(docs, id_column, text_column), "dedup-digests")
    texts = docs.select(ROW, without_white_space(text_of(text_column)).alias("text"))
    arrival = F.pmod(F.xxhash64(ROW), F.lit(batches))
    snapshot = stored(distinct_texts(rows.where(arrival == 0)), "dedup-snapshot")
    for k in range(1, batches):
        snapshot = merge_batch(snapshot, distinct_texts(rows.where(arrival == k)), texts)
    return rows.join(snapshot, "sha").select(
        ROW, "doc_id", F.col("best.id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("best.row") == F.col(ROW)).alias("kept"), F.col("sha").alias("text_sha256"))


def drop_copies(docs: DataFrame, batches: int = 2) -> DataFrame:
    """``docs`` without all but one document of each group of equal texts."""
    rows = numbered(docs)
    return keep_rows(rows, copies_among(rows, batches).where("kept"))
