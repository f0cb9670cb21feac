"""Near-duplicate documents by SimHash, every link within a bit radius found.

Distinct fingerprints are compared by exclusive-or and bit counts in numpy, in
tiles. Two fingerprints that differ in at most r bits agree in at least one of
r+1 equal bands, so only fingerprints that share a band are compared. Inside a
band value, tiles are runs of fingerprints ordered by population count, and a
pair of tiles whose counts differ by more than the radius is skipped, because
the counts of two fingerprints differ by no more than their distance. Each pair
of tiles is a task of bounded size, however many fingerprints share a band.

A task reports links as a tree per group it finds, never as all pairs. The
links are then contracted to connected components by joins.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleettrace.llm.tables import ROW, keep_rows, numbered, stored, text_of, with_row_ids

HASH_SEED = 42
TILE = 2048  # fingerprints in a tile; at most twice as many
BAND_GROUP = 1024  # fingerprints that share a band value, on average
HASH_CHUNK = 1 << 17


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The SimHash of a text over word shingles, repeats included; 0 for a text without words.

    Only A-Z are lower-cased, and only ASCII white space separates words.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    size = min(shingle_words, len(words))
    stops = ends[size - 1:] - 1
    starts = np.concatenate([[0], ends[:len(words) - size]])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), stops.tolist())], ">u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), HASH_CHUNK):
        ones += np.unpackbits(hashes[k:k + HASH_CHUNK].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(rows: DataFrame, shingle_words: int = 3, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``__row``, ``doc_id`` and ``print``, the fingerprint as a signed long, of every document with a row id."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints.view(np.int64))],
                                             [ROW, "doc_id", "print"])

    return rows.select(ROW, F.col(id_column).cast("long").alias("doc_id"), text_of(text_column).alias("text")
                       ).mapInArrow(measure, f"{ROW} long, doc_id long, print long")


def linked_groups(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each distinct fingerprint, the smallest one it is connected to by links within ``radius``.

    Groups grow from a frontier that is compared with what no group holds yet,
    so a dense group is absorbed in a few steps.
    """
    bits = prints.view(np.uint64)
    group = prints.copy()
    near = np.zeros(len(prints), bool)
    for k in range(0, len(bits), 256):
        near[k:k + 256] = (np.bitwise_count(bits[k:k + 256, None] ^ bits) <= radius).sum(1) > 1
    open_ = np.flatnonzero(near)
    while len(open_):
        members, frontier, open_ = [open_[:1]], open_[:1], open_[1:]
        while len(frontier) and len(open_):
            step, frontier = frontier[:256], frontier[256:]
            hit = (np.bitwise_count(bits[step, None] ^ bits[open_]) <= radius).any(0)
            members.append(open_[hit])
            frontier, open_ = np.concatenate([frontier, open_[hit]]), open_[~hit]
        members = np.concatenate(members)
        group[members] = prints[members].min()
    return group


def _tile_pairs(banded: DataFrame, radius: int) -> DataFrame:
    """Rows of ``banded`` (band, value, ones, print) sent to every pair of tiles that theirs belongs to."""
    key = ["band", "value"]
    counts = banded.groupBy(*key, "ones").agg(F.count(F.lit(1)).alias("n"))
    # Runs of population counts make up a tile; a count with too many fingerprints is split by hash.
    before = Window.partitionBy(*key).orderBy("ones").rowsBetween(Window.unboundedPreceding, -1)
    runs = stored(counts.select(*key, "ones", F.ceil(F.col("n") / TILE).cast("int").alias("parts"),
                                F.floor(F.coalesce(F.sum("n").over(before), F.lit(0)) / TILE).cast("int").alias("run")),
                  "simhash-runs")
    parts = runs.select(*key, "ones", "run", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    tiles = parts.groupBy(*key, "run", "part").agg(F.min("ones").alias("low"), F.max("ones").alias("high"))
    a, b = tiles.alias("a"), tiles.alias("b")
    first, second = F.struct("a.run", "a.part"), F.struct("b.run", "b.part")
    pairs = (a.join(b, key).where((first <= second) & (F.col("b.low") - F.col("a.high") <= radius)
                                  & (F.col("a.low") - F.col("b.high") <= radius))
             .select(*key, first.alias("first"), second.alias("second")))
    # A pair of two tiles also covers the links inside each, so a tile meets itself only when it is alone.
    lists = (pairs.select("*", F.explode(F.array_distinct(F.array("first", "second"))).alias("tile"))
             .groupBy(*key, "tile").agg(F.collect_set(F.struct("first", "second")).alias("pairs")))
    alone = F.filter("pairs", lambda p: p["first"] != p["second"])
    lists = stored(lists.select(*key, "tile", F.when(F.size(alone) > 0, alone).otherwise(F.col("pairs")).alias("pairs")),
                   "simhash-tiles")
    tiled = banded.join(runs, [*key, "ones"]).withColumn(
        "tile", F.struct("run", F.pmod(F.xxhash64("print"), F.col("parts")).cast("int").alias("part"))).drop("run", "parts")
    return tiled.join(lists, [*key, "tile"]).select(*key, "print", F.explode("pairs").alias("pair"))


def links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``node, other`` (other < node) that connect distinct fingerprints within ``radius`` bits.

    They connect the same groups as all links do, with at most one row per
    fingerprint and comparison task.
    """
    bands = radius + 1
    width = 64 // bands
    # Use as many bits of a band as keep its groups near the wanted size; any number finds all links.
    used = min(width, max(0, int(np.ceil(np.log2(max(1, prints.count()) / BAND_GROUP)))))
    value = [F.shiftrightunsigned("print", 64 - k * width - used) if used else F.lit(0).cast("long") for k in range(bands)]
    value = [v.bitwiseAND(F.lit((1 << used) - 1)) for v in value]
    banded = prints.select("print", F.bit_count("print").alias("ones"), F.posexplode(F.array(*value)).alias("band", "value"))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        own = np.unique(part["print"].to_numpy())
        group = linked_groups(own, radius)
        linked = group != own
        return pd.DataFrame({"node": own[linked], "other": group[linked]})

    return _tile_pairs(banded, radius).groupBy("band", "value", "pair").applyInPandas(
        compare, "node long, other long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` but the roots: the smallest node it is connected to.

    Each round replaces links to neighbours by links to the smallest one known,
    first for the larger neighbours of a node, then for the smaller ones, until
    every link leads to a root. Tables are written each round, so the joins see
    true sizes and adaptive execution splits nodes with very many links.
    """
    edges = stored(edges.select("node", "other"), "component-links")
    while True:
        # Nodes that link to more than one smaller node, or to a node that links on, are not settled.
        smallest = stored(edges.groupBy("node").agg(F.min("other").alias("least"), F.count(F.lit(1)).alias("n")),
                          "component-least")
        on = smallest.select(F.col("node").alias("other"), F.col("least").alias("next"))
        if smallest.where("n > 1").isEmpty() and edges.join(on, "other", "left_semi").isEmpty():
            return edges.select("node", F.col("other").alias("root"))
        # Every smaller neighbour, and the node itself, links to the smallest neighbour ...
        joined = edges.join(smallest, "node")
        small = joined.select(F.col("other").alias("node"), F.col("least").alias("other")).union(
            smallest.select("node", F.col("least").alias("other"))).where("node != other").distinct()
        small = stored(small, "component-links")
        # ... and then each node's larger neighbours link to the smallest one the node knows.
        least = stored(small.groupBy("node").agg(F.min("other").alias("least")), "component-least")
        up = small.join(least.select(F.col("node").alias("other"), F.col("least").alias("further")), "other", "left")
        edges = stored(up.select("node", F.coalesce("further", "other").alias("other")).distinct(), "component-links")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Groups of documents connected by fingerprints that differ in at most ``radius`` bits.

    One row per document: ``__row``, ``doc_id``, ``fingerprint`` (16 hex digits),
    ``component_id`` (the smallest id in its group) and ``kept``, true for exactly
    one row of each group: its smallest id, then the first row. Null texts
    count as empty; texts without words share fingerprint zero and link like
    any other. Null ids never name a group that has another id. The documents are
    read once, and other columns are not read.
    """
    return grouped_by_links(fingerprints(with_row_ids(docs), shingle_words, id_column, text_column), radius)


def grouped_by_links(prints_of_rows: DataFrame, radius: int) -> DataFrame:
    """``near_duplicates`` from the ``fingerprints`` of all documents."""
    rows = stored(prints_of_rows, "simhash-fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.col(ROW).alias("row")))
    prints = stored(rows.groupBy("print").agg(first.alias("first")), "simhash-distinct")
    roots = stored(components(links(prints.select("print"), radius)), "simhash-roots")
    grouped = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print"))
    best = stored(grouped.groupBy("root").agg(F.min("first").alias("best")), "simhash-groups")
    named = stored(grouped.join(best, "root").select("print", "best"), "simhash-named")
    return rows.join(named, "print").select(
        ROW, "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("best.id").alias("component_id"), (F.col("best.row") == F.col(ROW)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group."""
    rows = numbered(docs)
    return keep_rows(rows, grouped_by_links(fingerprints(rows, shingle_words), radius).where("kept"))
