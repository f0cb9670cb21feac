"""Exact top-k search by inner product, a block of vectors at a time.

Vectors become whole numbers. They are cut into ranges, and each range into
blocks with the largest and smallest value of every component. For a query,
the sum of its best possible terms bounds every score in a block. The blocks
of a range are visited from the highest bound down, scored from the vectors
stored in the block, and skipped once the bound is below the query's kth score.

Queries are packed in groups and sent to all tasks in rounds of bounded size, so
what is broadcast at a time does not grow with the data. A task keeps the kth
score of each query of the round from one range to the next, and skips the
blocks of later ranges that cannot reach it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleettrace.llm.tables import ROW, numbered, stored

BLOCK, RANGE, QUERIES = 512, 32_768, 1024
# Bytes of packed queries that a round broadcasts. One group more may come in, as groups stay whole.
ROUND_BYTES = 32 << 20
LOWEST = np.iinfo(np.int64).min
NO_ID = np.iinfo(np.int64).max
PACKED = "part long, ids binary, rows binary, values binary, width int"


def _packed(vectors: DataFrame, size: int) -> DataFrame:
    """``__row, id, values`` rows packed into rows of up to ``size`` vectors."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def out() -> pa.RecordBatch:
            width = max(v.shape[1] for _, _, v in held)
            rows, ids = (np.concatenate([h[k] for h in held]) for k in (0, 1))
            values = np.concatenate([np.pad(v, ((0, 0), (0, width - v.shape[1]))) for _, _, v in held])
            held.clear()
            return pa.RecordBatch.from_pydict({"part": [int(rows[0])], "ids": [ids.tobytes()], "rows": [rows.tobytes()],
                                               "values": [values.tobytes()], "width": pa.array([width], pa.int32())})

        n = 0
        for batch in batches:
            rows = batch.column(0).to_numpy()
            ids = batch.column(1).fill_null(NO_ID).to_numpy()
            lists = batch.column(2)
            lengths = np.diff(lists.offsets.to_numpy())
            values = np.zeros((len(rows), int(lengths.max(initial=0))), np.int64)
            values[np.arange(values.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
            for start in range(0, len(rows), size):
                stop = start + size
                held.append((rows[start:stop], ids[start:stop], values[start:stop]))
                n += len(held[-1][0])
                if n >= size:
                    yield out()
                    n = 0
        if held:
            yield out()

    return vectors.mapInArrow(pack, PACKED)


class Range:
    """A range of vectors in blocks of similar ones, with the bounds of each block."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, values: np.ndarray):
        # Vectors that share their strongest components share tight bounds.
        strongest = np.abs(values).argmax(1) if values.shape[1] else np.zeros(len(values), int)
        sign = values[np.arange(len(values)), strongest] > 0 if values.shape[1] else strongest
        order = np.lexsort((sign, strongest))
        self.ids, self.rows, self.values = ids[order], rows[order], values[order]
        # Place in the order of ids: among equal scores the smaller id wins.
        self.late = np.empty(len(order), np.int64)
        self.late[np.lexsort((self.rows, self.ids))] = np.arange(len(order))
        self.blocks = [slice(k, k + BLOCK) for k in range(0, len(order), BLOCK)]
        self.most = np.stack([self.values[b].max(0) for b in self.blocks])
        self.least = np.stack([self.values[b].min(0) for b in self.blocks])
        self.scored = 0  # pairs of a query and a block that were scored

    def top(self, queries: np.ndarray, own: np.ndarray, k: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best (query, vector, score) of each query, up to k, leaving out its own row.

        ``known`` is each query's kth score so far. Vectors below it may be left
        out, and it is raised to the kth score found here.
        """
        # Floats multiply fast and are exact as long as no sum can pass 2^53.
        largest = float(np.abs(queries).max(initial=0)) * float(np.abs(self.values).max(initial=0))
        kind = np.float64 if largest * max(1, queries.shape[1]) < 2 ** 53 else np.int64
        q, values = queries.astype(kind), self.values.astype(kind)
        up, down = np.maximum(q, 0), np.minimum(q, 0)
        bounds = up @ self.most.T.astype(kind) + down @ self.least.T.astype(kind)
        order = np.argsort(-bounds, axis=1)
        best = np.full((len(q), k), LOWEST)
        found = np.full((len(q), k), -1)
        every = np.arange(len(q))
        for visit in range(len(self.blocks)):
            block_of = order[:, visit]
            bound = bounds[every, block_of]
            open_ = (bound >= known) & ((bound >= best[:, -1]) | (found[:, -1] < 0))
            if not open_.any():
                break
            for b in np.unique(block_of[open_]):
                who = np.flatnonzero(open_ & (block_of == b))
                block = self.blocks[b]
                self.scored += len(who)
                scores = (q[who] @ values[block].T).astype(np.int64)
                at = np.broadcast_to(np.arange(block.start, block.start + scores.shape[1]), scores.shape)
                at = np.where(self.rows[at] == own[who, None], -1, at)
                scores, at = np.concatenate([best[who], scores], 1), np.concatenate([found[who], at], 1)
                scores = np.where(at < 0, LOWEST, scores)
                # Only what reaches the kth score can stay; ties at that score go by id.
                kth = np.partition(scores, -k, axis=1)[:, -k]
                row, column = np.nonzero((scores >= kth[:, None]) & (at >= 0))
                s, a = scores[row, column], at[row, column]
                rank_order = np.lexsort((self.late[a], -s, row))
                row, s, a = row[rank_order], s[rank_order], a[rank_order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                keep = place < k
                best[who], found[who] = LOWEST, -1
                best[who[row[keep]], place[keep]] = s[keep]
                found[who[row[keep]], place[keep]] = a[keep]
        np.maximum(known, np.where(found[:, -1] >= 0, best[:, -1], LOWEST), out=known)
        row, column = np.nonzero(found >= 0)
        return row, found[row, column], best[row, column]


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component as floor(scale * component); null for vectors with null or non-finite components."""
    doubles = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(doubles, lambda x: F.floor(x * F.lit(float(scale))).cast("long")))


def search(vectors: DataFrame, is_query: Column, k: int, scale: int = 256, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """For each query row, the ``k`` other rows of highest inner product, ties to the smaller id.

    Returns ``query_id``, ``rank`` (from 1), the id and ``score``. Candidates are
    all rows but the query's own, so repeated rows find each other, and a
    repeated query is answered each time. Rows whose vector is null or holds
    null or non-finite components take no part. A shorter vector counts as
    padded with zeros. A null id is never a query by ``is_query`` on ids, and
    ranks last among equal scores. Fewer than k candidates give fewer rows.
    The vectors are stored once with row ids, by which a query knows its own row.
    """
    rows = numbered(vectors.select(F.col(id_column).cast("long").alias("id"), is_query.alias("asks"),
                                   F.col(vector_column).alias("vector")))
    usable = rows.select(ROW, "id", "asks", whole_numbers(F.col("vector"), scale).alias("values")
                         ).where(F.col("values").isNotNull())
    index = stored(_packed(usable.drop("asks"), RANGE), "vector-ranges")
    asked = stored(_packed(usable.where("asks").drop("asks"), QUERIES), "vector-queries")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}
        for batch in batches:
            for r in batch.to_pylist():
                ids, rows = (np.frombuffer(r[c], np.int64) for c in ("ids", "rows"))
                held = Range(ids, rows, np.frombuffer(r["values"], np.int64).reshape(len(ids), r["width"]))
                for group in r["queries"]:
                    ids, rows = (np.frombuffer(group[c], np.int64) for c in ("ids", "rows"))
                    queries = np.frombuffer(group["values"], np.int64).reshape(len(ids), group["width"])
                    width = held.values.shape[1]
                    queries = np.pad(queries, ((0, 0), (0, max(0, width - queries.shape[1]))))[:, :width]
                    query, at, scores = held.top(queries, rows, k, known.setdefault(group["part"], np.full(len(ids), LOWEST)))
                    found = held.ids[at]
                    yield pa.RecordBatch.from_pydict({
                        "query_row": rows[query], "query_id": ids[query], "found_row": held.rows[at],
                        "found_id": pa.array(found, mask=found == NO_ID), "score": scores})

    # The groups' sizes, one row for each group, decide in which round it goes.
    before = F.sum("bytes").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    rounds = stored(asked.select("part", F.length("values").cast("long").alias("bytes")).select(
        "part", F.floor(F.coalesce(before, F.lit(0)) / ROUND_BYTES).alias("round")), "vector-rounds")
    results = []
    for r in range((rounds.agg(F.max("round")).first()[0] or 0) + 1):
        sent = asked.join(rounds.where(F.col("round") == r), "part").agg(F.collect_list(F.struct(*asked.columns)).alias("queries"))
        results.append(stored(_best(index.crossJoin(F.broadcast(sent)).mapInArrow(
            score, "query_row long, query_id long, found_row long, found_id long, score long"), k), "vector-matches"))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found.select("query_id", "rank", F.col("found_id").alias(id_column), "score")


def _best(scored: DataFrame, k: int) -> DataFrame:
    """The k best matches of each query row, with their ``rank``."""
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc_nulls_last("found_id"), "found_row")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
