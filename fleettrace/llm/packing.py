"""Packing token sequences under several limits at once.

Each example has a size in three dimensions: tokens, segments and tokens that
bear loss. A training sequence has a limit in each. Sequences are filled one
at a time. The next example is the one, among those that still fit, whose size
has the largest dot product with the room left, each dimension weighted by how
scarce it is. Large examples go first, and examples rich in one dimension go
where that dimension has room.

Every task packs the rows it reads, with a bounded pool of waiting examples,
so texts are never shuffled and the work grows in proportion to the input.
"""

import json
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrace.llm.tables import text_of

# How byte-level vocabularies split text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A task packs once this many examples or tokens wait.
POOL_EXAMPLES, POOL_TOKENS = 20_000, 8_000_000
# Sequences emptier than this go back to the pool while more input may come.
FULL_ENOUGH = 0.98


@dataclass(frozen=True)
class Limits:
    """What one training sequence may hold."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024


def byte_bpe(vocabulary: str):
    """A tiktoken encoding with the merges and special tokens of a byte-level BPE file in JSON."""
    import tiktoken

    spec = json.loads(vocabulary)
    # Printable bytes stand for themselves; the others take the code points from 256 on.
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    shifted = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(shifted)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Token ids of whole texts by a byte-level BPE file in JSON."""

    def __init__(self, vocabulary: str):
        self.vocabulary = vocabulary
        self.fast = byte_bpe(vocabulary)
        self.thorough = None

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its pattern search gives up on very long runs of white space
            if self.thorough is None:
                from tokenizers import Tokenizer

                self.thorough = Tokenizer.from_str(self.vocabulary)
            return np.array(self.thorough.encode(text, add_special_tokens=False).ids)


def fill_sequences(sizes: np.ndarray, capacity: np.ndarray) -> list[list[int]]:
    """Groups of rows of ``sizes`` whose sums stay within ``capacity``, by the dot-product rule.

    sizes: one row per example, one column per limited dimension; each row must
    fit alone. Examples of equal size are interchangeable, so the choice is
    made among distinct sizes.
    """
    kinds, kind_of = np.unique(sizes, axis=0, return_inverse=True)
    waiting = defaultdict(list)
    for row, kind in enumerate(kind_of.ravel()[::-1]):
        waiting[int(kind)].append(len(sizes) - 1 - row)
    left = np.bincount(kind_of.ravel(), minlength=len(kinds))
    share = kinds / capacity
    scarcity = (share * left[:, None]).sum(0)
    weighted = share * scarcity / max(scarcity.max(initial=0), 1e-12)
    groups = []
    while left.any():
        room, group = capacity.astype(np.int64).copy(), []
        while True:
            fits = np.flatnonzero((left > 0) & (kinds <= room).all(1))
            if not len(fits):
                break
            kind = int(fits[np.argmax(weighted[fits] @ (room / capacity))])
            group.append(waiting[kind].pop())
            left[kind] -= 1
            room -= kinds[kind]
        groups.append(group)
    return groups


@dataclass
class Piece:
    """A run of one document's token ids that stays together."""

    doc: object
    start: int
    ids: np.ndarray
    doc_tokens: int
    loss_tokens: int


class Packer:
    """Packs the pieces of one task; every piece is given out once, with its place."""

    def __init__(self, limits: Limits, first_sequence: int):
        self.capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])
        self.sequence = first_sequence
        self.pool: list[Piece] = []
        self.waiting = 0

    def add(self, piece: Piece) -> list[tuple[Piece, int, int]]:
        self.pool.append(piece)
        self.waiting += len(piece.ids)
        return self.pack() if len(self.pool) >= POOL_EXAMPLES or self.waiting >= POOL_TOKENS else []

    def place(self, pieces: list[Piece]) -> list[tuple[Piece, int, int]]:
        """Put pieces into the next sequence."""
        ends = np.cumsum([len(p.ids) for p in pieces])
        placed = [(p, self.sequence, int(end) - len(p.ids)) for p, end in zip(pieces, ends)]
        self.sequence += 1
        return placed

    def pack(self, last: bool = False) -> list[tuple[Piece, int, int]]:
        if not self.pool:
            return []
        sizes = np.array([(len(p.ids), 1, p.loss_tokens) for p in self.pool])
        placed, back = [], []
        for group in fill_sequences(sizes, self.capacity):
            pieces = [self.pool[k] for k in group]
            if last or (sizes[group].sum(0) / self.capacity).max() >= FULL_ENOUGH:
                placed += self.place(pieces)
            else:
                back += pieces
        if not placed:  # the pool cannot be packed better, so it must not grow
            return self.pack(last=True)
        self.pool, self.waiting = ([], 0) if last else (back, sum(len(p.ids) for p in back))
        return placed


def pack_documents(docs: DataFrame, vocabulary_path: str, limits: Limits = Limits(), separator: int = 0,
                   id_column: str = "doc_id", text_column: str = "text", loss_column: str | None = None) -> DataFrame:
    """Token ids of all documents, placed in training sequences within ``limits``.

    A document's ids are followed by ``separator``. Documents longer than a
    sequence are cut into full sequences and a rest; shorter ones stay whole.
    All ids bear loss, unless the boolean column ``loss_column`` says that a row
    is only context (a prompt, say); null there counts as false.

    Returns one row per piece: the id, ``start`` (the document's ids before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. A null or empty text is the
    separator alone. Repeated rows are packed each. Special strings in a text
    become their special ids. Other columns are not read. ``vocabulary_path``
    is read where the job is started. Sequence ids are unique, not gapless.
    """
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("every limit must be at least 1")
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = docs.schema[id_column].dataType.simpleString()
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    whole = min(limits.tokens, limits.loss_tokens)

    def rows(placed: list[tuple[Piece, int, int]], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        for k in range(0, len(placed), 4096):
            part = placed[k:k + 4096]
            numbers = [[p.start for p, _, _ in part], [len(p.ids) for p, _, _ in part], [p.doc_tokens for p, _, _ in part],
                       [s for _, s, _ in part], [o for _, _, o in part]]
            start, length, total, sequence, offset = (pa.array(x, pa.int64()) for x in numbers)
            yield pa.RecordBatch.from_arrays(
                [pa.array([p.doc for p, _, _ in part], id_type), start, length,
                 pa.array([p.ids.tobytes() for p, _, _ in part], pa.binary()), total, sequence, offset], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        packer = Packer(limits, TaskContext.get().partitionId() << 33)
        id_type = pa.int64()
        for batch in batches:
            id_type = batch.schema.field(0).type
            placed = []
            for doc, text, bears_loss in zip(*(batch.column(k).to_pylist() for k in range(3))):
                ids = np.append(encoder.ids(text), separator).astype("<u4")
                size = whole if bears_loss else limits.tokens
                for start in range(0, len(ids), size):
                    part = ids[start:start + size]
                    piece = Piece(doc, start, part, len(ids), len(part) if bears_loss else 0)
                    placed += packer.place([piece]) if len(part) == limits.tokens else packer.add(piece)
            yield from rows(placed, id_type)
        yield from rows(packer.pack(last=True), id_type)

    loss = F.coalesce(F.col(loss_column), F.lit(False)) if loss_column else F.lit(True)
    packed = (docs.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"), loss.alias("loss"))
              .mapInArrow(pack, f"id {kind}, start long, length long, ids binary, doc_tokens long, "
                                "sequence_id long, offset long"))
    return packed.withColumnRenamed("id", id_column)
