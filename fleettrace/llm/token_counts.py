"""Exact token counts at every prefix of a text, for a SentencePiece BPE vocabulary.

The encoding of a prefix ends in exactly one token, and what stands before
that token is itself the encoding of a shorter prefix. So one pass from left
to right finds the count at every prefix: at each position, the last token is
the piece that ends there and may follow the last token of the prefix before
it. Two tokens may follow each other when encoding their joined text gives
back the same two tokens.

No piece continues across a word start, so a word's counts are found once and
reused. They are kept as steps, the change of the count with each character,
so the steps of a text are those of its words in a row. ``count_prefixes``
stores them; ``fit_tokens`` answers questions about limits from them alone.
"""

import re
from array import array
from collections.abc import Iterator
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrace.llm.tables import text_of

SPACE = "▁"  # how SentencePiece writes a space
UNKNOWN = -1
# Words and pairs of pieces kept per task, and the longest word worth keeping.
MAX_WORDS, MAX_PAIRS, MAX_WORD_CHARS = 500_000, 1_000_000, 100


class PrefixCounter:
    """Token counts of all prefixes of a text."""

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        special = {i for i in ids if self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i)}
        self.pieces = {i: self.model.id_to_piece(i) for i in ids if i not in special}
        if any(SPACE in p.lstrip(SPACE) for p in self.pieces.values()):
            raise ValueError("the vocabulary has pieces that run on into the next word")
        self.rank = {p: (-self.model.get_score(i), i) for i, p in self.pieces.items()}
        self.follows: dict[int, dict[int, bool]] = {i: {} for i in self.pieces}  # by piece and the token before it
        self.pairs = 0
        self.ending = ahocorasick.Automaton()
        for i, p in self.pieces.items():
            self.ending.add_word(p, (len(p), i, self.follows[i]))
        self.ending.make_automaton()
        self.halves: dict[str, list[str]] = {}
        self.words: dict[str, bytes | list[int]] = {}

    def _merged(self, text: str, enough: int = 1) -> list[str]:
        """The pieces of a short text, merging the best-ranked neighbours first, until ``enough`` are left."""
        parts = list(text)
        while True:
            best = min(((self.rank[a + b][0], k) for k, (a, b) in enumerate(zip(parts, parts[1:]))
                        if a + b in self.rank), default=None)
            if best is None or len(parts) <= enough:
                return parts
            k = best[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def _halves(self, piece: str) -> list[str]:
        """What the last merge that makes ``piece`` joins; more or fewer than two parts if no merge does."""
        known = self.halves.get(piece)
        if known is None:
            known = self.halves[piece] = self._merged(piece, 2)
        return known

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether two pieces, written one after the other, are encoded as these two.

        Merges go from the best score to the worst, and from left to right among
        equals. So the merges next to the border are undone from last to first,
        and none of the parts that meet there may join before they are used up.
        """
        rank, end, tie = self.rank, None, False
        while True:
            joined = rank.get(left + right)
            if joined and (end is None or joined[0] < end or tie and joined[0] == end):
                return False
            if len(left) == len(right) == 1:
                return True
            tie = len(left) == 1 or len(right) > 1 and rank[right][0] >= rank[left][0]
            whole = right if tie else left
            parts = self._halves(whole)
            if len(parts) != 2:
                return False
            end = rank[whole][0]
            left, right = (left, parts[0]) if tie else (parts[1], right)

    def _may_follow(self, before: int, piece: int) -> bool:
        """Whether ``piece`` stays whole after the token ``before`` (UNKNOWN: a character without a piece)."""
        right = self.pieces[piece]
        if before == UNKNOWN:
            known = len(right) == 1 or len(self._halves(right)) == 2
        else:
            known = self._stay_apart(self.pieces[before], right)
        if self.pairs >= MAX_PAIRS:
            for pairs in self.follows.values():
                pairs.clear()
            self.pairs = 0
        self.follows[piece][before] = known
        self.pairs += 1
        return known

    def _word_table(self, word: str) -> list[int]:
        """Counts after each character of a word, which starts with its space mark."""
        counts, last, done = [0], [UNKNOWN], 0
        for end, (size, piece, follows) in self.ending.iter(word):
            if end < done:  # the last token at this position is known
                continue
            while done < end:  # characters that no piece ends with are written as bytes
                counts.append(counts[done] + len(word[done].encode("utf-8", "surrogatepass")))
                last.append(UNKNOWN)
                done += 1
            before = last[end + 1 - size]
            fits = follows.get(before)
            if fits if fits is not None else self._may_follow(before, piece):
                counts.append(counts[end + 1 - size] + 1)
                last.append(piece)
                done = end + 1
        for char in word[done:]:
            counts.append(counts[-1] + len(char.encode("utf-8", "surrogatepass")))
        return counts[1:]

    def word(self, rest: str) -> bytes | list[int]:
        """The steps of the word whose text after its first space mark is ``rest``."""
        counts = self._word_table(SPACE + rest)
        changes = [counts[0], *map(sub, counts[1:], counts)]
        try:
            steps = array("b", changes).tobytes()
        except OverflowError:
            steps = changes
        if len(rest) <= MAX_WORD_CHARS:
            if len(self.words) >= MAX_WORDS:
                self.words.clear()
            self.words[rest] = steps
        return steps

    def steps(self, text: str) -> bytes:
        """How the token count changes with each character of the text.

        One signed byte a character, or four in a text where a change does not fit in one.
        """
        marked = self.model.normalize(text)
        if not marked:
            return b""
        if SPACE + SPACE in marked:
            rests = [w[1:] for w in re.findall(f"{SPACE}+[^{SPACE}]*", marked)]
        else:
            rests = marked[1:].split(SPACE)
        known, word = self.words.get, self.word
        words = [known(rest) or word(rest) for rest in rests]
        # The first space mark is not a character of the text, so its step joins the next one.
        try:
            joined = b"".join(words)
            return bytes([joined[0] + joined[1] & 255]) + joined[2:]
        except TypeError:  # a word has a wide step
            wide = np.concatenate([np.frombuffer(w, np.int8) if type(w) is bytes else w for w in words]).astype(np.int32)
            wide[1] += wide[0]
            return wide[1:].tobytes()


def counts_from(steps: bytes, n_chars: int) -> np.ndarray:
    """The token count of every prefix, from the first character to the whole text."""
    return np.cumsum(np.frombuffer(steps, np.int8 if len(steps) == n_chars else np.int32), dtype=np.int64)


def longest_within(counts: np.ndarray, limit: int) -> int:
    """Characters of the longest prefix of at most ``limit`` tokens."""
    if not len(counts) or counts[-1] <= limit:
        return len(counts)
    # A further character can lower the count, so the last prefix that fits is sought, not the first that does not.
    return len(counts) - int(np.argmax(counts[::-1] <= limit)) if counts.min() <= limit else 0


def count_prefixes(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The exact token count at every prefix of every whole text.

    Returns the id, ``n_bytes`` (UTF-8), ``n_chars`` and ``prefix_steps``, the
    change of the count with each character (see ``counts_from``). Store it, and
    later questions need no tokenizer. Null texts count as empty and have no
    steps; repeated rows are each counted; other columns of ``docs`` are not
    read. ``model_path`` is read where the job is started.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(model.value)
        for batch in batches:
            steps = pa.array(map(counter.steps, batch.column(3).to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], steps], ["id", "n_bytes", "n_chars", "prefix_steps"])

    kind = docs.schema[id_column].dataType.simpleString()
    text = text_of(text_column)
    return docs.select(F.col(id_column).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"),
                       F.length(text).cast("long").alias("n_chars"), text.alias("text")).mapInArrow(
        count, f"id {kind}, n_bytes long, n_chars long, prefix_steps binary").withColumnRenamed("id", id_column)


def fit_tokens(counted: DataFrame, limit: int, id_column: str = "doc_id") -> DataFrame:
    """Whether each text of a ``count_prefixes`` table fits in ``limit`` tokens, and how much of it does.

    Returns the id, ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fits_chars``,
    the characters of the longest prefix of at most ``limit`` tokens.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [counts_from(s.as_buffer(), n.as_py()) for s, n in zip(batch.column(3), batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([int(c[-1]) if len(c) else 0 for c in counts], pa.int64()),
                 pa.array([longest_within(c, limit) for c in counts], pa.int64())], ["id", "n_bytes", "n_tokens", "fits_chars"])

    kind = counted.schema[id_column].dataType.simpleString()
    fitted = counted.select(F.col(id_column).alias("id"), "n_bytes", "n_chars", "prefix_steps").mapInArrow(
        fit, f"id {kind}, n_bytes long, n_tokens long, fits_chars long")
    return fitted.select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fits_chars")
