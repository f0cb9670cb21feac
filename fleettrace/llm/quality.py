"""Document quality from a conditional random field over lines.

Every line of a document is labelled good or bad by a linear-chain conditional
random field. A line's features describe its own shape (capitals, symbols,
repetition, word and line lengths) and the shape of the lines before and after
it. A document's quality is the mean probability of its lines to be good,
weighted by their length, set against the documents it was fitted on.

Labels exist for documents only, so in fitting, each line takes its document's.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrace.llm.crf import LIMIT, Adam, fit_sigmoid, label_pairs, marginals
from fleettrace.llm.labels import labelled_sample
from fleettrace.llm.tables import text_of

SAMPLE_ROWS = 5000  # most labelled documents to fit on
ROUNDS, RATE, RIDGE = 80, 0.15, 1e-3
LINES_AT_ONCE = 200_000
# Bytes that running text is made of; the rest count as symbols. Bytes from 128 on are letters with accents and the like.
TEXT_BYTES = bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]) + b" \t\r.,;:'\"?-()"
DIGITS = b"0123456789"
# What is measured of a line, and the steps at which a measure switches a feature on.
MEASURES = {
    "words": (1, 2, 4, 8, 16, 64),
    "word length": (2.5, 4, 7, 10, 15),
    "share of capital words": (0.1, 0.3, 0.6),
    "symbols per byte": (0.01, 0.05, 0.1, 0.2),
    "digits per byte": (0.05, 0.2, 0.5),
    "share of words like the one before": (0.05, 0.2, 0.5),
    "share of repeated word pairs": (0.1, 0.2, 0.4, 0.6),
    "repeats an earlier line": (0.5,),
}
STEPS = np.array([s for steps in MEASURES.values() for s in steps])
MEASURE_OF = np.repeat(np.arange(len(MEASURES)), [len(s) for s in MEASURES.values()])


def line_measures(text: str) -> tuple[list[tuple[float, ...]], list[int]]:
    """The ``MEASURES`` of each line of a text, and the lines' lengths plus one."""
    measured, lengths, seen = [], [], set()
    for line in text.split("\n"):
        words = line.split()
        n = len(words)
        raw = line.encode("utf-8", "surrogatepass")
        size = max(1, len(raw))
        pairs = max(1, n - 1)
        measured.append((
            n, len(line) / max(1, n), sum(map(str.isupper, words)) / max(1, n),
            len(raw.translate(None, TEXT_BYTES)) / size, (len(raw) - len(raw.translate(None, DIGITS))) / size,
            sum(map(eq, words, words[1:])) / pairs, 1 - len(set(zip(words, words[1:]))) / pairs if n > 1 else 0.0,
            float(n > 0 and line in seen)))
        seen.add(line)
        lengths.append(len(line) + 1)
    return measured, lengths


def with_neighbours(measures: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Features of each line: a constant, its own steps, and those of the lines before and after in its document."""
    own = (measures[:, MEASURE_OF] >= STEPS).astype(np.float32)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    ends = np.cumsum(lines)
    before[ends - lines], after[ends - 1] = 0, 0
    return np.concatenate([np.ones((len(own), 1), np.float32), own, before, after], 1)


@dataclass
class QualityModel:
    """Fitted weights: of the features, of label transitions, and from mean line probability to score."""

    weights: np.ndarray
    transitions: np.ndarray
    slope: float
    offset: float

    def goodness(self, features: np.ndarray, lines: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log-odds of the length-weighted mean probability of each document's lines to be good."""
        good, _ = marginals(features @ self.weights.astype(np.float32), lines, self.transitions)
        starts = np.cumsum(lines) - lines
        mean = np.add.reduceat(good * lengths, starts) / np.add.reduceat(lengths, starts)
        mean = np.clip(mean, 1e-6, 1 - 1e-6)
        return np.log(mean / (1 - mean))

    def scores(self, texts: list[str]) -> np.ndarray:
        """Quality of each text, from 0 to 1."""
        out, start = np.zeros(len(texts)), 0
        measures, lengths, lines = [], [], []
        for k, text in enumerate(texts):
            m, sizes = line_measures(text)
            measures += m
            lengths += sizes
            lines.append(len(m))
            if len(measures) >= LINES_AT_ONCE or k == len(texts) - 1:
                lines_ = np.array(lines)
                x = self.goodness(with_neighbours(np.array(measures), lines_), lines_, np.array(lengths, float))
                out[start:k + 1] = 1 / (1 + np.exp(-np.clip(self.slope * x + self.offset, -LIMIT, LIMIT)))
                start, measures, lengths, lines = k + 1, [], [], []
        return out


def fit(texts: list[str], labels: np.ndarray) -> QualityModel:
    """Fit to documents labelled 1 (good) or 0. Without documents, every score is one half."""
    model = QualityModel(np.zeros(1 + 3 * len(STEPS)), np.zeros((2, 2)), 1.0, 0.0)
    if not texts:
        return model
    found = [line_measures(t) for t in texts]
    lines = np.array([len(m) for m, _ in found])
    features = with_neighbours(np.array([row for m, _ in found for row in m]), lines)
    lengths = np.array([n for _, sizes in found for n in sizes], float)
    target = np.repeat(labels.astype(float), lines)
    # Each document counts alike, however many lines it has.
    share = np.repeat(1 / lines, lines) / len(texts)
    observed = label_pairs(target, lines)
    weights, moves = Adam(model.weights, RATE), Adam(model.transitions, RATE)
    for _ in range(ROUNDS):
        good, expected = marginals(features @ model.weights.astype(np.float32), lines, model.transitions, with_pairs=True)
        weights.step(features.T @ ((target - good) * share).astype(np.float32) - RIDGE * model.weights)
        moves.step((observed - expected) / max(1, observed.sum()) - RIDGE * model.transitions)
    model.slope, model.offset = fit_sigmoid(model.goodness(features, lines, lengths), labels)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit to up to ``sample_rows`` documents that ``labels`` (doc_id, quality) marks as good (1) or not (0)."""
    sample = labelled_sample(docs, labels, "quality", sample_rows).orderBy("id").collect()
    return fit([r["text"] for r in sample], np.array([r["label"] for r in sample], int))


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text",
                  keep: tuple[str, ...] = (), name: str = "score") -> DataFrame:
    """The id, the columns ``keep`` and the score ``name`` (0 to 1) of every document, from its whole text.

    Null texts count as empty, and an empty text is scored as one empty line.
    Repeated rows are each scored.
    """
    fitted = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(fitted.value.scores(batch.column(0).to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], scores], [*batch.schema.names[1:], name])

    named = list(dict.fromkeys([id_column, *keep]))
    rows = docs.select(text_of(text_column).alias("__text"), *named)
    schema = rows.drop("__text").withColumn(name, F.lit(0.0)).schema
    return rows.mapInArrow(score, schema)
