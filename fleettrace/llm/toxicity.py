"""Toxic spans and document scores from a conditional random field over words.

A linear-chain conditional random field tags the words of every line as toxic
or not. A word's features are the word itself and its beginnings, so endings
that vary are no obstacle. The marginal probabilities of all words are
combined into the score of the document, and the words that are likely toxic
are returned with their places in the text.

Labels exist for documents only. In fitting, words of toxic documents count as
toxic if they, or a beginning of theirs, occur in toxic documents far more
often than chance allows; all other words count as clean.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrace.llm.crf import LIMIT, Adam, fit_sigmoid, label_pairs, marginals
from fleettrace.llm.labels import sample_by_label
from fleettrace.llm.tables import text_of

SAMPLE_ROWS = 6000  # most labelled documents to fit on, a quarter of them toxic
MIN_DOCS = 3  # documents that a feature must occur in
BEGINNINGS = (4, 5, 6)
ROUNDS, RATE, RIDGE = 30, 0.3, 1e-6
MAX_WORDS = 500_000  # words whose score a task keeps
WORDS_AT_ONCE = 1_000_000
EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def word_features(word: str) -> list[str]:
    """The word in lower case without symbols around it, and its beginnings."""
    word = EDGES.sub("", word).lower()
    return [f"={word}", *[word[:n] for n in BEGINNINGS if len(word) >= n]] if word else []


def word_chains(text: str) -> tuple[list[str], list[int]]:
    """The words of a text and the number in each line that has any."""
    words, lengths = [], []
    for line in text.split("\n"):
        found = line.split()
        if found:
            words += found
            lengths.append(len(found))
    return words, lengths


def document_odds(toxic: np.ndarray, docs: np.ndarray, n: int) -> np.ndarray:
    """Log-odds for each of ``n`` documents that at least one of its words is toxic."""
    clean = np.bincount(docs, np.log1p(-np.minimum(toxic, 1 - 1e-12)), minlength=n)
    clean = np.minimum(clean, -1e-12)
    return np.log(-np.expm1(clean)) - clean


@dataclass
class ToxicityModel:
    """Fitted weights: of word features, of label transitions, and from document odds to score."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = 0.0
    transitions: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    slope: float = 1.0
    offset: float = 0.0

    def word_score(self, word: str) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in word_features(word))

    def probability(self, odds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * odds + self.offset, -LIMIT, LIMIT)))


class WordScores(dict):
    """Scores of words seen so far; a new word is scored when it is looked up."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) >= MAX_WORDS:
            self.clear()
        score = self[word] = self.model.word_score(word)
        return score


def tag(texts: list[str], model: ToxicityModel, known: WordScores) -> tuple[np.ndarray, list[list[dict]]]:
    """Toxicity of each text, and its likely toxic words as start, end and probability."""
    odds, spans = np.zeros(len(texts)), [[] for _ in texts]
    first, scores, lengths, counts = 0, [], [], []
    held = 0
    for k, text in enumerate(texts):
        words, lines = word_chains(text)
        scores.append(np.fromiter(map(known.__getitem__, words), float, len(words)))
        lengths += lines
        counts.append(len(words))
        held += len(words)
        if held >= WORDS_AT_ONCE or k == len(texts) - 1:
            toxic, _ = marginals(np.concatenate(scores), np.array(lengths, int), model.transitions)
            odds[first:k + 1] = document_odds(toxic, np.repeat(np.arange(len(counts)), counts), len(counts))
            starts = np.cumsum(counts) - counts
            for doc in np.unique(np.searchsorted(starts, np.flatnonzero(toxic >= 0.5), side="right") - 1):
                own = toxic[starts[doc]:starts[doc] + counts[doc]]
                spans[first + doc] = [{"start": m.start(), "end": m.end(), "probability": float(p)}
                                      for m, p in zip(re.finditer(r"\S+", texts[first + doc]), own) if p >= 0.5]
            first, scores, lengths, counts, held = k + 1, [], [], [], 0
    return model.probability(odds), spans


def telling(toxic_docs: np.ndarray, docs: np.ndarray, share: float) -> np.ndarray:
    """Features found in toxic documents more often than chance allows among so many features.

    By Chernoff's bound, chance gives a rate this far above ``share`` with a
    probability of at most exp(-docs * divergence).
    """
    rate = np.clip(toxic_docs / docs, 1e-12, 1 - 1e-12)
    divergence = rate * np.log(rate / share) + (1 - rate) * np.log((1 - rate) / (1 - share))
    return (rate > share) & (docs * divergence > np.log(len(docs) + 1))


def without_versions(tokens: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Which documents to count, leaving out most further versions of one text.

    Versions of a text share most word pairs, and so likely the pair of smallest
    hash. Counted singly, their rare words would look telling.
    """
    smallest = []
    for own in tokens:
        pair = own[:-1].astype(np.uint64) * np.uint64(1 << 32) + own[1:].astype(np.uint64) if len(own) > 1 else own.astype(np.uint64)
        smallest.append(int((pair * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(7)).min(initial=2 ** 60)))
    return np.unique(np.stack([np.array(smallest), labels]), axis=1, return_index=True)[1]


def fit(texts: list[str], labels: np.ndarray, stands_for: np.ndarray | None = None) -> ToxicityModel:
    """Fit to documents labelled 1 (toxic) or 0. With one class only, every score is the same.

    ``stands_for`` the documents say how many each stands for, if not one; scores follow from these.
    """
    if not 0 < labels.sum() < len(labels):
        return ToxicityModel(bias=-LIMIT, slope=0.0, offset=LIMIT if labels.sum() else -LIMIT)
    vocabulary: dict[str, int] = defaultdict(lambda: len(vocabulary))
    tokens, lines = [], []
    for text in texts:
        words, sizes = word_chains(text)
        tokens.append(np.fromiter((vocabulary[w] for w in words), np.int64, len(words)))
        lines.append(sizes)
    chosen = without_versions(tokens, labels)
    tokens, labels = [tokens[k] for k in chosen], labels[chosen]
    lengths, counts = [n for k in chosen for n in lines[k]], [len(t) for t in tokens]
    feature_ids: dict[str, int] = defaultdict(lambda: len(feature_ids))
    flat = (k for word, w in vocabulary.items() for f in word_features(word) for k in (w, feature_ids[f]))
    pairs = np.fromiter(flat, np.int64).reshape(-1, 2)
    n_words, n_features = len(vocabulary), len(feature_ids)

    # Documents and toxic documents with each feature.
    order = np.argsort(pairs[:, 0], kind="stable")
    pairs = pairs[order]
    first, many = np.searchsorted(pairs[:, 0], np.arange(n_words)), np.bincount(pairs[:, 0], minlength=n_words)
    docs, toxic_docs = np.zeros(n_features), np.zeros(n_features)
    for own, label in zip(tokens, labels):
        words = np.unique(own)
        at = np.repeat(first[words] - np.cumsum(many[words]) + many[words], many[words]) + np.arange(many[words].sum())
        found = np.unique(pairs[at, 1])
        docs[found] += 1
        toxic_docs[found] += label
    common = docs >= MIN_DOCS
    seeds = np.zeros(n_features, bool)
    seeds[common] = telling(toxic_docs[common], docs[common], labels.mean())
    pairs = pairs[common[pairs[:, 1]]]
    toxic_word = np.bincount(pairs[:, 0], seeds[pairs[:, 1]], minlength=n_words) > 0

    token, lengths = np.concatenate(tokens), np.array(lengths, int)
    doc_of = np.repeat(np.arange(len(tokens)), counts)
    target = (toxic_word[token] & (labels[doc_of] == 1)).astype(float)
    observed = label_pairs(target, lengths)
    weights, bias, transitions = np.zeros(n_features), np.array([-3.0]), np.zeros((2, 2))
    steps = [Adam(w, RATE) for w in (weights, bias, transitions)]
    total = max(1.0, target.sum())
    for _ in range(ROUNDS):
        emission = bias[0] + np.bincount(pairs[:, 0], weights[pairs[:, 1]], minlength=n_words)
        toxic, expected = marginals(emission[token], lengths, transitions, with_pairs=True)
        off = np.bincount(token, target - toxic, minlength=n_words) / total
        steps[0].step(np.bincount(pairs[:, 1], off[pairs[:, 0]], minlength=n_features) - RIDGE * weights)
        steps[1].step(np.array([off.sum()]))
        steps[2].step((observed - expected) / total - RIDGE * transitions)
    emission = bias[0] + np.bincount(pairs[:, 0], weights[pairs[:, 1]], minlength=n_words)
    toxic, _ = marginals(emission[token], lengths, transitions)
    slope, offset = fit_sigmoid(document_odds(toxic, doc_of, len(tokens)), labels,
                                None if stands_for is None else stands_for[chosen])
    kept = {f: float(weights[i]) for f, i in feature_ids.items() if common[i] and abs(weights[i]) > 1e-3}
    return ToxicityModel(kept, float(bias[0]), transitions, slope, offset)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit to up to ``sample_rows`` documents that ``labels`` (doc_id, toxic) marks as toxic (1) or not (0).

    Toxic documents are rare, so a quarter of the sample is kept for them.
    """
    sample = sample_by_label(docs, labels, "toxic", sample_rows).orderBy("id").collect()
    return fit([r["text"] for r in sample], np.array([r["label"] for r in sample], int),
               np.array([r["weight"] for r in sample], float))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """The id, ``score`` (0 to 1) and ``spans`` (start, end, probability) of every document's whole text.

    Spans are code point offsets of the words that are more likely toxic than
    not. Null and empty texts have no spans and the lowest score. Repeated rows
    are each scored; other columns are not read.
    """
    fitted = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordScores(fitted.value)
        for batch in batches:
            scores, spans = tag(batch.column(1).to_pylist(), fitted.value, known)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(spans, pa.list_(span))],
                                             ["id", "score", "spans"])

    kind = docs.schema[id_column].dataType.simpleString()
    scored = docs.select(F.col(id_column).alias("id"), text_of(text_column).alias("text")).mapInArrow(
        score, f"id {kind}, score double, spans array<struct<start:int, end:int, probability:double>>")
    return scored.withColumnRenamed("id", id_column)
