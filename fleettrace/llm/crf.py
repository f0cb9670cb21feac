"""A linear-chain conditional random field with two labels, in numpy.

A chain is a sequence of items, each with a score: its log-odds for label 1
from its own features. Transition weights couple neighbouring labels.
Forward-backward gives each item's marginal probability of label 1.

An item's step from the label before it to its own is a 2x2 matrix. Steps are
joined in pairs, then pairs of pairs, so the number of array operations grows
with the logarithm of the items, however long a chain is. The first step of a
chain forgets the label before it, so all chains are treated as one.
"""

import numpy as np

LIMIT = 30.0  # scores beyond this are certain in any case
ITEMS_AT_ONCE = 500_000  # bounds the memory, except for a longer chain


def _inside(lengths: np.ndarray) -> np.ndarray:
    """Which items follow another one in their chain."""
    inside = np.ones(lengths.sum(), bool)
    inside[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
    return inside


def _carry(steps: np.ndarray) -> np.ndarray:
    """Share of label 1 after each step, from equal shares. The rows of ``steps`` are 0 to 0, 0 to 1, 1 to 0, 1 to 1."""
    out = np.empty(steps.shape[1])
    if not len(out):
        return out
    out[0] = steps[1::2, 0].sum() / steps[:, 0].sum()
    if len(out) > 1:
        a, b = steps[:, :-1:2], steps[:, 1::2]
        pairs = np.stack([a[0] * b[0] + a[1] * b[2], a[0] * b[1] + a[1] * b[3],
                          a[2] * b[0] + a[3] * b[2], a[2] * b[1] + a[3] * b[3]])
        pairs /= pairs.sum(0)
        out[1::2] = _carry(pairs)
        before, rest = out[1:-1:2], steps[:, 2::2]
        one = before * rest[3] + (1 - before) * rest[1]
        out[2::2] = one / (one + before * rest[2] + (1 - before) * rest[0])
    return out


def marginals(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray,
              with_pairs: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Probability of label 1 for each item, and expected transition counts (2x2) if asked for.

    scores: the items of all chains, one chain after another; lengths: items
    per chain; transitions: 2x2 weights from the previous label to the next.
    """
    out, pairs = np.zeros(len(scores)), np.zeros((2, 2))
    part = np.cumsum(lengths) // ITEMS_AT_ONCE
    start = 0
    for own in np.split(lengths, np.flatnonzero(np.diff(part)) + 1):
        end = start + own.sum()
        if end > start:
            out[start:end], found = _marginals(scores[start:end], _inside(own), np.exp(transitions), with_pairs)
            pairs += found
        start = end
    return out, pairs


def _marginals(scores: np.ndarray, inside: np.ndarray, move: np.ndarray, with_pairs: bool) -> tuple[np.ndarray, np.ndarray]:
    steps = np.where(inside, move.reshape(4, 1), 1.0)
    steps[1::2] *= np.exp(np.clip(scores, -LIMIT, LIMIT))
    forward = _carry(steps)  # given the items up to each one
    after = np.full(len(scores), 0.5)  # given the items after it
    after[:-1] = _carry(steps[[0, 2, 1, 3], :0:-1])[::-1]
    pairs = np.zeros((2, 2))
    if with_pairs:
        at = np.flatnonzero(inside)
        one, now = forward[at - 1], after[at]
        both = steps[:, at] * np.stack([(1 - one) * (1 - now), (1 - one) * now, one * (1 - now), one * now])
        pairs = (both / both.sum(0)).sum(1).reshape(2, 2)
    return forward * after / (forward * after + (1 - forward) * (1 - after)), pairs


def label_pairs(labels: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Observed transition counts (2x2) of labelled chains."""
    at = np.flatnonzero(_inside(lengths))
    return np.bincount(2 * labels[at - 1].astype(int) + labels[at].astype(int), minlength=4).reshape(2, 2).astype(float)


class Adam:
    """Gradient ascent with per-weight step sizes."""

    def __init__(self, weights: np.ndarray, rate: float):
        self.weights, self.rate = weights, rate
        self.mean, self.square, self.n = np.zeros_like(weights), np.zeros_like(weights), 0

    def step(self, gradient: np.ndarray) -> None:
        self.n += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient ** 2 - self.square)
        size = np.sqrt(self.square / (1 - 0.99 ** self.n)) + 1e-9
        self.weights += self.rate * (self.mean / (1 - 0.9 ** self.n)) / size


def fit_sigmoid(x: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None, ridge: float = 1e-3,
                rounds: int = 50) -> tuple[float, float]:
    """Slope and offset that turn ``x`` into the probability of label 1, by Newton's method.

    ``weights`` say how many cases each of ``x`` stands for, if not one.
    The slope is never negative, so a higher ``x`` never scores lower.
    """
    # Smoothed targets keep the weights finite when the classes separate.
    ones, zeros = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    features = np.stack([x, np.ones_like(x)], 1)
    share = np.ones_like(x) if weights is None else weights / weights.mean()
    w = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -LIMIT, LIMIT)))
        gradient = features.T @ (share * (target - p)) / max(1, len(x)) - ridge * w
        curve = (features * (share * p * (1 - p))[:, None]).T @ features / max(1, len(x)) + ridge * np.eye(2)
        move = np.linalg.solve(curve, gradient)
        w = w + move * min(1.0, 2 / (1e-9 + np.abs(move).max()))
    return max(0.0, float(w[0])), float(w[1])
