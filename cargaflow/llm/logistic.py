"""Sparse logistic regression on hashed text features, small enough to fit in one process."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STEPS = 100


@dataclass
class Examples:
    """Texts as sets of features: entry ``i`` says that text ``row[i]`` has ``feature[i]``; ``known`` holds further numbers."""

    row: np.ndarray
    feature: np.ndarray
    known: np.ndarray

    def __len__(self) -> int:
        return len(self.known)

    def take(self, rows: np.ndarray) -> Examples:
        """The texts where ``rows`` is true."""
        new = np.cumsum(rows) - 1
        own = rows[self.row]
        return Examples(new[self.row[own]], self.feature[own], self.known[rows])


@dataclass
class Model:
    """Weights of the features that matter, in the order of their hashes."""

    features: np.ndarray
    weights: np.ndarray
    known: np.ndarray
    bias: float

    def predict(self, texts: Examples) -> np.ndarray:
        score = self.bias + texts.known @ self.known
        if len(self.features):
            at = np.minimum(np.searchsorted(self.features, texts.feature), len(self.features) - 1)
            met = self.features[at] == texts.feature
            score = score + np.bincount(texts.row[met], self.weights[at[met]], len(texts))
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit(texts: Examples, truth: np.ndarray, evidence: float = 3.0, common: float = 0.3) -> Model:
    """Proximal gradient steps towards the sparsest weights that explain ``truth`` (0 or 1).

    A feature gets a weight only if it accounts for about ``evidence`` texts or more that the others leave
    unexplained. Features of fewer than two texts, or of more than the share ``common``, are left out.
    With all texts alike, the model says so for any text.
    """
    n, rate = len(texts), (truth.sum() + 0.5) / (len(truth) + 1)
    bias = float(np.log(rate / (1 - rate)))
    features, column, count = np.unique(texts.feature, return_inverse=True, return_counts=True)
    usable = (count > 1) & (count <= max(common * n, 2))
    if truth.min(initial=1) == truth.max(initial=0) or not n:
        return Model(features[:0], np.zeros(0), np.zeros(texts.known.shape[1]), bias)
    own = usable[column]
    row, column, features = texts.row[own], (np.cumsum(usable) - 1)[column[own]], features[usable]
    width, more = len(features), texts.known.shape[1]

    def times(w: np.ndarray) -> np.ndarray:
        return np.bincount(row, w[column], n) + texts.known @ w[width:-1] + w[-1]

    def back(r: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(column, r[row], width), r @ texts.known, [r.sum()]])

    steepest = np.ones(width + more + 1)
    for _ in range(8):
        steepest = back(times(steepest / np.linalg.norm(steepest)))
    step = 4 / (1.1 * np.linalg.norm(steepest))
    weights = ahead = np.r_[np.zeros(width + more), bias]
    pace = 1.0
    for _ in range(STEPS):
        new = ahead - step * back(1 / (1 + np.exp(-np.clip(times(ahead), -30, 30))) - truth)
        new[:width] = np.sign(new[:width]) * np.maximum(np.abs(new[:width]) - step * evidence, 0)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, weights, pace = new + (pace - 1) / faster * (new - weights), new, faster
    kept = weights[:width] != 0
    return Model(features[kept], weights[:width][kept], weights[width:-1], float(weights[-1]))
