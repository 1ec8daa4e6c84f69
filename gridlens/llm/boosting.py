"""Gradient-boosted decision trees for small feature tables, in numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    """A split per inner node, breadth first (feature, threshold), and a value per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), dtype=np.int64)
        for _ in range(int(np.log2(len(self.leaves)))):
            node = 2 * node + 1 + (x[np.arange(len(x)), self.features[node]] > self.thresholds[node])
        return self.leaves[node - len(self.features)]


def _best_split(x: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, edges: list[np.ndarray]) -> tuple[int, float]:
    best = (0.0, 0, np.inf)
    whole = gradient.sum() ** 2 / (hessian.sum() + 1)
    for f, cuts in enumerate(edges):
        if not len(cuts):
            continue
        place = np.searchsorted(cuts, x[:, f])
        g = np.cumsum(np.bincount(place, gradient, len(cuts) + 1))[:-1]
        h = np.cumsum(np.bincount(place, hessian, len(cuts) + 1))[:-1]
        gain = g**2 / (h + 1) + (gradient.sum() - g) ** 2 / (hessian.sum() - h + 1) - whole
        k = int(gain.argmax())
        if gain[k] > best[0] + 1e-9:
            best = (float(gain[k]), f, float(cuts[k]))
    return best[1], best[2]


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2) -> list[Tree]:
    """Trees whose sum is the log-odds of ``y``; each follows the gradient that the earlier ones left."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[:-1], method="lower")) for column in x.T]
    odds, fitted = np.zeros(len(x)), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-odds))
        gradient, hessian = y - p, p * (1 - p)
        node, inner = np.zeros(len(x), dtype=np.int64), 2**depth - 1
        features, thresholds = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        for n in range(inner):
            here = node == n
            if here.any():
                features[n], thresholds[n] = _best_split(x[here], gradient[here], hessian[here], edges)
                node[here] = 2 * n + 1 + (x[here, features[n]] > thresholds[n])
        leaf = node - inner
        leaves = rate * np.bincount(leaf, gradient, 2**depth) / (np.bincount(leaf, hessian, 2**depth) + 1)
        fitted.append(Tree(features, thresholds, leaves))
        odds += leaves[leaf]
    return fitted


def log_odds(trees: list[Tree], x: np.ndarray) -> np.ndarray:
    return sum((t.predict(x) for t in trees), np.zeros(len(x)))
