"""Gradient-boosted trees for small training sets, as arrays that pickle well into UDFs."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 16


@dataclass(frozen=True)
class Forest:
    """Full binary trees of one depth: the node ``i`` splits into ``2i + 1`` and ``2i + 2``."""

    base: float
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """The log odds of class 1 for every row of ``x``."""
        out = np.full(len(x), self.base)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            at = np.zeros(len(x), int)
            while len(at) and at[0] < inner:
                at = 2 * at + 1 + (x[rows, feature[at]] > cut[at])
            out += leaf[at - inner]
        return out


def fit_forest(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, ridge: float = 1.0) -> Forest:
    """Boosts trees on the logistic loss; cuts are taken from the quantiles of each feature."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[:-1])) for column in x.T]
    above = np.concatenate([(x[:, [f]] > c).T for f, c in enumerate(cuts)]).astype(np.float64)  # one row per possible cut
    of = np.concatenate([np.full(len(c), f) for f, c in enumerate(cuts)])
    values = np.concatenate(cuts)
    inner = 2**depth - 1
    base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    odds = np.full(len(y), base)
    features, limits, leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-odds))
        slope, bend = y - p, p * (1 - p)
        feature, cut, at = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(len(y), int)
        for node in range(inner):
            here = at == node
            g, h = slope * here, bend * here
            right_g, right_h = above @ g, above @ h
            left_g, left_h = g.sum() - right_g, h.sum() - right_h
            gain = right_g**2 / (right_h + ridge) + left_g**2 / (left_h + ridge) - g.sum() ** 2 / (h.sum() + ridge)
            best = int(np.argmax(gain))
            if gain[best] > 1e-6:
                feature[node], cut[node] = of[best], values[best]
            at = np.where(here, 2 * at + 1 + (x[:, feature[node]] > cut[node]), at)
        at -= inner
        leaf = rate * np.bincount(at, slope, inner + 1) / (np.bincount(at, bend, inner + 1) + ridge)
        odds += leaf[at]
        features.append(feature), limits.append(cut), leaves.append(leaf)
    return Forest(base, np.array(features), np.array(limits), np.array(leaves))
