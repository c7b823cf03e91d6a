"""Gradient-boosted trees on binned features, for scoring inside Spark tasks.

All trees have the same depth and lie in flat arrays: node k has the children
2k + 1 and 2k + 2, so a batch of rows walks every tree at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes); a larger value goes right
    leaf: np.ndarray  # (trees, leaves)
    start: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        tree = np.arange(len(self.feature))
        node = np.zeros((len(rows), len(tree)), np.int64)
        inner = self.feature.shape[1]
        while inner and node.size and node[0, 0] < inner:
            value = np.take_along_axis(rows, self.feature[tree, node], axis=1)
            node = 2 * node + 1 + (value > self.threshold[tree, node])
        return 1 / (1 + np.exp(-(self.start + self.leaf[tree, node - inner].sum(axis=1))))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 4,
    rate: float = 0.15,
    bins: int = 64,
    least_weight: float = 1.0,
) -> Trees:
    """Fits the logistic loss on histograms of at most ``bins`` values a feature.

    With no rows every row later scores one half; with one label only, near it.
    """
    labels = labels.astype(float)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(share / (1 - share)))
    inner, leaves, features = 2**depth - 1, 2**depth, rows.shape[1]
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, leaves))
    if not len(rows):
        return Trees(feature, threshold, leaf, start)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, rows.T, strict=True)], axis=1)
    score = np.full(len(rows), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = labels - p, np.maximum(p * (1 - p), 1e-6)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * features + np.arange(features)) * bins + binned
            size = width * features * bins
            total = lambda w: np.bincount(cell.ravel(), np.repeat(w, features), size).reshape(width, features, bins)
            left_g, left_h = total(slope).cumsum(axis=2), total(curve).cumsum(axis=2)
            all_g, all_h = left_g[:, :, -1:], left_h[:, :, -1:]
            right_g, right_h = all_g - left_g, all_h - left_h
            gain = left_g**2 / (left_h + 1) + right_g**2 / (right_h + 1) - all_g**2 / (all_h + 1)
            gain[(left_h < least_weight) | (right_h < least_weight)] = 0
            best = gain.reshape(width, -1).argmax(axis=1)
            for k in range(width):
                f, b = divmod(int(best[k]), bins)
                if gain[k, f, b] > 1e-9 and b < len(edges[f]):
                    feature[t, first + k], threshold[t, first + k] = f, edges[f][b]
            value = rows[np.arange(len(rows)), feature[t, node]]
            node = 2 * node + 1 + (value > threshold[t, node])
        node -= inner
        g, h = np.bincount(node, slope, leaves), np.bincount(node, curve, leaves)
        leaf[t] = rate * g / (h + 1)
        score += leaf[t, node]
    return Trees(feature, threshold, leaf, start)
