"""Gradient-boosted trees for a few classes, learned and applied with numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete binary trees: for each the feature and the bound at every inner node, and class scores at the leaves."""

    feature: np.ndarray
    bound: np.ndarray
    leaf: np.ndarray
    depth: int

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros((len(x), self.leaf.shape[2]))
        rows = np.arange(len(x))
        for feature, bound, leaf in zip(self.feature, self.bound, self.leaf):
            at = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                at = 2 * at + 1 + (x[rows, feature[at]] > bound[at])
            total += leaf[at - len(feature)]
        total = np.exp(total - total.max(1, keepdims=True))
        return total / total.sum(1, keepdims=True)


def fit(x: np.ndarray, label: np.ndarray, classes: int, rounds: int = 40, depth: int = 5, rate: float = 0.3, bins: int = 32) -> Trees:
    """Boost trees on the softmax loss; each split has the largest gain over ``bins`` quantiles of every feature."""
    bounds = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(bounds[:, f], x[:, f]) for f in range(x.shape[1])], 1)
    n, features = x.shape
    score, truth = np.zeros((n, classes)), np.eye(classes)[label]
    trees = []
    for _ in range(rounds):
        p = np.exp(score - score.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        gradient, curve = truth - p, p * (1 - p)
        feature, bound = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, np.inf)
        at = np.zeros(n, np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            cell = ((at - first)[:, None] * features + np.arange(features)) * bins + binned
            sums = [np.stack([np.bincount(cell.ravel(), np.repeat(v[:, k], features), width * features * bins) for k in range(classes)], -1).reshape(width, features, bins, classes).cumsum(2) for v in (gradient, curve)]
            (g, h), value = sums, lambda g, h: (g**2 / (h + 1)).sum(-1)
            gain = value(g, h) + value(g[:, :, -1:] - g, h[:, :, -1:] - h) - value(g[:, :, -1:], h[:, :, -1:])
            gain[:, :, -1] = 0
            best = gain.reshape(width, -1).argmax(1)
            f, b = np.divmod(best, bins)
            worth = gain.reshape(width, -1).max(1) > 1e-6
            feature[first : first + width] = f
            bound[first : first + width] = np.where(worth, bounds[np.minimum(b, bins - 2), f], np.inf)
            at = 2 * at + 1 + (x[np.arange(n), feature[at]] > bound[at])
        leaf = np.zeros((2**depth, classes))
        own = at - len(feature)
        for k in range(classes):
            leaf[:, k] = rate * np.bincount(own, gradient[:, k], 2**depth) / (np.bincount(own, curve[:, k], 2**depth) + 1)
        score += leaf[own]
        trees.append((feature, bound, leaf))
    return Trees(*(np.stack(t) for t in zip(*trees)), depth)
