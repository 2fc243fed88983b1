"""Gradient-boosted decision trees in numpy, with monotonic constraints.

Trees are fitted on a sample that fits in memory and kept as flat arrays of nodes, so that a
whole batch of rows walks down a tree with a few array operations per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Node arrays with one row per tree; a leaf is its own child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    start: float
    depth: int

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for feature, threshold, left, right, value in zip(self.feature, self.threshold, self.left, self.right, self.value):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                node = np.where(rows[every, feature[node]] <= threshold[node], left[node], right[node])
            total += value[node]
        return 1 / (1 + np.exp(-total))


def _best_split(codes, gradient, hessian, edges, directions, low, high, least):
    """Gain, feature, bin and values of the best split of one node that keeps every direction."""
    best = (1e-6, None, None, 0.0, 0.0)
    whole = gradient.sum() ** 2 / (hessian.sum() + 1)
    for f, direction in enumerate(directions):
        bins = len(edges[f]) + 1
        g = np.bincount(codes[:, f], gradient, bins).cumsum()
        h = np.bincount(codes[:, f], hessian, bins).cumsum()
        n = np.bincount(codes[:, f], minlength=bins).cumsum()
        left, right = g[:-1] / (h[:-1] + 1), (g[-1] - g[:-1]) / (h[-1] - h[:-1] + 1)
        left, right = np.clip(left, low, high), np.clip(right, low, high)
        gain = g[:-1] * left + (g[-1] - g[:-1]) * right - whole
        allowed = (n[:-1] >= least) & (n[-1] - n[:-1] >= least) & (direction * (right - left) >= 0)
        gain = np.where(allowed, gain, 0)
        if len(gain) and gain.max() > best[0]:
            b = int(gain.argmax())
            best = (gain[b], f, b, left[b], right[b])
    return best


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    directions: list[int],
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    least: int = 20,
) -> Trees:
    """Fit trees to labels 0 and 1.

    ``directions`` has one entry per feature: 1 if a higher value may only raise the score, -1 if
    it may only lower it, 0 if it is free.  A child's value stays on its side of the middle
    between the two values of each split above it, so no deeper split can break a direction.
    Without rows, or with one label only, every row gets the share of label 1 (1 without rows).
    """
    size = 2 ** (depth + 1) - 1
    share = float(np.clip(labels.mean(), 0.001, 0.999)) if len(labels) else 0.999
    start = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T] if len(rows) else []
    codes = np.stack([np.searchsorted(e, c) for e, c in zip(edges, rows.T)], 1) if edges else np.zeros((0, 0), int)
    count = trees if len(labels) and 0 < labels.mean() < 1 else 0
    feature, threshold = np.zeros((count, size), int), np.zeros((count, size))
    left = np.tile(np.arange(size), (count, 1))
    right, value = left.copy(), np.zeros((count, size))
    score = np.full(len(labels), start)
    for t in range(count):
        p = 1 / (1 + np.exp(-score))
        gradient, hessian = labels - p, p * (1 - p)
        nodes = [(0, np.arange(len(labels)), -np.inf, np.inf)]
        while nodes:
            node, members, low, high = nodes.pop()
            step = np.clip(gradient[members].sum() / (hessian[members].sum() + 1), low, high)
            value[t, node] = rate * step
            score[members] += value[t, node]
            if 2 * node + 2 >= size:
                continue
            _, f, b, a, z = _best_split(
                codes[members], gradient[members], hessian[members], edges, directions, low, high, least
            )
            if f is None:
                continue
            score[members] -= value[t, node]
            feature[t, node], threshold[t, node] = f, edges[f][b]
            left[t, node], right[t, node] = 2 * node + 1, 2 * node + 2
            middle, below = (a + z) / 2, codes[members, f] <= b
            bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
            for child, part, bound in zip((2 * node + 1, 2 * node + 2), (below, ~below), bounds[directions[f]]):
                nodes.append((child, members[part], *bound))
    return Trees(feature, threshold, left, right, value, start, depth)
