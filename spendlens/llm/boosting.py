"""Gradient-boosted trees for two classes, small enough to fit in one process.

A fitted model is five arrays with a row per tree, so scoring walks all trees
and all rows level by level without a Python call per row.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Node i of a tree has its children at 2i + 1 and 2i + 2; leaves have feature -1."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float


def score(model: Trees, x: np.ndarray) -> np.ndarray:
    """The probability of class 1 for each row of ``x``."""
    tree = np.arange(len(model.feature))
    node = np.zeros((len(x), len(tree)), np.int64)
    row = np.arange(len(x))[:, None]
    for _ in range(int(np.log2(model.feature.shape[1] + 1)) - 1):
        feature = model.feature[tree, node]
        right = x[row, feature] > model.threshold[tree, node]
        node = np.where(feature >= 0, 2 * node + 1 + right, node)
    return 1 / (1 + np.exp(-(model.base + model.value[tree, node].sum(axis=1))))


def fit(x: np.ndarray, y: np.ndarray, monotone: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
        bins: int = 64, least: float = 5.0, shrink: float = 1.0) -> Trees:
    """Fit trees to labels 0 and 1.

    ``monotone`` has a number per feature: +1 where the score may not fall as
    the feature grows, -1 where it may not rise, else 0.  A split that breaks
    this is not taken, and the midpoint of a constrained split bounds all
    leaves below it.  ``least`` is the smallest sum of second derivatives in a
    child, ``shrink`` the penalty on leaf values.
    """
    share = float(np.clip(y.mean(), 1e-3, 1 - 1e-3))
    base = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)])
    nodes = 2 ** (depth + 1) - 1
    feature, threshold = np.full((trees, nodes), -1), np.zeros((trees, nodes))
    value, margin = np.zeros((trees, nodes)), np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        grad, hess = y - p, p * (1 - p)
        todo = [(0, np.arange(len(y)), -np.inf, np.inf)]
        while todo:
            node, rows, low, high = todo.pop()
            g, h = grad[rows].sum(), hess[rows].sum()
            value[t, node] = np.clip(g / (h + shrink), low, high)
            best = (1e-6, -1, 0)
            for f, c in enumerate(cuts if 2 * node + 2 < nodes else ()):
                gl = np.bincount(binned[f, rows], grad[rows], len(c) + 1).cumsum()[:-1]
                hl = np.bincount(binned[f, rows], hess[rows], len(c) + 1).cumsum()[:-1]
                left, right = np.clip(gl / (hl + shrink), low, high), np.clip((g - gl) / (h - hl + shrink), low, high)
                gain = gl ** 2 / (hl + shrink) + (g - gl) ** 2 / (h - hl + shrink) - g ** 2 / (h + shrink)
                gain[(hl < least) | (h - hl < least) | (monotone[f] * (right - left) < 0)] = 0
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], f, k, (left[k] + right[k]) / 2)
            if best[1] < 0:
                margin[rows] += rate * value[t, node]
                continue
            _, f, k, middle = best
            feature[t, node], threshold[t, node] = f, cuts[f][k]
            bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
            goes_right = binned[f, rows] > k
            for side in (0, 1):
                todo.append((2 * node + 1 + side, rows[goes_right == side], *bounds[int(monotone[f])][side]))
    return Trees(feature, threshold, value * rate, base)
