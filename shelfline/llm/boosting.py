"""Gradient-boosted trees for yes-or-no questions about rows of numbers."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    """Each level asks all rows whether one feature exceeds a bound; the answers
    number the leaf."""

    features: list[int]
    bounds: list[float]
    leaves: np.ndarray


def leaf_of(rows: np.ndarray, tree: Tree) -> np.ndarray:
    found = np.zeros(len(rows), np.int64)
    for feature, bound in zip(tree.features, tree.bounds):
        found = 2 * found + (rows[:, feature] > bound)
    return found


def log_odds(rows: np.ndarray, trees: list[Tree]) -> np.ndarray:
    return sum((tree.leaves[leaf_of(rows, tree)] for tree in trees), np.zeros(len(rows)))


def fit(rows: np.ndarray, wanted: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 32, smooth: float = 2.0) -> list[Tree]:
    """Trees whose leaves add up to the log-odds of ``wanted``.  Each one follows
    the gradient of the log loss, with second-order steps; bounds are taken from
    ``bins`` quantiles of each feature."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = [np.searchsorted(cut, column, side="left") for cut, column in zip(cuts, rows.T)]
    found, odds = [], np.zeros(len(rows))
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, curve = wanted - chance, chance * (1 - chance)
        leaf, features, bounds = np.zeros(len(rows), np.int64), [], []
        for level in range(depth):
            best = (-np.inf, 0, 0)
            for f, column in enumerate(binned):
                at, shape = leaf * bins + column, (1 << level, bins)
                g, h = (np.bincount(at, w, shape[0] * bins).reshape(shape).cumsum(1) for w in (slope, curve))
                gain = g**2 / (h + smooth) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + smooth)
                gain = gain.sum(0)[: len(cuts[f])]
                if len(gain) and gain.max() > best[0]:
                    best = (gain.max(), f, int(gain.argmax()))
            _, f, cut = best
            features.append(f)
            bounds.append(float(cuts[f][cut]))
            leaf = 2 * leaf + (binned[f] > cut)
        size = 1 << depth
        steps = rate * np.bincount(leaf, slope, size) / (np.bincount(leaf, curve, size) + smooth)
        found.append(Tree(features, bounds, steps))
        odds += steps[leaf]
    return found
