"""Histogram gradient-boosted trees for two classes, held and walked as flat numpy arrays.

Fitting takes a bounded sample of rows and a few seconds on one core; scoring
is what runs over the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete trees of equal depth; node i has the children 2i+1 and 2i+2.

    ``feature`` and ``threshold`` hold a row for each tree and a column for
    each inner node, ``value`` a column for each leaf.  A row goes right where
    its feature is above the threshold.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row; a missing value goes left."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def split_gains(sums: np.ndarray, monotone: np.ndarray, low: np.ndarray, high: np.ndarray, l2: float,
                least: float) -> np.ndarray:
    """Gain of each cut (node, feature, bin), -inf where the cut is too thin or breaks the feature's direction."""
    left = np.cumsum(sums, axis=2)
    total = left[:, :, -1:, :]
    right = total - left

    def weight(s: np.ndarray) -> np.ndarray:
        return np.clip(-s[..., 0] / (s[..., 1] + l2), low[:, None, None], high[:, None, None])

    def loss(s: np.ndarray, w: np.ndarray) -> np.ndarray:
        return -(s[..., 0] * w + 0.5 * (s[..., 1] + l2) * w * w)

    wl, wr = weight(left), weight(right)
    gain = loss(left, wl) + loss(right, wr) - loss(total, weight(total))
    bad = (left[..., 1] < least) | (right[..., 1] < least) | ((wr - wl) * monotone[None, :, None] < 0)
    return np.where(bad, -np.inf, gain)


def fit(x: np.ndarray, y: np.ndarray, monotone: tuple[int, ...] | None = None, n_trees: int = 80, depth: int = 4,
        rate: float = 0.15, bins: int = 64, l2: float = 1.0, least: float = 0.5) -> Trees:
    """Boosts trees on the log loss.

    ``monotone`` gives each feature's direction: 1 and -1 keep the score from
    falling or rising with it.  A node passes the middle of its children's
    weights down as a bound, so the direction holds for whole trees.  Without
    rows, or with one class only, the score is constant.
    """
    n, width = x.shape
    direction = np.array(monotone or [0] * width)
    share = (y.sum() + 1) / (n + 2)
    start = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins)[1:-1])) if n else np.zeros(1) for j in range(width)]
    binned = np.stack([np.searchsorted(c, x[:, j], side="left") for j, c in enumerate(cuts)], 1) if n else \
        np.zeros((0, width), np.int64)
    leaves, inner = 2 ** depth, 2 ** depth - 1
    model = Trees(np.zeros((n_trees, inner), np.int64), np.full((n_trees, inner), np.inf),
                  np.zeros((n_trees, leaves)), start)
    score = np.full(n, start)
    for tree in range(n_trees):
        p = 1 / (1 + np.exp(-score))
        pull = np.stack([p - y, p * (1 - p)], 1)
        node = np.zeros(n, np.int64)
        low, high = np.array([-np.inf]), np.array([np.inf])
        for level in range(depth):
            nodes = 2 ** level
            cell = ((node[:, None] * width + np.arange(width)) * bins + binned).ravel()
            sums = np.stack([np.bincount(cell, np.repeat(pull[:, k], width), nodes * width * bins) for k in (0, 1)], -1)
            sums = sums.reshape(nodes, width, bins, 2)
            gain = split_gains(sums, direction, low, high, l2, least).reshape(nodes, -1)
            best = gain.argmax(1)
            good = gain[np.arange(nodes), best] > 1e-6
            feature, cut = best // bins, best % bins
            above = np.where(good, cut, bins)
            first = nodes - 1
            model.feature[tree, first:first + nodes] = feature
            model.threshold[tree, first:first + nodes] = [
                cuts[f][min(c, len(cuts[f]) - 1)] if ok else np.inf for f, c, ok in zip(feature, cut, good, strict=True)]
            left = np.cumsum(sums[np.arange(nodes), feature], axis=1)[np.arange(nodes), cut]
            right = sums[np.arange(nodes), feature].sum(1) - left
            middle = sum(np.clip(-s[:, 0] / (s[:, 1] + l2), low, high) for s in (left, right)) / 2
            way = np.where(good, direction[feature], 0)
            low, high = (np.stack([np.where(way < 0, middle, low), np.where(way > 0, middle, low)], 1).ravel(),
                         np.stack([np.where(way > 0, middle, high), np.where(way < 0, middle, high)], 1).ravel())
            node = 2 * node + (binned[np.arange(n), feature[node]] > above[node])
        sums = np.stack([np.bincount(node, pull[:, k], leaves) for k in (0, 1)], 1)
        model.value[tree] = rate * np.clip(-sums[:, 0] / (sums[:, 1] + l2), low, high)
        score += model.value[tree][node]
    return model
