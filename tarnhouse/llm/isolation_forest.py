"""Isolation forests (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate than normal points."""

from __future__ import annotations

import math

import numpy as np
from numpy.typing import ArrayLike

_POINTS_PER_BATCH = 2048


def _expected_path_length(n_points: int) -> float:
    """Return the expected number of additional splits needed to isolate one of ``n_points`` points."""
    return 2 * sum(1 / i for i in range(2, n_points + 1))


class IsolationForest:
    """An ensemble of isolation trees, each fitted on a subsample of ``tree_rows`` points.

    Trees use a binary heap layout: node i has children 2i and 2i + 1. Leaves above the last level are padded with
    nodes that always branch left, so every traversal takes the same number of steps. A feature isn't split on when
    its range is within its ``resolution``; otherwise points at the edge of even the densest cluster would score as
    high as a small, distant cluster.
    """

    def __init__(
        self,
        points: np.ndarray,
        trees: int,
        tree_rows: int,
        resolution: ArrayLike = 0,
        seed: int = 0,
    ):
        self._random = np.random.default_rng(seed)
        self._resolution = resolution
        tree_rows = min(tree_rows, len(points))
        self._height = math.ceil(math.log2(max(tree_rows, 2)))
        self._usual_path = _expected_path_length(max(tree_rows, 2))
        self._feature = np.zeros((trees, 2**self._height), np.intp)
        self._split = np.full((trees, 2**self._height), np.inf)
        self._path = np.zeros((trees, 2 ** (self._height + 1)))
        for tree in range(trees):
            self._grow(
                tree,
                1,
                points[self._random.choice(len(points), tree_rows, replace=False)],
            )

    def _grow(self, tree: int, node: int, points: np.ndarray) -> None:
        depth = node.bit_length() - 1
        splittable_features = (
            np.flatnonzero(np.ptp(points, axis=0) > self._resolution)
            if len(points)
            else ()
        )
        if depth == self._height or not len(splittable_features):
            self._path[tree, node << (self._height - depth)] = (
                depth + _expected_path_length(len(points))
            )
            return
        feature = self._feature[tree, node] = self._random.choice(splittable_features)
        values = points[:, feature]
        split = self._split[tree, node] = self._random.uniform(
            values.min(), values.max()
        )
        self._grow(tree, 2 * node, points[values <= split])
        self._grow(tree, 2 * node + 1, points[values > split])

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1 from the mean path length: at most about a half is usual, and higher is odder."""
        trees = np.arange(len(self._path))
        path_lengths = np.empty(len(points))
        for start in range(0, len(points), _POINTS_PER_BATCH):
            batch = points[start : start + _POINTS_PER_BATCH]
            nodes = np.ones((len(batch), len(trees)), np.intp)
            for _ in range(self._height):
                values = np.take_along_axis(batch, self._feature[trees, nodes], axis=1)
                nodes = 2 * nodes + (values > self._split[trees, nodes])
            path_lengths[start : start + len(batch)] = self._path[trees, nodes].mean(
                axis=1
            )
        return 2 ** (-path_lengths / self._usual_path)
