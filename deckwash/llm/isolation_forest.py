"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationTree:
    """A complete binary tree stored in heap order, with the root at index 1.

    Each node splits ``feature`` at the threshold ``cut``, drawn between the minimum (``low``) and
    maximum (``high``) of its ``size`` sample rows. A node with at most one row is a leaf.
    """

    feature: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    size: np.ndarray
    depth: int

    @classmethod
    def grow(cls, sample: np.ndarray, rng: np.random.Generator) -> IsolationTree:
        """Fit a tree one level at a time, up to the depth of a balanced tree."""
        depth = max(len(sample) - 1, 1).bit_length()
        num_nodes = 2 << depth
        feature = rng.integers(sample.shape[1], size=num_nodes)
        split_fraction = rng.random(num_nodes)
        low = np.full(num_nodes, sample.max())
        high = np.full(num_nodes, sample.min())
        node = np.ones(len(sample), np.int64)
        size = np.bincount(node, minlength=num_nodes)
        for _ in range(depth):
            values = sample[np.arange(len(sample)), feature[node]]
            np.minimum.at(low, node, values)
            np.maximum.at(high, node, values)
            node = 2 * node + (values > (low + split_fraction * (high - low))[node])
            size += np.bincount(node, minlength=num_nodes)
        return cls(
            feature,
            low + split_fraction * (high - low),
            low,
            np.maximum(low, high),
            size,
            depth,
        )

    def path_lengths(self, points: np.ndarray, resolution: float) -> np.ndarray:
        """Return each point's expected path length, as if it had been in the training sample.

        A point outside a node's range would have extended that range, and a split in the extension
        isolates it immediately. Ranges are padded by ``resolution`` so that a negligible
        difference in a near-constant feature does not isolate a point.
        """
        row_indices = np.arange(len(points))
        node = np.ones(len(points), np.int64)
        path_length = np.zeros(len(points))
        survival_prob = np.ones(len(points))
        range_width = self.high - self.low + resolution
        for _ in range(self.depth):
            survival_prob *= self.size[node] > 1
            path_length += survival_prob
            values = points[row_indices, self.feature[node]]
            distance_to_range = np.maximum(
                np.maximum(self.low[node] - values, values - self.high[node]), 0
            )
            survival_prob *= range_width[node] / (range_width[node] + distance_to_range)
            node = 2 * node + (values - self.cut[node] > 0) * (
                self.high[node] > self.low[node]
            )
        return path_length + survival_prob * average_path_length(self.size)[node]


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of isolation trees, each fitted on a random subsample."""

    trees: tuple[IsolationTree, ...]
    resolution: float

    @classmethod
    def grow(
        cls,
        sample: np.ndarray,
        trees: int,
        rows_per_tree: int,
        resolution: float,
        seed: int,
    ) -> IsolationForest:
        """Fit a forest on ``sample``. With fewer than two rows, the forest has no trees."""
        rng = np.random.default_rng(seed)
        subsample_size = min(rows_per_tree, len(sample))
        subsamples = (
            rng.choice(sample, subsample_size, replace=False)
            for _ in range(trees * (subsample_size > 1))
        )
        return cls(
            tuple(IsolationTree.grow(rows, rng) for rows in subsamples), resolution
        )

    def anomaly_scores(self, points: np.ndarray) -> np.ndarray:
        """Score each point: near 1 for anomalies, up to about 0.5 for inliers, 0 with no trees."""
        if not self.trees:
            return np.zeros(len(points))
        total_length = sum(
            tree.path_lengths(points, self.resolution) for tree in self.trees
        )
        return 2 ** (
            -total_length / len(self.trees) / average_path_length(self.trees[0].size[1])
        )


def average_path_length(num_samples: np.ndarray) -> np.ndarray:
    """Return the mean number of random splits needed to isolate one of ``num_samples`` rows."""
    n = np.maximum(num_samples, 2)
    estimate = 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
    return np.where(num_samples > 2, estimate, num_samples == 2)
