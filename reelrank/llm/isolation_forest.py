"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies are isolated in fewer random splits than normal rows."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees, stored one per row of each array, where node ``n`` has children ``2n`` and ``2n + 1``.

    A node that doesn't split has an infinite threshold and routes every row to its left child.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaf_lengths: np.ndarray
    tree_rows: int

    @classmethod
    def grow(
        cls, sample: np.ndarray, trees: int, tree_rows: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on a random subsample of ``tree_rows`` rows, or on the whole sample if it is smaller."""
        rng = np.random.default_rng(seed)
        tree_rows = min(tree_rows, len(sample))
        max_depth = math.ceil(math.log2(max(tree_rows, 2)))
        shape = (trees, 1 << max_depth)
        features = np.zeros(shape, np.intp)
        thresholds = np.full(shape, np.inf)
        leaf_lengths = np.zeros(shape)
        for tree in range(trees):
            stack = [(1, 0, sample[rng.permutation(len(sample))[:tree_rows]])]
            while stack:
                node, depth, rows = stack.pop()
                low = rows.min(axis=0, initial=np.inf)
                high = rows.max(axis=0, initial=-np.inf)
                splittable_features = np.flatnonzero(low < high)
                if depth == max_depth or not len(splittable_features):
                    leaf_lengths[tree, (node << (max_depth - depth)) - shape[1]] = (
                        depth + average_path_length(len(rows))
                    )
                    continue
                feature = features[tree, node] = splittable_features[
                    rng.integers(len(splittable_features))
                ]
                thresholds[tree, node] = rng.uniform(low[feature], high[feature])
                right_mask = rows[:, feature] > thresholds[tree, node]
                stack += [
                    (2 * node, depth + 1, rows[~right_mask]),
                    (2 * node + 1, depth + 1, rows[right_mask]),
                ]
        return cls(features, thresholds, leaf_lengths, tree_rows)

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1. Normal rows score below 0.5, and rows with short paths above it."""
        n_trees, n_leaves = self.leaf_lengths.shape
        tree_idx, row_idx = np.ogrid[:n_trees, : len(rows)]
        nodes = np.ones((n_trees, len(rows)), np.intp)
        for _ in range(n_leaves.bit_length() - 1):
            nodes = 2 * nodes + (
                rows[row_idx, self.features[tree_idx, nodes]]
                > self.thresholds[tree_idx, nodes]
            )
        # Sum tree by tree so that floating-point rounding doesn't depend on the other rows in the batch.
        mean_path_length = sum(self.leaf_lengths[tree_idx, nodes - n_leaves]) / n_trees
        return 2.0 ** (
            -mean_path_length / max(1.0, average_path_length(self.tree_rows))
        )


def average_path_length(n_rows: int) -> float:
    """Return the average path length of an unsuccessful search in a random binary search tree of ``n_rows`` rows."""
    if n_rows <= 2:
        return max(0.0, n_rows - 1.0)
    return 2 * (math.log(n_rows - 1) + np.euler_gamma) - 2 * (n_rows - 1) / n_rows
