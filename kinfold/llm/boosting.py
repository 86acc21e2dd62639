"""Histogram-based, level-wise gradient-boosted trees for binary classification (Chen and Guestrin, KDD 2016)."""

from dataclasses import dataclass

import numpy as np

NUM_BINS = 16


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order. A sample goes from node n to 2n + 1 if its feature exceeds the threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        *,
        num_trees: int = 48,
        depth: int = 5,
        learning_rate: float = 0.3,
        l2: float = 2.0,
        feature_fraction: float = 0.5,
    ) -> "BoostedTrees":
        """Train with Newton boosting on the logistic loss. Each tree uses a random `feature_fraction` of the features."""
        bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
        binned = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T)
            ],
            np.uint8,
        )
        shape = (num_trees, 2**depth)
        model = cls(
            np.zeros(shape, np.int64),
            np.zeros(shape, np.float32),
            np.zeros(shape, np.float32),
        )
        margins = np.zeros(len(samples))
        sample_indices = np.arange(len(samples))
        rng = np.random.default_rng(0)
        for tree in range(num_trees):
            probability = 1 / (1 + np.exp(-margins))
            derivatives = probability - labels, probability * (1 - probability)
            sampled_features = rng.permutation(len(binned))[
                : max(1, round(feature_fraction * len(binned)))
            ]
            node = np.zeros(len(samples), np.int64)
            for level in range(depth):
                num_nodes = 2**level
                gains = [
                    _compute_split_gains(
                        node * NUM_BINS + binned[column], derivatives, num_nodes, l2
                    )
                    for column in sampled_features
                ]
                best_index, split_bin = np.divmod(
                    np.hstack(gains).argmax(axis=1), NUM_BINS
                )
                split_feature = sampled_features[best_index]
                model.features[tree, num_nodes : 2 * num_nodes] = split_feature
                model.thresholds[tree, num_nodes : 2 * num_nodes] = bin_edges[
                    split_feature, split_bin
                ]
                node = 2 * node + (
                    binned[split_feature[node], sample_indices] > split_bin[node]
                )
            gradient, hessian = (
                np.bincount(node, derivative, 2**depth) for derivative in derivatives
            )
            model.leaves[tree] = -learning_rate * gradient / (hessian + l2)
            margins += model.leaves[tree, node]
        return model

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        flat_samples = samples.ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        num_leaves = self.leaves.shape[1]
        margins = np.zeros(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.ones(len(samples), np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                node = 2 * node + (
                    flat_samples[row_offsets + features[node]] > thresholds[node]
                )
            margins += leaves[node - num_leaves]
        return margins


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges: midpoints between distinct values, evenly spaced by rank. The last edge is infinite."""
    distinct_values = np.unique(column)
    midpoints = (distinct_values[:-1] + distinct_values[1:]) / 2
    edges = (
        midpoints[
            np.unique(
                np.linspace(0, len(midpoints) - 1, NUM_BINS - 1).round().astype(int)
            )
        ]
        if len(midpoints)
        else []
    )
    return np.concatenate([edges, np.full(NUM_BINS - len(edges), np.inf)]).astype(
        np.float32
    )


def _compute_split_gains(
    histogram_indices: np.ndarray,
    derivatives: tuple[np.ndarray, np.ndarray],
    num_nodes: int,
    l2: float,
) -> np.ndarray:
    """Return the loss reduction from splitting each node after each bin, up to a per-node constant."""
    left_gradient, left_hessian = (
        np.bincount(histogram_indices, derivative, num_nodes * NUM_BINS)
        .reshape(-1, NUM_BINS)
        .cumsum(axis=1)
        for derivative in derivatives
    )
    right_gradient = left_gradient[:, -1:] - left_gradient
    right_hessian = left_hessian[:, -1:] - left_hessian
    return left_gradient**2 / (left_hessian + l2) + right_gradient**2 / (
        right_hessian + l2
    )
