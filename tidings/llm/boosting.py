"""Histogram-based gradient-boosted trees for binary classification, with probability calibration."""

from dataclasses import dataclass

import numpy as np

_N_BINS = 32


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. Node ``i`` has children ``2i`` and ``2i + 1``; the root is 1."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
        l2_penalty: float = 1.0,
    ) -> "BoostedTrees":
        """Minimize the logistic loss with Newton steps, growing each tree level by level."""
        bin_edges = np.quantile(
            samples, np.arange(1, _N_BINS + 1) / _N_BINS, axis=0, method="lower"
        ).T
        for edges, column in zip(bin_edges, samples.T):
            if len(values := np.unique(column)) <= _N_BINS:
                edges[:] = np.pad(values, (0, _N_BINS - len(values)), mode="edge")
        bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T)
            ]
        )
        features = np.zeros((n_trees, 1 << depth), np.int64)
        thresholds = np.zeros((n_trees, 1 << depth))
        leaves = np.zeros((n_trees, 1 << depth))
        margins = np.zeros(len(samples))
        for tree in range(n_trees):
            probabilities = sigmoid(margins)
            gradient, hessian = labels - probabilities, probabilities * (
                1 - probabilities
            )
            nodes = np.zeros(len(samples), np.int64)
            for n_nodes in 1 << np.arange(depth):
                feature, split_bin = _best_splits(
                    bins, nodes, n_nodes, gradient, hessian, l2_penalty
                )
                features[tree, n_nodes : 2 * n_nodes] = feature
                thresholds[tree, n_nodes : 2 * n_nodes] = bin_edges[feature, split_bin]
                nodes = 2 * nodes + (
                    bins[feature[nodes], np.arange(len(samples))] > split_bin[nodes]
                )
            grad_sum, hess_sum = (
                np.bincount(nodes, values, 1 << depth) for values in (gradient, hessian)
            )
            leaves[tree] = learning_rate * grad_sum / (hess_sum + l2_penalty)
            margins += leaves[tree, nodes]
        return cls(features, thresholds, leaves)

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each sample."""
        n_trees, n_leaves = self.leaves.shape
        tree_idx = np.arange(n_trees)[:, None]
        sample_idx = np.arange(len(samples))
        nodes = np.ones((n_trees, len(samples)), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            nodes = 2 * nodes + (
                samples[sample_idx, self.features[tree_idx, nodes]]
                > self.limits[tree_idx, nodes]
            )
        return self.leaves[tree_idx, nodes - n_leaves].sum(axis=0)


def _best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left-side bin of the highest-gain split for each node in a level."""
    histogram_indices = nodes * _N_BINS + bins

    def build_cumulative_histogram(values: np.ndarray) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(indices, values, n_nodes * _N_BINS)
                for indices in histogram_indices
            ]
        )
        return (
            histograms.reshape(len(bins), n_nodes, _N_BINS)
            .cumsum(axis=2)
            .swapaxes(0, 1)
        )

    grad_sum = build_cumulative_histogram(gradient)
    hess_sum = build_cumulative_histogram(hessian)
    gain = grad_sum**2 / (hess_sum + l2_penalty) + (
        grad_sum[..., -1:] - grad_sum
    ) ** 2 / (hess_sum[..., -1:] - hess_sum + l2_penalty)
    return np.divmod(gain.reshape(n_nodes, -1).argmax(axis=1), _N_BINS)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map holdout margins to calibrated log-odds, using Platt's soft targets."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(25):
        probabilities = sigmoid(inputs @ weights)
        hessian = (
            inputs.T * (probabilities * (1 - probabilities))
        ) @ inputs + 1e-3 * np.eye(2)
        weights += np.linalg.solve(hessian, inputs.T @ (targets - probabilities))
    return float(weights[0]), float(weights[1])


def threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that reaches ``min_precision`` on holdout data, or inf if none does."""
    for threshold in np.unique(np.append(probabilities[probabilities > 0.5], 0.5)):
        selected_labels = labels[probabilities >= threshold]
        if len(selected_labels) and selected_labels.mean() >= min_precision:
            return float(threshold)
    return float("inf")
