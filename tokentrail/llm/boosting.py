"""Gradient-boosted decision trees for binary classification, with calibrated probabilities."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

BINS = 32
RIDGE = 1.0


def logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees stored as arrays: internal node n has children 2n + 1 and 2n + 2."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, samples: np.ndarray) -> np.ndarray:
        n_trees, n_internal_nodes = self.features.shape
        tree_indices = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), int)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return self.leaves[tree_indices, nodes - n_internal_nodes].sum(axis=1)

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        return logistic(self.slope * self.margins(samples) + self.intercept)

    def calibrated(self, samples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy calibrated with Platt scaling. `samples` must be held out from training."""
        design_matrix = np.column_stack([self.margins(samples), np.ones(len(samples))])
        targets = np.where(
            labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
        )
        coefficients = np.zeros(2)
        for _ in range(20):
            probs = logistic(design_matrix @ coefficients)
            hessian = (
                design_matrix.T * probs * (1 - probs)
            ) @ design_matrix + 1e-3 * np.eye(2)
            coefficients -= np.linalg.solve(
                hessian, design_matrix.T @ (probs - targets)
            )
        return replace(self, slope=coefficients[0], intercept=coefficients[1])


def _find_best_splits(
    histogram_indices, nodes, count: int, residuals, hessians
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left bin of the highest-gain split for each of `count` nodes."""
    n_features = histogram_indices.shape[1]
    flat_indices = (nodes[:, None] * n_features * BINS + histogram_indices).ravel()
    cum_residual, cum_hessian = (
        np.bincount(flat_indices, values.repeat(n_features), count * n_features * BINS)
        .reshape(count, n_features, BINS)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    gain = cum_residual**2 / (cum_hessian + RIDGE)
    gain += (cum_residual[..., -1:] - cum_residual) ** 2 / (
        cum_hessian[..., -1:] - cum_hessian + RIDGE
    )
    return np.divmod(gain.reshape(count, -1).argmax(axis=1), BINS)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by Newton boosting on log loss, searching for splits over quantile bins."""
    bin_edges = np.quantile(
        samples, np.arange(1, BINS + 1) / BINS, axis=0, method="lower"
    ).T
    for feature, column in enumerate(samples.T):
        # Low-cardinality features get one bin per distinct value, however rare the value is.
        if len(values := np.unique(column)) < BINS:
            bin_edges[feature] = np.pad(values, (0, BINS - len(values)), "edge")
    bin_edges[:, -1] = np.inf
    binned = np.column_stack([*map(np.searchsorted, bin_edges, samples.T)])
    histogram_indices = binned + np.arange(samples.shape[1]) * BINS
    row_indices = np.arange(len(samples))

    features = []
    thresholds = []
    leaves = []
    margins = np.zeros(len(samples))
    for _ in range(n_trees):
        probs = logistic(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        nodes = np.zeros(len(samples), int)
        for level in range(depth):
            feature, split_bin = _find_best_splits(
                histogram_indices, nodes, 1 << level, residuals, hessians
            )
            features.extend(feature)
            thresholds.extend(bin_edges[feature, split_bin])
            nodes = 2 * nodes + (binned[row_indices, feature[nodes]] > split_bin[nodes])
        leaf_sums = [
            np.bincount(nodes, values, 1 << depth) for values in (residuals, hessians)
        ]
        leaves.append(learning_rate * leaf_sums[0] / (leaf_sums[1] + RIDGE))
        margins += leaves[-1][nodes]
    return BoostedTrees(
        *(np.reshape(array, (n_trees, -1)) for array in (features, thresholds, leaves))
    )
