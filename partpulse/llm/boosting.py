"""Histogram-based gradient-boosted trees for binary classification.

Features are binned once, and each node's best split is found from a gradient histogram. Trees are
complete and stored in level order, so prediction reduces to array index arithmetic.
"""

from dataclasses import dataclass

import numpy as np

_BINS = 256
_L2_REGULARIZATION = 1.0
# Fraction of features sampled per tree, so the ensemble does not rely on a single feature.
_FEATURE_FRACTION = 0.5


@dataclass(frozen=True)
class BoostedTrees:
    """One row per tree. Node ``n`` branches to ``2n + 2`` above its threshold, else ``2n + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's probability of label 1, vectorized over samples and trees."""
        tree_indices = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_indices)), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return _sigmoid(
            self.bias
            + self.leaves[tree_indices, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 80,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Minimise the logistic loss with Newton steps. With no samples, the model predicts 0.5."""
    bin_edges = np.stack([_compute_bin_edges(values) for values in samples.T])
    bins = np.stack(
        [edges.searchsorted(values) for edges, values in zip(bin_edges, samples.T)]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    num_internal_nodes = 2**depth - 1
    sample_indices = np.arange(len(samples))
    features, threshold_bins = np.zeros((2, num_trees, num_internal_nodes), np.int64)
    leaves = np.zeros((num_trees, num_internal_nodes + 1))
    margins = np.full(len(samples), bias)
    rng = np.random.default_rng(0)
    for tree in range(num_trees):
        probabilities = _sigmoid(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        sampled_features = rng.permutation(len(bins))[
            : max(int(_FEATURE_FRACTION * len(bins)), 2)
        ]
        nodes = np.zeros(len(samples), np.int64)
        for num_nodes in 2 ** np.arange(depth):
            best_features, split_bins = _find_best_splits(
                bins[sampled_features], nodes, num_nodes, residuals, hessians
            )
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            features[tree, level], threshold_bins[tree, level] = (
                sampled_features[best_features],
                split_bins,
            )
            nodes = 2 * nodes + (
                bins[sampled_features[best_features][nodes], sample_indices]
                > split_bins[nodes]
            )
        residual_sums, hessian_sums = (
            np.bincount(nodes, w, num_internal_nodes + 1) for w in (residuals, hessians)
        )
        leaves[tree] = (
            learning_rate * residual_sums / (hessian_sums + _L2_REGULARIZATION)
        )
        margins += leaves[tree, nodes]
    return BoostedTrees(features, bin_edges[features, threshold_bins], leaves, bias)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper bin edges: half are quantiles and half are evenly spaced over the range."""
    edges = np.full(_BINS, np.inf)
    if len(values):
        fractions = np.linspace(0, 1, _BINS // 2)[:-1]
        unique_edges = np.union1d(
            np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
        )
        edges[: len(unique_edges)] = unique_edges
    return edges


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best feature and the last bin of the left child for each node in a level."""
    histogram_indices = nodes * _BINS + bins
    residual_sums, hessian_sums = (
        np.stack(
            [np.bincount(idx, w, num_nodes * _BINS) for idx in histogram_indices]
        ).reshape(-1, num_nodes, _BINS)
        for w in (residuals, hessians)
    )
    residual_sums = residual_sums.cumsum(axis=2)
    hessian_sums = hessian_sums.cumsum(axis=2)
    gains = residual_sums**2 / (hessian_sums + _L2_REGULARIZATION)
    gains += (residual_sums[..., -1:] - residual_sums) ** 2 / (
        hessian_sums[..., -1:] - hessian_sums + _L2_REGULARIZATION
    )
    best_features = gains.max(axis=2).argmax(axis=0)
    # Empty bins produce tied gains. Pick the middle one for the widest margin on both sides.
    best_bins = (
        np.flatnonzero(node_gains == node_gains.max())
        for node_gains in gains[best_features, np.arange(num_nodes)]
    )
    return best_features, np.array(
        [tied_bins[len(tied_bins) // 2] for tied_bins in best_bins]
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
