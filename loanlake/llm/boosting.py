"""Histogram-based gradient-boosted trees for binary classification.

Features are discretised into quantile bins, and each tree is grown level by level from gradient
histograms. Trees are complete and stored as arrays, with the children of node ``i`` at ``2i + 1``
and ``2i + 2``, so prediction is vectorised over all rows and trees, one level per NumPy step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2_penalty: float = 2.0
    # Minimum sum of hessians, p(1 - p), in each child, and minimum log-likelihood gain of a split.
    min_child_weight: float = 0.5
    min_gain: float = 2.0


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble with one array row per tree. Feature values above a node's threshold go right."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each sample."""
        trees = np.arange(len(self.leaves))
        n_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(trees)), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.base + self.leaves[trees, nodes - n_internal_nodes].sum(axis=1)
        )


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper bin edges, midway between observed values and padded with infinity."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.unique(
        np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
    )
    edges = (quantiles + distinct[np.searchsorted(distinct, quantiles) + 1]) / 2
    return np.pad(edges, (0, n_bins - len(edges)), constant_values=np.inf)


def _find_best_splits(
    grad_hist: np.ndarray, hess_hist: np.ndarray, settings: BoostingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split feature and last left bin, from (node, feature, bin) histograms.

    A node with no valid split above ``min_gain`` gets the last bin, which sends all samples left.
    """

    def score(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
        return grad**2 / (2 * (hess + settings.l2_penalty))

    left_grad = grad_hist.cumsum(axis=2)
    left_hess = hess_hist.cumsum(axis=2)
    total_grad = left_grad[:, :, -1:]
    total_hess = left_hess[:, :, -1:]
    gains = score(left_grad, left_hess) + score(
        total_grad - left_grad, total_hess - left_hess
    )
    gains -= score(total_grad, total_hess)
    gains[np.minimum(left_hess, total_hess - left_hess) < settings.min_child_weight] = (
        -np.inf
    )
    gains = gains.reshape(len(gains), -1)
    features, bins = np.divmod(gains.argmax(axis=1), settings.bins)
    return features, np.where(
        gains.max(axis=1) > settings.min_gain, bins, settings.bins - 1
    )


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, settings: BoostingSettings
) -> BoostedTrees:
    """Fit trees to 0/1 labels with logistic loss. With no samples, the model always predicts 0.5."""
    n_leaves, (n_samples, n_features) = 2**settings.depth, samples.shape
    model = BoostedTrees(
        base=float(np.log((labels.sum() + 1) / (n_samples - labels.sum() + 1))),
        features=np.zeros((settings.trees, n_leaves - 1), np.intp),
        thresholds=np.full((settings.trees, n_leaves - 1), np.inf),
        leaves=np.zeros((settings.trees, n_leaves)),
    )
    if not n_samples:
        return model
    edges = np.stack(
        [_compute_bin_edges(values, settings.bins) for values in samples.T]
    )
    binned = np.stack(list(map(np.searchsorted, edges, samples.T)), axis=1)
    flat_bins = binned + np.arange(n_features) * settings.bins
    margins = np.full(n_samples, model.base)

    for tree in range(settings.trees):
        predicted = _sigmoid(margins)
        gradients = predicted - labels
        hessians = predicted * (1 - predicted)
        hist_weights = np.repeat(gradients, n_features), np.repeat(hessians, n_features)
        node_ids = np.zeros(n_samples, np.intp)
        for n_nodes in 2 ** np.arange(settings.depth):
            hist_indices = (flat_bins + node_ids[:, None] * edges.size).ravel()
            hists = (
                np.bincount(hist_indices, values, n_nodes * edges.size)
                for values in hist_weights
            )
            features, bins = _find_best_splits(
                *(h.reshape(n_nodes, *edges.shape) for h in hists), settings
            )
            model.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = features
            model.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                features, bins
            ]
            node_ids = 2 * node_ids + (
                binned[np.arange(n_samples), features[node_ids]] > bins[node_ids]
            )
        leaf_hessians = np.bincount(node_ids, hessians, n_leaves) + settings.l2_penalty
        newton_steps = -np.bincount(node_ids, gradients, n_leaves) / leaf_hessians
        model.leaves[tree] = settings.learning_rate * newton_steps
        margins += model.leaves[tree, node_ids]
    return model
