"""Histogram-based gradient-boosted trees for binary classification.

Trees are complete to a fixed depth and stored as heaps: the children of node i are 2i+1 and 2i+2.
The ensemble fits in three arrays, and inference is vectorized over rows and trees, level by level.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class BoostingConfig(NamedTuple):
    """Boosting hyperparameters. `feature_share` is the fraction of features sampled per tree."""

    trees: int = 120
    depth: int = 4
    learning_rate: float = 0.15
    bins: int = 64
    min_leaf_rows: int = 2
    l2: float = 1.0
    feature_share: float = 0.4
    seed: int = 0


class Forest(NamedTuple):
    """A tree ensemble with a `feature` and `threshold` per internal node and a `value` per leaf."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of `features`."""
        n_trees, n_internal = self.feature.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(features), n_trees), dtype=np.intp)
        for _ in range(n_internal.bit_length()):
            feature_values = np.take_along_axis(
                features, self.feature[tree, node], axis=1
            )
            node = 2 * node + 1 + (feature_values > self.threshold[tree, node])
        return sigmoid(self.base + self.value[tree, node - n_internal].sum(axis=1))


def sigmoid(logit: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logit))


def prior_logit(labels: np.ndarray) -> float:
    """Return the positive-class log-odds, smoothed to be always finite and 0 for empty input."""
    positives = labels.sum()
    return float(np.log((positives + 1) / (len(labels) - positives + 1)))


def fit_forest(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> Forest:
    """Fit by Newton boosting on the logistic loss. With no training rows, the model predicts 0.5."""
    n_leaves = 2**config.depth
    forest = Forest(
        prior_logit(labels),
        np.zeros((config.trees, n_leaves - 1), dtype=np.intp),
        np.full((config.trees, n_leaves - 1), np.inf),
        np.zeros((config.trees, n_leaves)),
    )
    if not len(features):
        return forest
    edges = np.stack([_bin_edges(column, config.bins) for column in features.T])
    binned = np.stack([np.searchsorted(*pair) for pair in zip(edges, features.T)])
    rng = np.random.default_rng(config.seed)
    logit = np.full(len(features), forest.base)

    for tree in range(config.trees):
        probs = sigmoid(logit)
        gradient = probs - labels
        hessian = probs * (1 - probs)
        feature_subset = rng.permutation(len(edges))[
            : max(1, round(config.feature_share * len(edges)))
        ]
        node = np.zeros(len(features), dtype=np.intp)
        for n_nodes in 2 ** np.arange(config.depth):
            subset_idx, split_bin = _best_splits(
                binned[feature_subset], node, n_nodes, gradient, hessian, config
            )
            split_feature = feature_subset[subset_idx]
            forest.feature[tree, n_nodes - 1 : 2 * n_nodes - 1] = split_feature
            forest.threshold[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                split_feature, split_bin
            ]
            node = 2 * node + (
                binned[split_feature[node], np.arange(len(features))] > split_bin[node]
            )
        step = np.bincount(node, gradient, n_leaves) / (
            np.bincount(node, hessian, n_leaves) + config.l2
        )
        forest.value[tree] = -config.learning_rate * step
        logit += forest.value[tree, node]
    return forest


def _bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges midway between observed values, at quantiles and in the widest gaps.

    The gap edges separate a small, distant class that would otherwise fall between two quantiles.
    """
    values = np.unique(column)
    midpoints = np.append((values[:-1] + values[1:]) / 2, np.inf)
    widest_gaps = np.argsort(-np.diff(values), kind="stable")[: n_bins // 4]
    quantiles = np.quantile(
        column, np.linspace(0, 1, n_bins - len(widest_gaps)), method="lower"
    )
    return midpoints[
        np.sort(np.concatenate([np.searchsorted(values, quantiles), widest_gaps]))
    ]


def _best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and last left bin. With no gain, all bins go left."""
    histogram_indices = node * config.bins + binned

    def left_right_sums(weights: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        histograms = np.stack(
            [
                np.bincount(idx, weights, n_nodes * config.bins)
                for idx in histogram_indices
            ]
        )
        left = (
            histograms.reshape(len(binned), n_nodes, config.bins)
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )
        return left, left[..., -1:] - left

    score = sum(
        g**2 / (h + config.l2)
        for g, h in zip(left_right_sums(gradient), left_right_sums(hessian))
    )
    gain = np.where(
        np.minimum(*left_right_sums(None)) >= config.min_leaf_rows,
        score - score[..., -1:],
        0,
    )
    gain = gain.reshape(n_nodes, -1)
    split_feature, split_bin = np.divmod(gain.argmax(axis=1), config.bins)
    return split_feature, np.where(gain.max(axis=1) > 1e-9, split_bin, config.bins - 1)
