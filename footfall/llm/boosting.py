"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. `min_child_weight` is the minimum Hessian sum in a child node.

    Each tree samples a random `feature_share` of the features, so that the model does not overfit
    to the one or two that happen to separate the training examples.
    """

    n_trees: int = 80
    depth: int = 4
    n_bins: int = 64
    learning_rate: float = 0.1
    l2: float = 1.0
    min_child_weight: float = 1.0
    feature_share: float = 0.3
    seed: int = 7


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, with one array row per tree. Node n has children 2n + 1 and 2n + 2.

    An example goes right if its value of `feature` exceeds `threshold`. Unsplit nodes have an
    infinite threshold. The `leaves` hold log odds, which are added to `base`.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        values: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams = BoostingParams(),
    ) -> Self:
        """Minimise log loss on a feature matrix with one row per example and 0/1 labels."""
        edges = _compute_bin_edges(values, params.n_bins)
        bins = np.array([np.searchsorted(*pair) for pair in zip(edges, values.T)])
        base = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        log_odds = np.full(len(labels), base)
        rng = np.random.default_rng(params.seed)
        trees = []
        n_sampled = max(round(params.feature_share * len(bins)), params.depth)
        for _ in range(params.n_trees):
            probabilities = _sigmoid(log_odds)
            gradient, hessian = probabilities - labels, probabilities * (
                1 - probabilities
            )
            sampled_features = rng.permutation(len(bins))[:n_sampled]
            selected, last_left_bin, leaf = _grow_tree(
                bins[sampled_features], gradient, hessian, params
            )
            feature = sampled_features[selected]
            leaf_sums = [
                np.bincount(leaf, weights, 2**params.depth)
                for weights in (gradient, hessian)
            ]
            leaves = -params.learning_rate * leaf_sums[0] / (leaf_sums[1] + params.l2)
            log_odds += leaves[leaf]
            trees.append((feature, edges[feature, last_left_bin], leaves))
        return cls(base, *map(np.array, zip(*trees)))

    def probability(self, values: np.ndarray) -> np.ndarray:
        """Predict each row's probability of label 1, traversing all trees at once by level."""
        n_trees, n_internal = self.feature.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(values), n_trees), np.intp)
        for _level in range(n_internal.bit_length()):
            feature_values = np.take_along_axis(
                values, self.feature[tree, node], axis=1
            )
            node = 2 * node + 1 + (feature_values > self.threshold[tree, node])
        return _sigmoid(self.base + self.leaves[tree, node - n_internal].sum(axis=1))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of each feature's quantile bins. The last edge is infinity."""
    edges = np.full((values.shape[1], n_bins), np.inf)
    if len(values):
        edges[:, :-1] = np.quantile(values, np.arange(1, n_bins) / n_bins, axis=0).T
    return edges


def _grow_tree(
    bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree and return each split's feature and last left bin, and each example's leaf."""
    node = np.zeros(len(gradient), np.intp)
    features, last_left_bins = [], []
    for level in range(params.depth):
        shape = (2**level, params.n_bins)
        flat_bins = bins + node * params.n_bins
        histograms = (
            np.stack(
                [
                    np.bincount(row, weights, np.prod(shape)).reshape(shape)
                    for row in flat_bins
                ],
                1,
            )
            for weights in (gradient, hessian)
        )
        feature, last_left_bin = _find_best_splits(*histograms, params)
        node = 2 * node + (
            bins[feature[node], np.arange(len(node))] > last_left_bin[node]
        )
        features.append(feature)
        last_left_bins.append(last_left_bin)
    return np.concatenate(features), np.concatenate(last_left_bins), node


def _find_best_splits(
    gradient: np.ndarray, hessian: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Find each node's highest-gain split from histograms indexed by node, feature and bin."""
    left_gradient = gradient.cumsum(axis=2)
    left_hessian = hessian.cumsum(axis=2)
    total_gradient = left_gradient[..., -1:]
    total_hessian = left_hessian[..., -1:]
    right_gradient = total_gradient - left_gradient
    right_hessian = total_hessian - left_hessian
    gain = (
        left_gradient**2 / (left_hessian + params.l2)
        + right_gradient**2 / (right_hessian + params.l2)
        - total_gradient**2 / (total_hessian + params.l2)
    )
    gain[np.minimum(left_hessian, right_hessian) < params.min_child_weight] = 0
    gain = gain.reshape(len(gain), -1)
    feature, last_left_bin = np.divmod(gain.argmax(axis=1), params.n_bins)
    return feature, np.where(gain.max(axis=1) > 0, last_left_bin, params.n_bins - 1)
