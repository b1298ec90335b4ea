"""Histogram-based gradient-boosted trees for binary classification, stored as flat node arrays."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``min_hessian`` is the minimum sum of Hessians required in a leaf."""

    trees: int = 60
    depth: int = 4
    rate: float = 0.2
    bins: int = 64
    l2: float = 1.0
    min_hessian: float = 0.5


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per row, where node ``i`` has children ``2 i + 1`` and ``2 i + 2``.

    A sample goes right if its ``feature`` exceeds the ``threshold``. Nodes that do not split have an infinite threshold.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray
    bias: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row of ``samples``, vectorised over samples and trees."""
        n_trees, n_internal_nodes = self.feature.shape
        node = np.zeros((len(samples), n_trees), np.intp)
        tree = np.arange(n_trees)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.feature[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.threshold[tree, node])
        return _sigmoid(
            self.bias + self.leaf_value[tree, node - n_internal_nodes].sum(axis=1)
        )

    def to_document(self) -> dict:
        """Serialise the forest to a JSON-compatible dict."""
        return {name: np.asarray(value).tolist() for name, value in vars(self).items()}

    @classmethod
    def from_document(cls, document: Mapping) -> Forest:
        """Deserialise a forest from the output of :meth:`to_document`."""
        return cls(
            *(
                np.array(document[name])
                for name in ("feature", "threshold", "leaf_value")
            ),
            document["bias"],
        )


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return ``n_bins`` upper bin edges: the midpoints between distinct quantiles, padded with infinity."""
    quantiles = (
        np.unique(np.quantile(values, np.linspace(0, 1, n_bins), method="nearest"))
        if len(values)
        else np.zeros(1)
    )
    return np.pad(
        (quantiles[:-1] + quantiles[1:]) / 2,
        (0, n_bins + 1 - len(quantiles)),
        constant_values=np.inf,
    )


def _grow(
    binned: np.ndarray,
    derivatives: np.ndarray,
    monotone_constraints: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree level by level, returning its split features, split bins, leaf values and each sample's leaf.

    A split bin is the last bin sent to the left child. ``derivatives`` holds the per-sample gradients and Hessians.
    Each node has bounds on the values in its subtree. A split on a constrained feature must satisfy the monotone
    constraint, and the midpoint of the child values then bounds both subtrees, so no later split can violate it.
    """

    def node_value(sums: np.ndarray) -> np.ndarray:
        return np.clip(-sums[0] / (sums[1] + params.l2), *bounds[:, :, None, None])

    def node_loss(sums: np.ndarray) -> np.ndarray:
        return node_value(sums) * (
            2 * sums[0] + (sums[1] + params.l2) * node_value(sums)
        )

    node, bounds = np.zeros(binned.shape[1], np.intp), np.array([[-np.inf], [np.inf]])
    features, split_bins = [], []
    for level in range(params.depth):
        nodes, size = np.arange(2**level), 2**level * params.bins
        flat_bins = node * params.bins + binned
        histograms = np.array(
            [
                [np.bincount(row, derivative, size) for row in flat_bins]
                for derivative in derivatives
            ]
        )
        left = (
            histograms.reshape(2, len(binned), len(nodes), -1)
            .swapaxes(1, 2)
            .cumsum(axis=3)
        )
        parent = left[..., -1:]
        right = parent - left
        is_monotone = (
            monotone_constraints[:, None] * (node_value(right) - node_value(left)) >= 0
        )
        is_valid = is_monotone & (np.minimum(left[1], right[1]) >= params.min_hessian)
        gain = np.where(
            is_valid, node_loss(parent) - node_loss(left) - node_loss(right), 0
        ).reshape(len(nodes), -1)
        feature, split_bin = np.divmod(gain.argmax(axis=1), params.bins)
        should_split = gain.max(axis=1) > 1e-9
        split_bin[~should_split] = params.bins - 1

        midpoint = np.repeat(
            (node_value(left) + node_value(right))[nodes, feature, split_bin] / 2, 2
        )
        side = np.outer(monotone_constraints[feature] * should_split, [-1, 1]).ravel()
        lower, upper = np.repeat(bounds, 2, axis=1)
        bounds = np.array(
            [np.where(side > 0, midpoint, lower), np.where(side < 0, midpoint, upper)]
        )
        node = 2 * node + (
            binned[feature[node], np.arange(len(node))] > split_bin[node]
        )
        features.append(feature)
        split_bins.append(split_bin)
    leaf_sums = np.array(
        [np.bincount(node, derivative, 2**params.depth) for derivative in derivatives]
    )
    return (
        np.concatenate(features),
        np.concatenate(split_bins),
        params.rate * node_value(leaf_sums[..., None, None]).ravel(),
        node,
    )


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int] | None = None,
    params: BoostingParams | None = None,
) -> Forest:
    """Fit boosted trees with logistic loss on labels in [0, 1]. With no samples, the model always predicts 0.5.

    The probability is non-decreasing in a feature whose ``monotone_constraints`` entry is 1, and non-increasing for -1.
    """
    params = params or BoostingParams()
    monotone_constraints = (
        np.zeros(samples.shape[1], int)
        if monotone_constraints is None
        else np.asarray(monotone_constraints)
    )
    edges = np.array([_bin_edges(column, params.bins) for column in samples.T])
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T)
        ],
        np.int16,
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins, trees = np.full(len(labels), bias), []
    for _ in range(params.trees):
        probabilities = _sigmoid(margins)
        derivatives = np.array(
            [probabilities - labels, probabilities * (1 - probabilities)]
        )
        feature, split_bin, leaf_value, leaf = _grow(
            binned, derivatives, monotone_constraints, params
        )
        margins += leaf_value[leaf]
        trees.append((feature, edges[feature, split_bin], leaf_value))
    return Forest(*map(np.array, zip(*trees)), bias)
