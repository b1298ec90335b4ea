"""Reference solvers on dense arrays, used to validate the distributed learners."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def balanced_weights(labels: np.ndarray) -> np.ndarray:
    """Return sample weights that give each class half of the total weight."""
    return len(labels) / (2 * np.bincount(labels)[labels])


def fit_logistic(
    x: np.ndarray, y: np.ndarray, c: float = 1.0
) -> Callable[[np.ndarray], np.ndarray]:
    """Fit a class-balanced, L2-penalised logistic regression and return a function that predicts probabilities."""
    inputs = np.column_stack([x, np.ones(len(x))])
    weights = c * balanced_weights(y)
    penalty, coef = np.diag([1.0] * x.shape[1] + [0.0]), np.zeros(x.shape[1] + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-inputs @ coef))
        gradient = inputs.T @ (weights * (p - y)) + penalty @ coef
        coef -= np.linalg.solve(
            (inputs.T * (weights * p * (1 - p))) @ inputs + penalty, gradient
        )
    assert np.abs(gradient).max() < 1e-6
    return lambda vectors: 1 / (1 + np.exp(-vectors @ coef[:-1] - coef[-1]))


def fit_svm(gram: np.ndarray, y: np.ndarray, c: float) -> np.ndarray:
    """Fit a class-balanced SVM by sequential minimal optimisation (SMO) of its dual and return the training margins."""
    signs = 2.0 * y - 1
    lower, upper = np.sort([0 * signs, signs * c * balanced_weights(y)], axis=0)
    dual_coef = np.zeros(len(y))
    gradient = signs.copy()
    while True:
        i = np.where(dual_coef < upper - 1e-12, gradient, -np.inf).argmax()
        violations = np.where(
            dual_coef > lower + 1e-12, gradient[i] - gradient, 0
        ).clip(0)
        if violations.max() < 1e-3:
            return gram @ dual_coef + gradient[i]
        curvatures = np.maximum(gram[i, i] + gram.diagonal() - 2 * gram[i], 1e-12)
        j = (violations * violations / curvatures).argmax()
        step = min(
            violations[j] / curvatures[j],
            upper[i] - dual_coef[i],
            dual_coef[j] - lower[j],
        )
        dual_coef[[i, j]] += step, -step
        gradient -= step * (gram[i] - gram[j])


def boost_stumps(
    x: np.ndarray, y: np.ndarray, rounds: int, learning_rate: float
) -> list[tuple]:
    """Fit AdaBoost decision stumps by exhaustive split search.

    Return (feature index, threshold, left prediction, right prediction, error, estimator weight) for each stump.
    """
    splits = [
        (feature, threshold)
        for feature in range(x.shape[1])
        for threshold in np.unique(x[:, feature])[:-1]
    ]
    is_left = np.array([x[:, feature] <= threshold for feature, threshold in splits])
    weights = balanced_weights(y)
    trees = []
    for _ in range(rounds):
        weights = weights / weights.sum()
        weights_by_class = weights[:, None] * np.eye(2)[y]
        leaf_totals = [is_left @ weights_by_class, ~is_left @ weights_by_class]
        impurity = sum(2 * leaf.prod(axis=1) / leaf.sum(axis=1) for leaf in leaf_totals)
        best = np.flatnonzero(impurity <= impurity.min() + 1e-12)[0]
        leaf_predictions = [leaf[best].argmax() for leaf in leaf_totals]
        misclassified = np.where(is_left[best], *leaf_predictions) != y
        error = weights[misclassified].sum()
        alpha = learning_rate * np.log((1 - error) / error)
        trees.append((*splits[best], *leaf_predictions, error, alpha))
        weights = weights * np.exp(alpha * misclassified)
    return trees
