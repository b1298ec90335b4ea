"""Tests that forests match an exhaustive split search, regardless of where subtrees are built."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from emptychair.ml import families
from emptychair.ml.data import Block, TrainingData
from tests.samples import NUM_FEATURES, one_hot_cases
from tests.support import dense


@pytest.fixture(scope="module")
def cases(spark):
    """Return cases with positive and negative rates, discretised so each value gets its own bin."""
    discretise_expr = "zip_with(slots, amounts, (slot, amount) -> IF(slot < 2, floor(amount * 8) - 2.5D, amount))"
    return one_hot_cases(spark, 500).withColumn("amounts", expr(discretise_expr))


def scores(model, cases_df):
    return np.array(
        [
            row.p1
            for row in sorted(
                model.transform(cases_df).select("row_id", "p1").collect()
            )
        ]
    )


def fit_reference_tree(x, y, weights, max_depth, min_leaf_size):
    def weighted_gini(mask):
        attended, missed = np.bincount(y[mask], weights[mask], 2)
        return 2 * attended * missed / (attended + missed)

    probabilities = np.full(len(y), weights @ y / weights.sum())
    candidate_splits = [
        values <= threshold for values in x.T for threshold in np.unique(values)
    ]
    candidate_splits = [
        left
        for left in candidate_splits
        if min(left.sum(), (~left).sum()) >= min_leaf_size
    ]
    if max_depth and candidate_splits:
        left = min(
            candidate_splits,
            key=lambda left: round(weighted_gini(left) + weighted_gini(~left), 9),
        )
        for mask in (left, ~left):
            probabilities[mask] = fit_reference_tree(
                x[mask], y[mask], weights[mask], max_depth - 1, min_leaf_size
            )
    return probabilities


def test_tree_matches_exhaustive_split_search(cases):
    rows = cases.orderBy("row_id").collect()
    x = dense(rows, NUM_FEATURES)
    y = np.array([row.no_show for row in rows])
    with TrainingData(cases, NUM_FEATURES) as data:
        tree = families.RANDOM_FOREST.fit(
            data, trees=1, depth=4, features="all", leaf_size=7, bootstrap=False
        )
    assert scores(tree, cases) == pytest.approx(
        fit_reference_tree(x, y, 1 / np.bincount(y)[y], 4, 7)
    )
