"""Tests that gradient boosting matches Spark's dense GBTClassifier, regardless of partitioning."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import col, expr

from emptychair.ml import builtin, families
from emptychair.ml.data import TrainingData
from emptychair.ml.models import ClassifierModel
from tests.samples import NUM_FEATURES, one_hot_cases


@pytest.fixture(autouse=True)
def sparse_at_any_size(monkeypatch):
    monkeypatch.setattr(builtin, "MOST_DENSE_CELLS", 0)


def scores(model, cases_df):
    return np.array(
        [
            row.p1
            for row in sorted(
                model.transform(cases_df).select("row_id", "p1").collect()
            )
        ]
    )


def test_sparse_boosting_matches_spark_gbt_without_using_ml_rows(spark):
    """Use more rows than are sampled for split thresholds, and signed rates with more distinct values than bins."""
    jitter_expr = "zip_with(slots, amounts, (slot, own) -> IF(slot < 2, own - 0.4001D + pmod(row_id, 97) / 500, own))"
    cases_df = one_hot_cases(spark, 11_000).withColumn("amounts", expr(jitter_expr))
    estimator = GBTClassifier(
        maxIter=3,
        maxDepth=3,
        stepSize=0.1,
        subsamplingRate=0.75,
        weightCol="weight",
        seed=11,
    )
    with TrainingData(
        cases_df, NUM_FEATURES
    ) as data, pytest.MonkeyPatch.context() as patch:
        dense_model = estimator.fit(
            data.ml_rows.withColumn("weight", 1 + 3 * col("label"))
        )
        patch.delattr(data, "ml_rows")
        sparse_model = families.GRADIENT_BOOSTING.fit(data, rounds=3, depth=3)
    assert scores(sparse_model, cases_df) == pytest.approx(
        scores(ClassifierModel([dense_model], [1], NUM_FEATURES), cases_df), abs=1e-9
    )


def test_constant_features_produce_trees_without_splits(spark):
    cases_df = one_hot_cases(spark, 100).withColumns(
        {"slots": expr("array(2)"), "amounts": expr("array(1D)")}
    )
    with TrainingData(cases_df, NUM_FEATURES) as data:
        model = families.GRADIENT_BOOSTING.fit(data, rounds=1, subsample=1.0)
        attended, missed = data.class_sizes() * (1, 4)
    assert scores(model, cases_df) == pytest.approx(
        1 / (1 + np.exp(-2 * (missed - attended) / (missed + attended)))
    )
