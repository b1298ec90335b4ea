"""Tests for batched MLP training against Spark's MultilayerPerceptronClassifier."""

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.sql.functions import expr

from emptychair.ml.data import Blocks, FitSpec, TrainingData
from emptychair.ml.families import MLP
from tests.samples import NUM_FEATURES, one_hot_cases


@pytest.fixture(scope="module")
def data(spark):
    with TrainingData(
        one_hot_cases(spark, 700), NUM_FEATURES, part=expr("pmod(row_id, 3)")
    ) as three_fold_data:
        yield three_fold_data


@pytest.mark.parametrize(
    ("solver", "hidden", "passes"), [("l-bfgs", [6, 4], 12), ("gd", [5], 3)]
)
def test_mlp_scores_match_spark_mlp(data, solver, hidden, passes):
    (model,) = MLP.fit_all(
        data,
        [
            FitSpec(
                {"solver": solver, "hidden": hidden, "passes": passes},
                frozenset({0, 1, 2}),
            )
        ],
        5,
    )
    spark_params = {
        "layers": [NUM_FEATURES, *hidden, 2],
        "solver": solver,
        "maxIter": passes,
        "blockSize": 512,
        "seed": 5,
    }
    spark_model = MultilayerPerceptronClassifier(**spark_params).fit(data.ml_rows)
    expected = {
        row.key: spark_model.predictProbability(row.features)[1]
        for row in data.ml_rows.take(40)
    }
    actual = {
        row.key: row.p1
        for row in model.transform(data.cases).collect()
        if row.key in expected
    }
    assert actual == pytest.approx(expected, abs=1e-7)


def test_batched_folds_share_data_passes_and_match_standalone_fit(data, monkeypatch):
    fits_per_pass = []
    original_total_by_task = Blocks.total_by_task

    def spy_total_by_task(blocks, shape, add):
        fits_per_pass.append(shape[0])
        return original_total_by_task(blocks, shape, add)

    monkeypatch.setattr(Blocks, "total_by_task", spy_total_by_task)
    fit_specs = [
        FitSpec(
            {"hidden": [2 + fold], "solver": "gd", "passes": 1 + fold},
            frozenset({fold, 2}),
        )
        for fold in range(3)
    ]
    batched_models = MLP.fit_all(data, fit_specs)
    assert fits_per_pass == [3, 2, 1]
    assert np.allclose(
        MLP.fit_all(data, fit_specs[1:2])[0].scorer.weights,
        batched_models[1].scorer.weights,
        rtol=0,
        atol=1e-12,
    )


def test_unknown_solver_is_rejected(data):
    with pytest.raises(ValueError, match="solver must be"):
        MLP.fit(data, solver="adam")
