"""Tests that learners reduce large aggregates on the executors and match the results of driver-side aggregation."""

from dataclasses import replace

import numpy as np
import pytest

from emptychair.ml import cuts, families
from emptychair.ml import data as training_data
from emptychair.ml.data import FitSpec, TrainingData
from emptychair.operators.encoding import LEVELS_SCHEMA
from emptychair.operators.frames import create_local_table
from emptychair.plans.models import adaboost_rounds, batch_predict, model_adaboost
from tests.samples import CASES_SCHEMA

SIZE, LEVELS = 4_000, 40
NUM_FEATURES = 1 + 3 * LEVELS


@pytest.fixture(scope="module")
def data(spark):
    """Yield synthetic samples in two partitions, with a continuous rate and three high-cardinality categoricals."""
    rng = np.random.default_rng(0)
    rates = rng.random(SIZE)
    one_hot_indices = 1 + rng.integers(0, LEVELS, (SIZE, 3)) + LEVELS * np.arange(3)
    samples = zip(
        (rng.random(SIZE) < rates / 2).tolist(),
        one_hot_indices.tolist(),
        rates.tolist(),
    )
    rows = [
        (i, "a", int(label), [0, *indices], [rate, 1.0, 1.0, 1.0])
        for i, (label, indices, rate) in enumerate(samples)
    ]
    with TrainingData(
        create_local_table(spark, rows, CASES_SCHEMA), NUM_FEATURES
    ) as dataset:
        yield dataset


@pytest.fixture(scope="module")
def stored_matrix(spark, data, tmp_path_factory):
    """Write the samples from ``data`` as input for the training jobs and return the folder."""
    folder = str(tmp_path_factory.mktemp("stored"))
    columns = (
        "key AS row_id",
        "DATE '2022-01-03' AS appt_date",
        "no_show",
        "amounts[0] AS nsp_p",
        "0D AS nsp_p_g",
    )
    data.cases.selectExpr(
        *columns, "transform(slice(slots, 2, 3), s -> s + 1) AS ones"
    ).write.parquet(f"{folder}/matrix")
    levels = [(f"category_{i // LEVELS}", str(i), 2 + i, 1) for i in range(3 * LEVELS)]
    create_local_table(spark, levels, LEVELS_SCHEMA).write.parquet(f"{folder}/levels")
    return folder


@pytest.fixture
def collected(spark, monkeypatch):
    """Record the bytes collected to the driver per pass, forcing multiple partitions and executor-side aggregation."""
    dataframe_cls, sizes = type(spark.range(0)), []
    to_arrow = dataframe_cls.toArrow

    def spy_to_arrow(df):
        table = to_arrow(df)
        if "sums" in table.column_names:
            sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", spy_to_arrow)
    monkeypatch.setattr(training_data, "COLLECTED_BYTES", 1)
    monkeypatch.setattr(training_data, "FEWEST_CASES_PER_TASK", 1_000)
    return sizes


@pytest.mark.parametrize("gathered_bytes", [10_000, 1 << 40])
def test_executor_side_finalisation_uses_exact_totals(
    data, collected, monkeypatch, gathered_bytes
):
    def accumulate(sums, block):
        sums += np.sqrt(np.arange(sums.size) + block.rows.amounts.sum()).reshape(
            sums.shape
        )

    def finalise(index, sums):
        return np.append(index, sums[:, ::100])

    monkeypatch.setattr(training_data, "GATHERED_BYTES", gathered_bytes)
    monkeypatch.setattr(training_data, "MERGE_FAN_IN", 1)
    expected = [
        finalise(*row)
        for row in enumerate(data.blocks.total((3, 2, 1_001), accumulate))
    ]
    assert np.array_equal(
        data.blocks.conclusions((3, 2, 1_001), accumulate, finalise), expected
    )
    assert collected[-1] < 1_000


def test_linear_fits_collect_update_steps_instead_of_hessians(
    data, collected, monkeypatch
):
    specs = [FitSpec({"c": c}) for c in (0.01, 10.0)]
    models = families.LOGISTIC.fit_all(data, specs)
    assert max(collected) < len(specs) * NUM_FEATURES * 10
    monkeypatch.setattr(training_data, "COLLECTED_BYTES", 1 << 40)
    for model, driver_model in zip(
        models, families.LOGISTIC.fit_all(data, specs), strict=True
    ):
        assert model.scorer.coefficients == pytest.approx(
            driver_model.scorer.coefficients, abs=1e-9
        )


def test_batch_prediction_collects_about_one_vector_per_pass(
    spark, stored_matrix, collected
):
    small_adaboost = replace(families.ADABOOST, defaults={"rounds": 3, "rate": 0.2})
    predictions = batch_predict(
        spark, stored_matrix, models=("logistic", small_adaboost, "baseline")
    )
    assert predictions.count() == 3 * SIZE * 33 // 100
    assert max(collected) < NUM_FEATURES * 10


def test_executors_select_candidate_bins_for_best_split(
    spark, stored_matrix, collected, monkeypatch
):
    exact_rounds = adaboost_rounds(spark, stored_matrix, rounds=3).collect()
    monkeypatch.setattr(cuts, "MOST_SINGLE_VALUES", 10)
    collected.clear()
    assert np.allclose(
        adaboost_rounds(spark, stored_matrix, rounds=3).collect(),
        exact_rounds,
        1e-12,
        0,
    )
    assert len(collected) > 3 and max(collected) < 500


def test_adaboost_scores_match_for_executor_and_driver_split_selection(
    spark, stored_matrix, collected, monkeypatch
):
    executor_scores = sorted(model_adaboost(spark, stored_matrix, rounds=3).collect())
    assert len(collected) == 3 and max(collected) < 200
    monkeypatch.setattr(training_data, "COLLECTED_BYTES", 1 << 40)
    assert executor_scores == sorted(
        model_adaboost(spark, stored_matrix, rounds=3).collect()
    )
