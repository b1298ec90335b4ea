"""Tests for model families using reference solvers, brute-force results and held-out accuracy."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC
from pyspark.sql.functions import avg, expr

from emptychair.ml import builtin, cuts, families, newton
from emptychair.ml import data as training_data
from emptychair.ml.curvature import SparsityPattern, lower_triangle_index
from emptychair.ml.data import FitSpec, TrainingData
from emptychair.ml.grouped import fit_logistic_per_group
from emptychair.ml.models import load_model, save_model
from emptychair.ml.stages import NoShowClassifier, ReminderEvaluator
from emptychair.operators.frames import create_local_table
from tests.samples import CASES_SCHEMA, NUM_FEATURES, one_hot_cases
from tests.solvers import balanced_weights, fit_logistic, fit_svm
from tests.support import assert_rows, dense, pairwise_auc

# Small models are enough for each family to learn the simple rule that generates the sample data.
SMALL_MODEL_PARAMS = {
    "logistic": {},
    "svm_linear": {},
    "svm_rbf": {},
    "mlp": {"hidden": [8], "passes": 15},
    "random_forest": {"trees": 18, "depth": 4},
    "balanced_forest": {"trees": 18, "depth": 4},
    "balanced_bagging": {"trees": 6},
    "adaboost": {"rounds": 12, "rate": 1.0},
    "rusboost": {"rounds": 12, "replacement": True},
    "easy_ensemble": {"rounds": 8, "members": 3},
    "gradient_boosting": {"rounds": 4, "depth": 3},
}


@pytest.fixture(autouse=True)
def small_groves(monkeypatch):
    monkeypatch.setattr(builtin, "MOST_TREES_PER_GROVE", 10)


@pytest.fixture(scope="module")
def train(spark):
    return one_hot_cases(spark, 600)


@pytest.fixture(scope="module")
def held_out(spark):
    return one_hot_cases(spark, 500, seed=1, copies=3)


@pytest.fixture(scope="module")
def arrays(train):
    rows = train.orderBy("row_id").collect()
    return dense(rows, NUM_FEATURES), np.array([row.no_show for row in rows])


@pytest.fixture(scope="module")
def data(train):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(training_data, "FEWEST_CASES_PER_TASK", 200)
        with TrainingData(train, NUM_FEATURES) as three_partition_data:
            yield three_partition_data


def collect_output_column(model, cases_df, column):
    return np.array(
        [row[column] for row in model.transform(cases_df).orderBy("row_id").collect()]
    )


@pytest.mark.parametrize("name", SMALL_MODEL_PARAMS)
def test_each_family_generalises_and_scores_identically_after_reload(
    spark, data, held_out, tmp_path, name
):
    (family,) = families.resolve_families([name])
    model = family.fit(data, **SMALL_MODEL_PARAMS[name])
    predictions = model.transform(held_out).collect()
    assert (
        pairwise_auc(
            [row.no_show for row in predictions], [row.p1 for row in predictions]
        )
        > 0.72
    )
    assert all(0 <= row.p1 <= 1 for row in predictions)
    assert all(
        row.prediction == (row.margin > 0 if "svm" in name else row.p1 > 0.5)
        for row in predictions
    )
    vectors = [(*row.slots, *row.amounts) for row in predictions]
    assert (
        len(set(zip(vectors, [row.p1 for row in predictions])))
        == len(set(vectors))
        < len(vectors)
    )

    save_model(model, str(tmp_path / "model"))
    assert (
        load_model(spark, str(tmp_path / "model")).transform(held_out).collect()
        == predictions
    )


@pytest.mark.parametrize("name", ["balanced_forest", "rusboost"])
def test_seeded_fits_are_deterministic_regardless_of_row_order(train, data, name):
    (family,) = families.resolve_families([name])
    with TrainingData(
        train.orderBy("slots").repartition(2), NUM_FEATURES
    ) as reordered_data:
        reordered_scores = collect_output_column(
            family.fit(reordered_data, **SMALL_MODEL_PARAMS[name]), train, "p1"
        )
    assert np.array_equal(
        collect_output_column(
            family.fit(data, **SMALL_MODEL_PARAMS[name]), train, "p1"
        ),
        reordered_scores,
    )
    assert not np.array_equal(
        collect_output_column(
            family.fit(data, seed=12, **SMALL_MODEL_PARAMS[name]), train, "p1"
        ),
        reordered_scores,
    )


def test_batched_logistic_fits_match_reference_solver(train, data, arrays):
    c_values = [1e-5, 1.0, 1e3]
    for c, model in zip(
        c_values, families.LOGISTIC.fit_all(data, [FitSpec({"c": c}) for c in c_values])
    ):
        assert collect_output_column(model, train, "p1") == pytest.approx(
            fit_logistic(*arrays, c)(arrays[0]), abs=1e-7
        )


def test_fit_is_unaffected_by_cache_eviction(train, monkeypatch):
    original_total = training_data.Blocks.total

    def evict_then_aggregate(blocks, shape, add):
        blocks.release()
        return original_total(blocks, shape, add)

    with TrainingData(train.filter("ward = 'a'"), NUM_FEATURES) as data:
        expected_scorer = families.LOGISTIC.fit(data).scorer
        monkeypatch.setattr(training_data.Blocks, "total", evict_then_aggregate)
        assert np.array_equal(
            families.LOGISTIC.fit(data).scorer.coefficients,
            expected_scorer.coefficients,
        )


def test_aggregates_too_large_to_collect_are_merged_on_executors(data, monkeypatch):
    fit_specs = [FitSpec({"c": 0.1}), FitSpec({"c": 1.0})]
    expected_models = families.LOGISTIC.fit_all(data, fit_specs)
    for name, value in {
        "COLLECTED_BYTES": 1,
        "MERGE_FAN_IN": 2,
        "SUMS_PER_PASS": 1,
    }.items():
        monkeypatch.setattr(training_data, name, value)
    for actual, expected in zip(
        families.LOGISTIC.fit_all(data, fit_specs), expected_models, strict=True
    ):
        assert actual.scorer.coefficients == pytest.approx(expected.scorer.coefficients)


@pytest.mark.parametrize("dense_slots", [1, 7, 40])
def test_newton_step_is_independent_of_dense_block_size(dense_slots):
    rng = np.random.default_rng(1)
    factor = rng.normal(size=(60, 40)) * (rng.random((60, 40)) < 0.08)
    matrix = factor.T @ factor + np.eye(40)
    rhs = rng.normal(size=40)
    pattern = SparsityPattern(
        lower_triangle_index(*np.nonzero(np.tril(matrix))), 40, dense_slots
    )
    step = pattern.solve(matrix[pattern.rows, pattern.columns], rhs)
    assert step == pytest.approx(np.linalg.solve(matrix, rhs))


def test_linear_models_match_dense_solvers_on_high_dimensional_vectors(spark, train):
    width = NUM_FEATURES + 1_600
    base_rows = train.orderBy("row_id").collect()
    rare_indices = NUM_FEATURES + np.random.default_rng(2).integers(
        [0, 1_000], [1_000, 1_600], (len(base_rows), 2)
    )
    rows = [
        (*row[:3], row.slots + extra_indices, [*row.amounts, 1.0, 1.0])
        for row, extra_indices in zip(base_rows, rare_indices.tolist())
    ]
    cases_df = create_local_table(spark, rows, CASES_SCHEMA)
    x = dense(cases_df.collect(), width)
    y = np.array([row[2] for row in rows])
    with TrainingData(cases_df, width) as data:
        logistic = families.LOGISTIC.fit(data)
        svm = families.SVM_LINEAR.fit(data)
    x_active = x[:, x.any(axis=0)]
    assert collect_output_column(logistic, cases_df, "p1") == pytest.approx(
        fit_logistic(x_active, y)(x_active), abs=1e-7
    )
    assert (
        np.abs(
            collect_output_column(svm, cases_df, "margin") - fit_svm(x @ x.T, y, 1.0)
        ).mean()
        < 0.02
    )


def test_fit_raises_on_non_convergence(train, data, monkeypatch):
    monkeypatch.setattr(newton, "MOST_PASSES", 2)
    for fit in (
        families.LOGISTIC.fit,
        families.SVM_LINEAR.fit,
        lambda _: fit_logistic_per_group(train, "ward", NUM_FEATURES),
    ):
        with pytest.raises(RuntimeError, match="did not converge"):
            fit(data)


def test_per_group_fits_match_reference_solver_on_skewed_groups(train):
    cases_df = train.withColumn(
        "ward", expr("IF(row_id % 2 = 0, 'large', string(pmod(row_id, 61)))")
    )
    models_by_ward = {
        row.ward: row
        for row in fit_logistic_per_group(
            cases_df, "ward", NUM_FEATURES, block_cases=40
        ).collect()
    }
    rows_by_ward = {}
    for row in cases_df.collect():
        rows_by_ward.setdefault(row.ward, []).append(row)
    two_class_wards = {
        ward
        for ward, rows in rows_by_ward.items()
        if len({row.no_show for row in rows}) == 2
    }
    assert models_by_ward.keys() == two_class_wards != rows_by_ward.keys()
    for ward, model in models_by_ward.items():
        x = dense(rows_by_ward[ward], NUM_FEATURES)
        y = np.array([row.no_show for row in rows_by_ward[ward]])
        p1 = 1 / (1 + np.exp(-x @ model.coefficients - model.intercept))
        assert p1 == pytest.approx(fit_logistic(x, y)(x), abs=1e-7)


@pytest.fixture(scope="module")
def uninformative(spark):
    """Yield training data with two distinct feature vectors, each with a no-show rate of exactly 10%."""
    rows = [
        (row_id, "a", int(row_id % 20 < 2), [2 + row_id % 2], [1.0])
        for row_id in range(2_000)
    ]
    with TrainingData(
        create_local_table(spark, rows, CASES_SCHEMA), NUM_FEATURES
    ) as data:
        yield data


@pytest.mark.parametrize(
    ("name", "settings", "p1"),
    [
        ("logistic", {}, 0.5),
        ("random_forest", {"trees": 10}, 0.5),
        ("balanced_forest", {"trees": 10}, 0.5),
        ("balanced_forest", {"trees": 10, "class_weights": True}, 0.9),
        ("balanced_bagging", {}, 0.5),
        ("balanced_bagging", {"trees": 1, "bootstrap": False}, 0.5),
        ("gradient_boosting", {"rounds": 8, "rate": 0.3, "subsample": 1.0}, 4 / 13),
        ("gradient_boosting", {"booster": "linear"}, 4 / 13),
        ("mlp", {"hidden": [2]}, 0.1),
    ],
)
def test_uninformative_features_yield_weighted_base_rate(
    uninformative, name, settings, p1
):
    model = families.resolve_families([name])[0].fit(uninformative, **settings)
    assert model.transform(uninformative.cases).agg(avg("p1")).first()[
        0
    ] == pytest.approx(p1, abs=0.06)


@pytest.mark.parametrize(
    ("family", "size", "settings"),
    [
        (families.RUSBOOST, "rounds", {}),
        (families.RANDOM_FOREST, "trees", {"depth": 2}),
    ],
)
def test_ensemble_batched_with_larger_one_matches_standalone_fit(
    train, data, family, size, settings
):
    small_model, _ = family.fit_all(
        data, [FitSpec({size: count, **settings}) for count in (10, 20)]
    )
    assert np.array_equal(
        collect_output_column(small_model, train, "p1"),
        collect_output_column(family.fit(data, **{size: 10}, **settings), train, "p1"),
    )


def test_easy_ensemble_depends_on_sampling_seed(train, data):
    first_model, second_model = (
        families.EASY_ENSEMBLE.fit(data, seed, rounds=4, members=2) for seed in (1, 2)
    )
    assert not np.array_equal(
        collect_output_column(first_model, train, "p1"),
        collect_output_column(second_model, train, "p1"),
    )


@pytest.mark.parametrize(
    ("kernel", "c"), [("linear", 1.0), ("linear", 10.0), ("rbf", 1.0)]
)
def test_svm_approximates_exact_dual_solution(train, data, arrays, kernel, c):
    x, y = arrays
    gram = (
        x @ x.T
        if kernel == "linear"
        else np.exp(-0.1 * np.square(x[:, None] - x).sum(axis=2))
    )
    expected_margins = fit_svm(gram, y, c)
    model = families.SVM.fit(data, kernel=kernel, c=c)
    margins = collect_output_column(model, train, "margin")
    assert np.abs(margins - expected_margins).mean() < (
        0.02 if kernel == "linear" else 0.1
    )
    assert np.mean((margins > 0) == (expected_margins > 0)) > 0.97
    assert collect_output_column(model, train, "p1").mean() == pytest.approx(
        y.mean(), abs=0.005
    )


def test_adaboost_stops_early_on_perfect_split(train):
    with TrainingData(
        train.withColumn("no_show", expr("int(array_contains(slots, 2))")), NUM_FEATURES
    ) as separable_data:
        assert set(
            collect_output_column(
                families.ADABOOST.fit(separable_data), train, "vote_share"
            )
        ) == {0.5}


def test_only_baseline_fits_single_class_data(train):
    with TrainingData(train.filter("no_show = 1"), NUM_FEATURES) as single_class_data:
        assert [family.fit(single_class_data) for family in families.ALL_FAMILIES] == [
            None
        ] * 10
        assert_rows(
            families.BASELINE.fit(single_class_data)
            .transform(train)
            .select("prediction", "p1")
            .distinct(),
            [(1, 1.0)],
        )


def test_balanced_class_weights_match_reference(data, arrays):
    assert data.balanced_weights(frozenset({0}))[arrays[1]] == pytest.approx(
        balanced_weights(arrays[1])
    )


def test_unknown_families_and_invalid_hyperparameters_are_rejected(data):
    with pytest.raises(ValueError, match="Unknown model family magic"):
        families.resolve_families(["magic"])
    with pytest.raises(ValueError, match="logistic has no setting trees"):
        families.LOGISTIC.fit(data, trees=3)
    with pytest.raises(ValueError, match="depth must be"):
        families.RANDOM_FOREST.fit(data, trees=1, depth=31)


def test_family_wraps_spark_classifier(data, held_out):
    model = families.Family.of_estimator(
        "plain_svm", LinearSVC(), {"maxIter": [3, 5]}
    ).fit(data, maxIter=5)
    assert_rows(
        model.transform(held_out).select("prediction", "p1").distinct(),
        [(0, None), (1, None)],
    )


def test_classifier_and_evaluator_work_with_ml_pipelines(train, held_out, tmp_path):
    Pipeline(stages=[NoShowClassifier("logistic", NUM_FEATURES, c=0.1)]).fit(
        train
    ).save(str(tmp_path / "fitted"))
    predictions_df = PipelineModel.load(str(tmp_path / "fitted")).transform(held_out)
    y_true, y_pred, p1 = np.array(
        predictions_df.select("no_show", "prediction", "p1").collect()
    ).T
    assert ReminderEvaluator().evaluate(predictions_df) == pytest.approx(
        y_pred[y_true == 1].mean() * (1 - y_pred.mean())
    )
    assert ReminderEvaluator("roc_auc").evaluate(predictions_df) == pytest.approx(
        pairwise_auc(y_true, p1)
    )
