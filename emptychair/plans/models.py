"""Jobs that train no-show models on the regional training set and score its test set."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Any

import numpy as np
from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, exp, expr, lit

from emptychair.functions.draws import DEFAULT_SEED
from emptychair.functions.metrics import metric_column
from emptychair.functions.vectors import dot
from emptychair.ml import boosting, families
from emptychair.ml.data import FitSpec, TrainingData
from emptychair.ml.families import Family
from emptychair.ml.grouped import fit_logistic_per_group
from emptychair.ml.models import load_model, save_model
from emptychair.ml.tuning import predict_all
from emptychair.operators.encoding import FeatureLayout
from emptychair.operators.evaluation import as_predictions, confusion_and_auc
from emptychair.operators.frames import (
    join_group_summary,
    create_local_table,
    union_by_name,
)
from emptychair.operators.splitting import holdout_set, holdout_unnumbered, train_set
from emptychair.plans.training_sets import (
    SPECIALTY_KEYS,
    filter_eligible_specialties,
    read_labels,
    read_specialty_vectors,
    read_split_vectors,
)
from emptychair.sources.predictions import write_predictions
from emptychair.sources.tables import store_parquet
from emptychair.workspace import materialise, output_folder, run_concurrently, store

_SCORED_SCHEMA = "row_id bigint, no_show int, prediction int, p1 double"
_PREDICTIONS_SCHEMA = "model_name string, row_id bigint, no_show int, prediction int, p0 double, p1 double"


def store_model(model: Model, levels: FeatureLayout, folder: str) -> Model:
    """Save a model with its feature layout and return the reloaded model."""
    spark = levels.table.sparkSession
    run_concurrently(
        spark,
        partial(save_model, model, f"{folder}/model"),
        partial(levels.save, f"{folder}/levels"),
    )
    return load_model(spark, f"{folder}/model")


def score_with_models(cases: DataFrame, models: dict[str, Model]) -> DataFrame:
    """Return the predicted class and class probabilities for each model and case."""
    empty_df = create_local_table(cases.sparkSession, [], _PREDICTIONS_SCHEMA)
    scored_dfs = [
        model.transform(cases).withColumn("model_name", lit(name))
        for name, model in models.items()
    ]
    return union_by_name(
        [
            empty_df,
            *[
                df.withColumn("p0", 1 - col("p1")).select(*empty_df.columns)
                for df in scored_dfs
            ],
        ]
    )


def train_and_score(
    spark: SparkSession,
    data_dir: str,
    family: Family,
    output_dir: str | None = None,
    details: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
    **settings: Any,
) -> DataFrame:
    """Fit a model of the given family on the training set, save it, and score the test set with the saved model.

    ``details`` lists extra model output columns to return. The result is empty if the training set is missing a class.
    """
    empty_df = create_local_table(
        spark, [], ", ".join([_SCORED_SCHEMA, *[f"{name} double" for name in details]])
    )
    cases, levels = read_split_vectors(spark, data_dir)
    with TrainingData(train_set(cases), levels.width) as train_data:
        model = family.fit(train_data, seed, **settings)
    if model is None:
        return empty_df
    saved_model = store_model(
        model, levels, output_folder(spark, f"model_{family.name}", output_dir)
    )
    return saved_model.transform(holdout_set(cases)).select(*empty_df.columns)


def model_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the majority class with class priors as probabilities, as the baseline every model must beat."""
    cases = holdout_unnumbered(read_labels(spark, data_dir))
    priors_df = train_set(cases).agg(
        avg(1 - col("no_show")).alias("p0"), avg("no_show").alias("p1")
    )
    scored_df = join_group_summary(holdout_set(cases), priors_df, []).filter(
        col("p1").isNotNull()
    )
    return scored_df.select(
        "row_id", "no_show", expr("int(p1 > p0)").alias("prediction"), "p0", "p1"
    )


def model_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings: Any
) -> DataFrame:
    """Predict no-shows with a class-balanced logistic regression with regularisation strength ``1 / c``."""
    return train_and_score(spark, data_dir, families.LOGISTIC, output_dir, **settings)


def model_svm_linear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings: Any
) -> DataFrame:
    """Predict no-shows with a class-balanced linear SVM with probability estimates."""
    return train_and_score(
        spark, data_dir, families.SVM_LINEAR, output_dir, details=["margin"], **settings
    )


def model_svm_rbf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings: Any
) -> DataFrame:
    """Predict no-shows with a class-balanced SVM using an RBF kernel approximation."""
    return train_and_score(
        spark, data_dir, families.SVM_RBF, output_dir, details=["margin"], **settings
    )


def model_mlp(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings: Any
) -> DataFrame:
    """Predict no-shows with a small multilayer perceptron; ``hidden`` sets the hidden layer sizes."""
    return train_and_score(spark, data_dir, families.MLP, output_dir, **settings)


def model_random_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings: Any
) -> DataFrame:
    """Predict no-shows with a random forest using balanced class weights."""
    return train_and_score(
        spark, data_dir, families.RANDOM_FOREST, output_dir, **settings
    )


def model_balanced_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings: Any
) -> DataFrame:
    """Predict no-shows with a random forest that fits each tree on a separate class-balanced sample."""
    return train_and_score(
        spark, data_dir, families.BALANCED_FOREST, output_dir, **settings
    )


def model_balanced_bagging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings: Any
) -> DataFrame:
    """Predict no-shows by bagging a few fully grown trees, each fitted on a class-balanced bootstrap sample."""
    return train_and_score(
        spark, data_dir, families.BALANCED_BAGGING, output_dir, **settings
    )


def model_adaboost(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings: Any
) -> DataFrame:
    """Predict no-shows with AdaBoost, using a weighted vote of decision stumps."""
    return train_and_score(
        spark,
        data_dir,
        families.ADABOOST,
        output_dir,
        details=["vote_share"],
        **settings,
    )


def model_rusboost(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings: Any
) -> DataFrame:
    """Predict no-shows with RUSBoost, which undersamples the majority class in each boosting round."""
    return train_and_score(spark, data_dir, families.RUSBOOST, output_dir, **settings)


def model_easy_ensemble(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings: Any
) -> DataFrame:
    """Predict no-shows with EasyEnsemble, which averages boosted models fitted on separate balanced samples."""
    return train_and_score(
        spark, data_dir, families.EASY_ENSEMBLE, output_dir, **settings
    )


def model_gradient_boosting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings: Any
) -> DataFrame:
    """Predict no-shows with gradient-boosted trees, upweighting the no-show class."""
    return train_and_score(
        spark, data_dir, families.GRADIENT_BOOSTING, output_dir, **settings
    )


def adaboost_rounds(spark: SparkSession, data_dir: str, **settings: Any) -> DataFrame:
    """Return the split rule, error and estimator weight of each AdaBoost round for model inspection."""
    cases, levels = read_split_vectors(spark, data_dir)
    with TrainingData(train_set(cases), levels.width) as train_data:
        fit_spec, rounds = FitSpec({**families.ADABOOST.defaults, **settings}), []
        if train_data.class_sizes().all():
            [[rounds]] = boosting.grow_members(
                boosting.NEVER, train_data, [fit_spec], DEFAULT_SEED
            )
    rows = [(round_no, *stump) for round_no, stump in enumerate(rounds, 1)]
    schema = "round_no int, slot int, cut double, low_vote int, high_vote int, error double, alpha double"
    return create_local_table(spark, rows, schema)


def logistic_penalty_path(
    spark: SparkSession, data_dir: str, exponents: Sequence[int] = range(-5, 6)
) -> DataFrame:
    """Fit the logistic regularisation path over powers of ten for ``c`` and evaluate it on the test set."""
    cases, levels = read_split_vectors(spark, data_dir)
    with TrainingData(train_set(cases), levels.width) as train_data:
        models = families.LOGISTIC.fit_all(
            train_data, [FitSpec({"c": 10.0**exponent}) for exponent in exponents]
        )
    with TrainingData(holdout_set(cases), levels.width) as test_data:
        evaluation_df = materialise(
            confusion_and_auc(predict_all(test_data, models), ["model_no"])
        )
    rows = [
        (
            model_no,
            exponent,
            model.scorer.objective,
            np.linalg.norm(model.scorer.coefficients),
        )
        for model_no, (exponent, model) in enumerate(zip(exponents, models))
        if model is not None
    ]
    fits_df = create_local_table(
        spark,
        rows,
        "model_no int, log10_c int, objective double, coefficient_norm double",
    )
    test_metrics_df = evaluation_df.select(
        "model_no",
        col("roc_auc").alias("test_auc"),
        metric_column("cost_effectiveness").alias("test_cost_effectiveness"),
    )
    return fits_df.join(test_metrics_df, "model_no", "left").drop("model_no")


def batch_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Sequence[Family | str] = ("logistic", "adaboost", "baseline"),
) -> DataFrame:
    """Fit and save ``models``, score the test set with each reloaded model, and write the predictions."""
    folder = output_folder(spark, "batch_predict", output_dir)
    cases, levels = read_split_vectors(spark, data_dir)
    with TrainingData(train_set(cases), levels.width) as train_data:
        fitted_models = {
            family.name: family.fit(train_data)
            for family in families.resolve_families(models)
        }
    saved_models = {
        name: store_model(model, levels, f"{folder}/models/{name}")
        for name, model in fitted_models.items()
        if model is not None
    }
    predictions = store(score_with_models(holdout_set(cases), saved_models))
    write_predictions(as_predictions(predictions), f"{folder}/predictions")
    return predictions


def models_by_specialty(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, c: float = 1.0
) -> DataFrame:
    """Train one logistic model per specialty in shared passes and score each test case with its specialty's model.

    The models are saved as one Parquet row per specialty. Specialties that are too small are reported and skipped.
    """
    folder = output_folder(spark, "models_by_specialty", output_dir)
    all_cases, levels = read_specialty_vectors(spark, data_dir)
    cases = filter_eligible_specialties(all_cases, folder)
    models_df = fit_logistic_per_group(
        train_set(cases), *SPECIALTY_KEYS, levels.width, c
    )
    saved_models_df, _ = run_concurrently(
        spark,
        partial(store_parquet, models_df, f"{folder}/models"),
        partial(levels.save, f"{folder}/levels"),
    )
    p1 = 1 / (1 + exp(-dot(col("coefficients")) - col("intercept")))
    scored_df = join_group_summary(
        holdout_set(cases), saved_models_df, SPECIALTY_KEYS
    ).withColumn("p1", p1)
    return scored_df.select(
        "row_id",
        *SPECIALTY_KEYS,
        "no_show",
        expr("int(p1 > 0.5)").alias("prediction"),
        "p1",
    )
