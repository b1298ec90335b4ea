"""Jobs that split and train on any wide feature CSV, including externally produced ones."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    expr,
    get,
    lit,
    transform,
    when,
)

from emptychair.functions.draws import DEFAULT_SEED
from emptychair.functions.literals import constant_array
from emptychair.functions.text import partition_dir_name, name_key
from emptychair.functions.vectors import VECTOR_COLUMNS
from emptychair.ml.data import TrainingData
from emptychair.ml.families import Family, resolve_families
from emptychair.ml.models import load_model, save_model
from emptychair.operators.encoding import infer_one_hot_ranges
from emptychair.operators.evaluation import as_predictions
from emptychair.operators.frames import columns_matching
from emptychair.operators.resampling import resampler_named
from emptychair.operators.splitting import holdout, holdout_set, train_set
from emptychair.plans.features import publish_site_features
from emptychair.sites import REFERRAL, Site
from emptychair.sources.feature_tables import FeatureTable
from emptychair.sources.files import write_json
from emptychair.sources.predictions import write_predictions
from emptychair.sources.tables import write_csv
from emptychair.workspace import output_folder, run_concurrently, store

CHRONOLOGICAL_KEYS = {"appt_date": "date", "row_id": "bigint", "history_no_show": "int"}


def _specialty_levels(table: FeatureTable, pattern: str) -> dict[int, str]:
    """Map the index of each feature whose name matches ``pattern`` to that name with the match removed."""
    feature_names = table.plain_features
    matches = set(columns_matching(feature_names, pattern))
    return {
        index: re.sub(pattern, "", name, count=1)
        for index, name in enumerate(feature_names)
        if name in matches
    }


def _argmax_level(levels: Mapping[int, str]) -> Column:
    """Return the level with the largest feature value (the first on ties), or an empty string if there are none."""
    values = transform(
        constant_array(levels, "int"),
        lambda index: coalesce(
            get("amounts", array_position("slots", index).cast("int") - 1), lit(0.0)
        ),
    )
    argmax = array_position(values, array_max(values)).cast("int") - 1
    return coalesce(get(constant_array(levels.values(), "string"), argmax), lit(""))


def _write_rebalanced(
    table: FeatureTable, train: DataFrame, resampler: str, seed: int, path: str
) -> None:
    """Resample and write the training set. Each synthetic row inherits the keys of its source case."""
    vectors = train.select("row_id", "no_show", *VECTOR_COLUMNS)
    rebalanced = resampler_named(resampler)(
        vectors, infer_one_hot_ranges(vectors), seed=seed
    )
    table.write(
        rebalanced.join(train.select("row_id", *table.key_columns), "row_id"), path
    )


def _write_specialties(
    table: FeatureTable, cases: DataFrame, slots: Sequence[int], folder: str
) -> None:
    assigned = cases.filter("split IS NOT NULL").withColumn(
        "specialty_set", partition_dir_name(col("specialty_key"))
    )
    repartitioned = assigned.withColumnRenamed("split", "split_set").hint(
        "rebalance", "specialty_set", "split_set"
    )
    table.write(
        repartitioned, f"{folder}/specialties", slots, ["specialty_set", "split_set"]
    )
    write_csv(
        cases.filter("split IS NULL").select("specialty_key"),
        f"{folder}/skipped_specialties",
    )


def _fit_and_score(
    table: FeatureTable, cases: DataFrame, family: Family, folder: str, **settings: Any
) -> DataFrame:
    """Write the train and test sets, fit on the train files, and score the test files with the saved model."""
    spark = cases.sparkSession
    train_path = f"{folder}/train"
    test_path = f"{folder}/test"
    output_table, _ = run_concurrently(
        spark,
        partial(table.write, train_set(cases), train_path),
        partial(table.write, holdout_set(cases), test_path),
    )
    with TrainingData(
        store(output_table.read(spark, train_path)),
        len(output_table.features),
        output_table.key_columns,
    ) as data:
        model = family.fit(data, **settings)
    if model is None:
        return cases.limit(0).selectExpr(
            *table.key_columns, "int(NULL) AS prediction", "double(NULL) AS p1"
        )
    save_model(model, f"{folder}/model")
    write_json(spark, f"{folder}/model_features.json", output_table.features)
    scored = store(
        load_model(spark, f"{folder}/model")
        .transform(output_table.read(spark, test_path))
        .drop(*VECTOR_COLUMNS)
    )
    write_predictions(
        as_predictions(scored.withColumn("p0", 1 - col("p1"))),
        f"{folder}/predictions",
        [],
    )
    return scored.select(*table.key_columns, "prediction", "p1")


def split_and_train(
    spark: SparkSession,
    path: str,
    folder: str,
    label: str,
    keys: Mapping[str, str],
    specialty_pattern: str = "^specialty_",
    resampler: str = "smote",
    family: Family | str = "logistic",
    seed: int = DEFAULT_SEED,
    **settings: Any,
) -> DataFrame:
    """Split the CSV at ``path`` into ``train``, ``test``, ``rebalanced`` and ``specialties``, then train and predict.

    ``keys`` maps column names to types for the composite key that identifies and orders rows; no key may be null.
    Columns matching ``specialty_pattern`` are the specialty indicators. Each dataset is a CSV with the keys, the
    ``label`` and the named features. The model is fitted on the training set without resampling; fitting is skipped
    if that set has only one class.

    Returns each row's keys, ``no_show``, overall and per-specialty splits, ``specialty_key`` and, for test rows, scores.
    """
    (family,), table = resolve_families([family]), FeatureTable.at(
        spark, path, label, keys
    )
    levels = _specialty_levels(table, specialty_pattern)
    df = store(table.read(spark, path)).withColumn(
        "specialty_key", name_key(_argmax_level(levels))
    )
    cases = holdout(df, table.key_columns).withColumnRenamed("seq", "row_id")
    by_specialty = holdout(
        cases.withColumnRenamed("split", "whole_split"), ["row_id"], ["specialty_key"]
    )
    by_specialty = by_specialty.withColumn(
        "split", when(col("group_size") > 1, col("split"))
    )
    scored, *_ = run_concurrently(
        spark,
        partial(_fit_and_score, table, cases, family, folder, seed=seed, **settings),
        partial(
            _write_rebalanced,
            table,
            train_set(cases),
            resampler,
            seed,
            f"{folder}/rebalanced",
        ),
        partial(_write_specialties, table, by_specialty, list(levels), folder),
    )
    return by_specialty.join(scored, table.key_columns, "left").select(
        *[col(column).alias(name) for column, name in zip(table.key_columns, keys)],
        *map(
            expr,
            [
                "no_show",
                "whole_split AS split",
                "specialty_key",
                "split AS specialty_split",
            ],
        ),
        *scored.drop(*table.key_columns).columns,
    )


def train_from_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
    label: str = "no_show",
    keys: Mapping[str, str] = CHRONOLOGICAL_KEYS,
    site: Site = REFERRAL,
    **options: Any,
) -> DataFrame:
    """Split a wide feature CSV into train, test, rebalanced and per-specialty files, then train and predict from them.

    ``table`` names the CSV inside ``data_dir``. If omitted, the feature table for ``site`` is built first, and both
    it and its splits are gzip-compressed. ``options`` are passed to :func:`split_and_train`.
    """
    folder = output_folder(spark, "train_from_feature_table", output_dir)
    if table is not None:
        return split_and_train(
            spark, f"{data_dir}/{table}", folder, label, keys, **options
        )
    publish_site_features(spark, data_dir, site, folder, keep=list(keys), gzip=True)
    return split_and_train(
        spark, f"{folder}/features", folder, "no_show", keys, **options
    ).drop("appt_date")
