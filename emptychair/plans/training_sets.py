"""Jobs that split the regional cases into train and test sets, and rebalance the training set."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    least,
    lit,
    when,
)

from emptychair.functions.draws import DEFAULT_SEED
from emptychair.functions.text import partition_dir_name, name_key
from emptychair.operators import resampling, splitting
from emptychair.operators.encoding import FeatureLayout, with_vector
from emptychair.operators.frames import join_group_summary, union_by_name
from emptychair.operators.neighbours import nearest_neighbours
from emptychair.operators.splitting import train_set
from emptychair.plans.consolidation import read_labelled
from emptychair.plans.features import read_cohort, read_matrix
from emptychair.sources.files import report_counts
from emptychair.sources.tables import overwrite_writer, write_csv
from emptychair.workspace import (
    keeps_only_result,
    materialise,
    output_folder,
    run_concurrently,
    store,
)

SPECIALTY_KEYS = ("specialty_key",)
REBALANCED = "rebalanced"

# Minimum training cases per class required to oversample a specialty or train a separate model for it.
MIN_CLASS_SIZE = resampling.SMOTE_NEIGHBOURS + 1

_CASE_COLUMNS = ("row_id", "appt_date", "no_show")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the regional cases' IDs, dates and labels, skipping the history features they do not depend on."""
    return store(read_cohort(spark, data_dir).select(*_CASE_COLUMNS))


def read_split_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, FeatureLayout]:
    """Return leakage-free labelled feature vectors with their train/test split, and the feature layout."""
    matrix, levels = read_matrix(spark, data_dir)
    return with_vector(splitting.holdout_unnumbered(matrix)), levels


def read_specialty_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, FeatureLayout]:
    """Like :func:`read_split_vectors`, but split within each ``specialty_key`` and without specialty indicators."""
    matrix, levels = read_matrix(spark, data_dir)
    keyed_df = levels.take_out(matrix, "specialty", name_key).withColumnRenamed(
        "specialty", "specialty_key"
    )
    return with_vector(splitting.holdout(keyed_df, by=SPECIALTY_KEYS)), levels


def filter_eligible_specialties(cases: DataFrame, folder: str) -> DataFrame:
    """Filter to specialties with enough training cases in both classes, and report skipped ones in ``folder``."""
    train_labels = cases.withColumn(
        "no_show", when(col("split") == splitting.TRAIN, col("no_show"))
    )
    class_counts = materialise(
        train_labels.groupBy(*SPECIALTY_KEYS).agg(*splitting.class_counts())
    )
    is_eligible = least("n_attended", "n_no_shows") >= MIN_CLASS_SIZE
    write_csv(class_counts.filter(~is_eligible), f"{folder}/skipped_specialties")
    return (
        join_group_summary(cases, class_counts, SPECIALTY_KEYS)
        .filter(is_eligible)
        .select(*cases.columns)
    )


def write_sets(
    cases: DataFrame, rebalanced: DataFrame | None, levels: FeatureLayout, folder: str
) -> None:
    """Save the feature layout and write the labelled vectors as Parquet, partitioned by split.

    If ``cases`` has a ``specialty_key`` column, the output is partitioned by specialty and then by split.
    """
    splits_df = cases.drop("appt_date", "group_size")
    if rebalanced is not None:
        splits_df = union_by_name(
            [splits_df, rebalanced.withColumn("split", lit(REBALANCED))]
        )
    partition_cols = ["split"]
    if "specialty_key" in cases.columns:
        partition_cols = ["specialty", "split"]
        splits_df = splits_df.withColumn(
            "specialty", partition_dir_name(col("specialty_key"))
        ).hint("rebalance", *partition_cols)
    run_concurrently(
        cases.sparkSession,
        partial(overwrite_writer(splits_df, partition_cols).parquet, f"{folder}/sets"),
        partial(levels.save, f"{folder}/levels"),
    )


def publish_rebalanced(
    cases: DataFrame,
    levels: FeatureLayout,
    resampler: Callable[..., DataFrame],
    folder: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Resample the training split, per specialty if present, and write the train, test and rebalanced sets."""
    group_cols = [column for column in SPECIALTY_KEYS if column in cases.columns]
    train_df = train_set(cases).drop("appt_date", "group_size", "split")
    rebalanced = keeps_only_result(resampler)(
        train_df, levels.spans.values(), group_cols, seed
    )
    write_sets(cases, rebalanced, levels, folder)
    return rebalanced


def training_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hold out the latest 33% of cases for testing and write both splits as one-hot CSV with the feature layout."""
    matrix, levels = read_matrix(spark, data_dir)
    cases = splitting.holdout(matrix)
    folder = output_folder(spark, "training_sets", output_dir)
    write_csv(
        levels.widen(cases, ["split", "row_id", "no_show"]),
        f"{folder}/sets",
        folders=["split"],
    )
    levels.save(f"{folder}/levels")
    return cases.select(*_CASE_COLUMNS, "seq", "split")


def training_sets_smote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the cases and balance the training set by oversampling the minority class with SMOTE."""
    folder = output_folder(spark, "training_sets_smote", output_dir)
    return publish_rebalanced(
        *read_split_vectors(spark, data_dir), resampling.smote, folder, seed
    )


def training_sets_undersampled(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the cases and balance the training set by randomly undersampling the majority class."""
    folder = output_folder(spark, "training_sets_undersampled", output_dir)
    matrix, levels = read_matrix(spark, data_dir)
    rebalanced = publish_rebalanced(
        with_vector(splitting.holdout(matrix)),
        levels,
        resampling.undersample,
        folder,
        seed,
    )
    return rebalanced.select("row_id", "seq", "no_show")


def training_sets_near_miss(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the cases and apply NearMiss to the training set, keeping majority cases nearest the minority class."""
    folder = output_folder(spark, "training_sets_near_miss", output_dir)
    rebalanced = publish_rebalanced(
        *read_split_vectors(spark, data_dir), resampling.near_miss, folder
    )
    return rebalanced.select("row_id", "no_show", "mean_distance")


def training_sets_smote_enn(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Apply SMOTE-ENN: oversample the training set, then write only rows whose nearest neighbours share their class.

    Returns all rows of the oversampled set with a ``kept`` flag.
    """
    folder = output_folder(spark, "training_sets_smote_enn", output_dir)
    cases, levels = read_split_vectors(spark, data_dir)
    flagged_df = resampling.smote_and_mark(
        train_set(cases), levels.spans.values(), seed=seed
    )
    write_sets(cases, flagged_df.filter("kept").drop("kept"), levels, folder)
    class_counts = (
        flagged_df.groupBy("no_show")
        .agg(count("*"), count_if("kept"))
        .orderBy("no_show")
        .collect()
    )
    report = {
        f"class_{label}": {"oversampled": before, "kept": after}
        for label, before, after in class_counts
    }
    report_counts(spark, f"{folder}/class_sizes.json", report)
    return flagged_df


def training_sets_by_specialty(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write train and test sets per normalised specialty name, skipping specialties with only one case."""
    folder = output_folder(spark, "training_sets_by_specialty", output_dir)
    cases, levels = read_specialty_vectors(spark, data_dir)
    splittable_df = cases.filter("group_size > 1")
    run_concurrently(
        spark,
        partial(write_sets, splittable_df, None, levels, folder),
        partial(
            write_csv,
            cases.filter("group_size = 1").select(*SPECIALTY_KEYS, "row_id"),
            f"{folder}/skipped_specialties",
        ),
    )
    return splittable_df.select("row_id", *SPECIALTY_KEYS, "no_show", "seq", "split")


def training_sets_by_specialty_smote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Balance each specialty's training set independently with SMOTE, skipping small specialties."""
    folder = output_folder(spark, "training_sets_by_specialty_smote", output_dir)
    cases, levels = read_specialty_vectors(spark, data_dir)
    return publish_rebalanced(
        filter_eligible_specialties(cases, folder),
        levels,
        resampling.smote,
        folder,
        seed,
    )


def specialty_class_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts per site and normalised specialty to show which have enough no-shows to model separately."""
    labelled_df = read_labelled(spark, data_dir).filter(col("no_show").isNotNull())
    patient_counts = labelled_df.groupBy("site", "specialty", "patient_id").agg(
        *splitting.class_counts()
    )
    specialty_counts = patient_counts.groupBy(
        "site", name_key(col("specialty")).alias("specialty_key")
    ).agg(
        count_distinct("specialty").alias("n_spellings"),
        count_distinct("patient_id").alias("n_patients"),
        F.sum("n_attended").alias("n_attended"),
        F.sum("n_no_shows").alias("n_no_shows"),
    )
    no_show_rate = expr("n_no_shows / (n_attended + n_no_shows)").alias("no_show_rate")
    return specialty_counts.select("*", no_show_rate, *splitting.balanced_weights())


def bootstrap_sample(
    spark: SparkSession,
    data_dir: str,
    draws: int = splitting.TUNING_SAMPLE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample the training set with replacement for hyperparameter tuning."""
    sample = splitting.sample_with_replacement(
        train_set(splitting.holdout(read_labels(spark, data_dir))), draws, seed
    )
    return sample.select("draw_no", "row_id", "seq", "no_show")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training cases to contiguous stratified folds: 3 for hyperparameter search, 10 for cross-validation."""
    fold_counts = {"fold_3": 3, "fold_10": 10}
    train_df = train_set(
        splitting.holdout_unnumbered(read_labels(spark, data_dir))
    ).select(*_CASE_COLUMNS)
    return splitting.assign_stratified_folds(train_df, fold_counts).drop("appt_date")


def no_show_neighbours(
    spark: SparkSession, data_dir: str, k: int = resampling.SMOTE_NEIGHBOURS
) -> DataFrame:
    """Find the exact k-nearest neighbours among the training no-shows within each specialty."""
    cases, levels = read_specialty_vectors(spark, data_dir)
    knn_df = nearest_neighbours(
        train_set(cases).filter("no_show = 1"), k, levels.spans.values(), SPECIALTY_KEYS
    )
    return knn_df.selectExpr(
        "row_id", *SPECIALTY_KEYS, "posexplode(neighbours) AS (place, entry)"
    ).selectExpr(
        "row_id",
        "place + 1 AS neighbour_no",
        *SPECIALTY_KEYS,
        "entry.neighbour_id",
        "entry.rounded AS squared_distance",
    )


def neighbours_approx(
    spark: SparkSession, data_dir: str, k: int = resampling.SMOTE_NEIGHBOURS
) -> DataFrame:
    """Find each training case's k-nearest neighbours without an all-pairs comparison, and flag same-class pairs."""
    cases, levels = read_split_vectors(spark, data_dir)
    knn_df = nearest_neighbours(train_set(cases), k, levels.spans.values())
    sort_expr = "sort_array(arrays_zip(neighbours.squared_distance, neighbours.neighbour_id, neighbours.no_show))"
    return knn_df.selectExpr(
        "row_id", "no_show", f"posexplode({sort_expr}) AS (place, entry)"
    ).selectExpr(
        "row_id",
        "place + 1 AS neighbour_no",
        "entry.neighbour_id",
        "sqrt(entry.squared_distance) AS distance",
        "entry.no_show = no_show AS same_class",
    )
