"""Confusion counts and exact AUC, computed for any number of models, folds or specialties at once.

Predictions have the columns ``truth``, ``predicted`` and ``p1``; ``by`` lists the grouping columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, count, desc, explode, expr, inline, sequence

from emptychair.functions.metrics import (
    CONFUSION_COUNTS,
    classification_report_entries,
    metric_columns,
)
from emptychair.operators.ordering import (
    BUCKET_COLUMN,
    assign_range_buckets,
    repartition_by_bucket,
    ntile_index,
    sum_preceding,
    with_prefix_sums,
)
from emptychair.workspace import materialise

CLASS_COUNT_COLUMNS = ("positives", "negatives")
FOLD_METRICS = (
    "accuracy",
    "f1_weighted",
    "precision_weighted",
    "recall_weighted",
    "roc_auc",
    "f2",
    "cost_effectiveness",
    "geometric_mean",
)


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep predictions with binary true and predicted labels and a probability in [0, 1]."""
    return predictions.filter(
        "truth IN (0, 1) AND predicted IN (0, 1) AND p1 >= 0 AND p1 <= 1"
    )


def as_predictions(scored_df: DataFrame) -> DataFrame:
    """Rename the label and prediction columns of scored cases to match the evaluation schema."""
    return scored_df.withColumnsRenamed({"no_show": "truth", "prediction": "predicted"})


def apply_threshold(
    predictions: DataFrame, threshold: float | Column | None
) -> DataFrame:
    """Predict a no-show where ``p1 >= threshold``. If ``threshold`` is None, keep the model's predicted labels."""
    if threshold is None:
        return predictions
    return predictions.withColumn("predicted", (col("p1") >= threshold).cast("int"))


def compute_confusion_counts(
    predictions: DataFrame, by: Sequence[str | Column], rows: str = "1"
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group. ``rows`` is a SQL expression for each row's frequency weight."""
    label_pairs = dict(zip(CONFUSION_COUNTS, [(1, 1), (0, 1), (1, 0), (0, 0)]))
    return predictions.groupBy(*by).agg(
        *[
            expr(
                f"sum(IF(truth = {truth} AND predicted = {predicted}, {rows}, 0)) AS {name}"
            )
            for name, (truth, predicted) in label_pairs.items()
        ]
    )


def descending_score_window(by: Sequence[str]) -> WindowSpec:
    """Return a window over each group and bucket of :func:`rank_scores`, ordered by descending score."""
    return Window.partitionBy(*by, BUCKET_COLUMN).orderBy(desc("p1"))


def rank_scores(
    predictions: DataFrame, by: Sequence[str], rows: str = "1"
) -> DataFrame:
    """Compute confusion counts, ``positives`` and ``negatives`` per group and distinct score, in range buckets.

    ``positives_above`` and ``negatives_above`` count the predictions with a higher score in the same bucket.
    """
    score_counts = compute_confusion_counts(predictions, [*by, "p1"], rows)
    score_counts = score_counts.selectExpr(
        "*", "tp + fn AS positives", "fp + tn AS negatives"
    )
    counts_above = {
        f"{name}_above": sum_preceding(name, descending_score_window(by))
        for name in CLASS_COUNT_COLUMNS
    }
    return repartition_by_bucket(
        assign_range_buckets(score_counts, by, [desc("p1")])
    ).withColumns(counts_above)


def auc_from_ranked_scores(ranked_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts and ``roc_auc`` per group from the output of :func:`rank_scores`.

    AUC is the fraction of positive-negative pairs that are concordant, with ties counting as half. Pairs within
    a bucket are counted by that bucket's task; cross-bucket pairs are derived from the bucket totals.
    """
    sum_exprs = [
        expr(f"sum({name}) AS {name}")
        for name in (*CONFUSION_COUNTS, *CLASS_COUNT_COLUMNS)
    ]
    within_bucket_pairs = expr(
        "sum(negatives * (positives_above + positives / 2)) AS pairs"
    )
    bucket_totals = ranked_df.groupBy(*by, BUCKET_COLUMN).agg(
        *sum_exprs, within_bucket_pairs
    )
    cumulative_df = bucket_totals.withColumn(
        "positives_above",
        sum_preceding("positives", Window.partitionBy(*by).orderBy(BUCKET_COLUMN)),
    )
    auc_sql = "try_divide(sum(pairs + double(negatives) * positives_above), double(sum(positives)) * sum(negatives))"
    return cumulative_df.groupBy(*by).agg(*sum_exprs, expr(auc_sql).alias("roc_auc"))


def confusion_and_auc(
    predictions: DataFrame, by: Sequence[str], rows: str = "1"
) -> DataFrame:
    """Compute confusion counts, class sizes and exact ROC AUC per group in a single scan."""
    return auc_from_ranked_scores(rank_scores(predictions, by, rows), by)


def classification_report(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Expand confusion ``counts`` to four rows per group: one per class, the macro average and the weighted average."""
    return counts.select(
        *by, inline(classification_report_entries()), *metric_columns("accuracy")
    )


def fold_metric_columns() -> list[Column]:
    """Return the eight metrics used to compare folds, as columns over the output of :func:`confusion_and_auc`."""
    return [
        col(name) if name == "roc_auc" else metric_columns(name)[0]
        for name in FOLD_METRICS
    ]


def assign_prediction_folds(
    predictions: DataFrame, by: Sequence[str], order: Sequence[str], num_folds: int
) -> DataFrame:
    """Split each group into ``num_folds`` stratified folds, contiguous in ``order``, adding ``fold`` and ``n_rows``.

    Identical predictions are collapsed into one row with a count, which is split if it spans a fold boundary.
    """
    stratum_keys = [*by, "truth"]
    counts_df = predictions.groupBy(*stratum_keys, *order).agg(
        count("*").alias("copies")
    )
    bucketed_df = materialise(assign_range_buckets(counts_df, stratum_keys, order))
    cumulative_df = with_prefix_sums(
        bucketed_df, stratum_keys, order, {"before": col("copies")}
    ).withColumnRenamed("before_total", "size")

    def fold_offset_sql(fold: str) -> str:
        return f"{fold} * (size div {num_folds}) + least({fold}, size % {num_folds})"

    spanned_folds = sequence(
        ntile_index("before + 1", "size", num_folds),
        ntile_index("before + copies", "size", num_folds),
    )
    overlap_sql = f"least(before + copies, {fold_offset_sql('(fold + 1)')}) - greatest(before, {fold_offset_sql('fold')})"
    return cumulative_df.withColumn("fold", explode(spanned_folds)).select(
        *stratum_keys, *order, "fold", expr(overlap_sql).alias("n_rows")
    )
