"""Exact ROC curves, and an approximate AUC that avoids sorting the predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    isnull,
    lead,
    lit,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    when,
)

from emptychair.functions.literals import constant_array
from emptychair.operators.evaluation import (
    CLASS_COUNT_COLUMNS,
    descending_score_window,
    rank_scores,
)
from emptychair.operators.frames import join_group_summary
from emptychair.operators.ordering import BUCKET_COLUMN, sum_preceding
from emptychair.workspace import materialise

# With 2**7 quantiles at a relative rank error of 1/2000, each interval between them holds under 1% of the rows.
_BISECTION_STEPS = 7
_QUANTILE_ACCURACY = 2_000


def compute_curve_steps(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Materialise ``evaluation.rank_scores`` with the curve shape flags that can be computed within each bucket.

    ``turns`` flags a score whose step differs from the next one. ``head`` and ``tail`` flag a bucket's first and
    last rows; the step after ``tail`` is outside the bucket's window.
    """
    step = struct(*CLASS_COUNT_COLUMNS)
    bucket_window = descending_score_window(by)
    steps = rank_scores(predictions, by).withColumns(
        {
            "head": row_number().over(bucket_window) == 1,
            "next_step": lead(step).over(bucket_window),
        }
    )
    flagged_steps = steps.withColumns(
        {
            "tail": isnull("next_step"),
            "turns": when(step != col("next_step"), 1).otherwise(0),
        }
    )
    return materialise(
        flagged_steps.drop("next_step").withColumn(
            "turns_above", sum_preceding("turns", bucket_window)
        )
    )


def _compute_bucket_boundaries(steps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute per-bucket offsets and curve totals, and flag boundary rows that are curve points not marked by ``turns``."""
    bucket_stats = steps.groupBy(*by, BUCKET_COLUMN).agg(
        *[expr(f"sum({name}) AS {name}") for name in (*CLASS_COUNT_COLUMNS, "turns")],
        *[
            expr(f"max({name}) FILTER (WHERE {boundary}) AS {boundary}_{name}")
            for boundary in ("head", "tail")
            for name in CLASS_COUNT_COLUMNS
        ],
        expr("max(turns) FILTER (WHERE head AND NOT tail) AS head_turns"),
    )
    group_window = Window.partitionBy(*by)
    ordered_window = group_window.orderBy(BUCKET_COLUMN)
    head_step, tail_step = (
        array(f"{boundary}_positives", f"{boundary}_negatives")
        for boundary in ("head", "tail")
    )
    flagged_buckets = bucket_stats.withColumns(
        {
            "opens": row_number().over(ordered_window) == 1,
            "tail_point": ~tail_step.eqNullSafe(lead(head_step).over(ordered_window)),
        }
    ).withColumn(
        "head_point", expr("opens AND NOT coalesce(head_turns = 1, tail_point)")
    )
    return flagged_buckets.select(
        *by,
        BUCKET_COLUMN,
        "opens",
        "head_point",
        "tail_point",
        sum_preceding(
            expr("turns + int(head_point) + int(tail_point)"), ordered_window
        ).alias("earlier_points"),
        *[
            sum_preceding(name, ordered_window).alias(f"earlier_{name}")
            for name in CLASS_COUNT_COLUMNS
        ],
        *[
            F.sum(name).over(group_window).alias(f"all_{name}")
            for name in CLASS_COUNT_COLUMNS
        ],
    )


def roc_points(steps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build each group's ROC curve from :func:`compute_curve_steps`: origin, first and last score, and every step change."""
    origin_sql = "struct(0L AS point_no, double(NULL) AS threshold, 0L AS tp, 0L AS fp)"
    point_sql = """struct(
        earlier_points + int(head_point) + turns_above + turns + int(tail AND tail_point) AS point_no,
        p1 AS threshold,
        earlier_positives + positives_above + positives AS tp,
        earlier_negatives + negatives_above + negatives AS fp
    )"""
    vertices = join_group_summary(
        steps, _compute_bucket_boundaries(steps, by), [*by, BUCKET_COLUMN]
    ).filter("turns = 1 OR head AND opens OR tail AND tail_point")
    points = vertices.selectExpr(
        *by,
        "all_positives",
        "all_negatives",
        f"inline(IF(head AND opens, array({origin_sql}, {point_sql}), array({point_sql})))",
    )
    rates = {
        "tpr": try_divide("tp", "all_positives"),
        "fpr": try_divide("fp", "all_negatives"),
    }
    return points.withColumns(rates).drop("all_positives", "all_negatives")


def approximate_auc(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate ``auc`` per group in two aggregations, with guaranteed bounds at most 0.01 apart.

    Scores are binned at quantiles of the positive class, with a separate bin for each exact quantile value.
    Cross-bin pairs and ties at a quantile are counted exactly. Only pairs within an interval between two
    quantiles have unknown order, and no interval holds more than 1% of the positives.
    """
    probabilities = constant_array(
        [(index + 1) / 2**_BISECTION_STEPS for index in range(2**_BISECTION_STEPS - 1)],
        "double",
    )
    quantiles = percentile_approx(
        when(col("truth") == 1, col("p1")), probabilities, _QUANTILE_ACCURACY
    )
    bin_edges = predictions.groupBy(*by).agg(quantiles.alias("cuts"))

    binned_df = join_group_summary(
        predictions.select(*by, "truth", "p1"), bin_edges, by
    ).withColumn("below", lit(0))
    for stride in (2**exponent for exponent in reversed(range(_BISECTION_STEPS))):
        binned_df = binned_df.withColumn(
            "below",
            expr(f"below + IF(get(cuts, below + {stride - 1}) < p1, {stride}, 0)"),
        )
    bin_counts = binned_df.groupBy(
        *by, "below", expr("get(cuts, below) <=> p1").alias("tied")
    ).agg(F.sum("truth").alias("positives"), F.sum(1 - col("truth")).alias("negatives"))

    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    pair_counts = bin_counts.selectExpr(
        "*",
        f"positives * (sum(negatives) OVER ({partition_clause} ORDER BY below, tied) - negatives / 2) AS ordered",
        "IF(tied, 0D, positives * (negatives / 2)) AS doubt",
    )
    numerators = {
        "auc": "ordered",
        "auc_low": "ordered - doubt",
        "auc_high": "ordered + doubt",
    }
    total_pairs_sql = "double(sum(positives)) * sum(negatives)"
    return pair_counts.groupBy(*by).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        *[
            expr(f"try_divide(sum({numerator}), {total_pairs_sql})").alias(name)
            for name, numerator in numerators.items()
        ],
    )
