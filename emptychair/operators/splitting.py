"""Holdout sets, folds and bootstrap samples, all independent of the input's physical order and partitioning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, shiftright, try_divide, when

from emptychair.functions.draws import DEFAULT_SEED, choice
from emptychair.operators.frames import broadcast_if_small
from emptychair.operators.ordering import number_rows, ntile_index

TRAIN, TEST = "train", "test"
TEST_PERCENT = 33
TUNING_SAMPLE = 30_000
CHRONOLOGICAL_ORDER = ("appt_date", "row_id")

# Each counting pass narrows the id range by this many bits, so it collects at most 65,537 rows.
_RADIX_BITS = 16


def holdout(
    cases: DataFrame,
    order: Sequence[str] = CHRONOLOGICAL_ORDER,
    by: Sequence[str] = (),
    test_percent: int = TEST_PERCENT,
) -> DataFrame:
    """Add ``seq``, ``group_size`` and ``split``: the last ``test_percent`` of each group, rounded up, is the test set.

    Testing on the latest cases estimates how a model would perform on future appointments.
    """
    train_size = expr(f"group_size - (group_size * {int(test_percent)} + 99) div 100")
    return number_rows(cases, order, by).withColumn(
        "split", when(col("seq") <= train_size, TRAIN).otherwise(TEST)
    )


def _collect_latest_buckets(cases: DataFrame, low_bits: int) -> list[Row]:
    """Bucket cases by date and ``row_id`` without its ``low_bits``, and collect the id ranges and sizes, latest first."""
    buckets = cases.groupBy("appt_date", shiftright("row_id", low_bits)).agg(
        F.min("row_id").alias("first_id"),
        F.max("row_id").alias("last_id"),
        count("*").alias("size"),
    )
    return sorted(
        buckets.select("appt_date", "first_id", "last_id", "size").collect(),
        reverse=True,
    )


def holdout_unnumbered(cases: DataFrame, test_percent: int = TEST_PERCENT) -> DataFrame:
    """Add the chronological ``split`` of :func:`holdout` to materialised cases, omitting ``seq`` to avoid a sort.

    The first test case is found by radix selection: count per day, then over narrowing ranges of that day's unique ids.
    """
    buckets = _collect_latest_buckets(cases, low_bits=63)
    remaining = (sum(bucket.size for bucket in buckets) * test_percent + 99) // 100
    is_test = lit(False)
    while remaining:
        for bucket in buckets:
            if bucket.size >= remaining:
                break
            remaining -= bucket.size
        from_bucket_start = (col("appt_date") == bucket.appt_date) & (
            col("row_id") >= bucket.first_id
        )
        if bucket.size == remaining or bucket.first_id == bucket.last_id:
            is_test = from_bucket_start | (col("appt_date") > bucket.appt_date)
            break
        low_bits = max((bucket.last_id - bucket.first_id).bit_length() - _RADIX_BITS, 0)
        buckets = _collect_latest_buckets(
            cases.filter(from_bucket_start & (col("row_id") <= bucket.last_id)),
            low_bits,
        )
    return cases.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def train_set(cases: DataFrame) -> DataFrame:
    """Return the training cases from the output of :func:`holdout`."""
    return cases.filter(col("split") == TRAIN)


def holdout_set(cases: DataFrame) -> DataFrame:
    """Return the test cases from the output of :func:`holdout`."""
    return cases.filter(col("split") == TEST)


def assign_stratified_folds(
    cases: DataFrame,
    fold_counts: Mapping[str, int],
    order: Sequence[str] = CHRONOLOGICAL_ORDER,
) -> DataFrame:
    """Add a column per entry of ``fold_counts`` that splits each class, in ``order``, into that many contiguous folds."""
    numbered_df = number_rows(
        cases, order, by=["no_show"], number="_place", size="_class_size"
    )
    fold_columns = {
        name: ntile_index("_place", "_class_size", num_folds)
        for name, num_folds in fold_counts.items()
    }
    return numbered_df.withColumns(fold_columns).drop("_place", "_class_size")


def sample_with_replacement(
    cases: DataFrame, sample_size: int = TUNING_SAMPLE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``sample_size`` cases uniformly with replacement, numbered by ``draw_no``.

    Empty input gives an empty sample. ``seq`` must number the cases from 1 without gaps.
    """
    num_cases = cases.count()
    draws = cases.sparkSession.range(1, (sample_size if num_cases else 0) + 1).select(
        col("id").cast("int").alias("draw_no")
    )
    sampled_indices = draws.withColumn(
        "seq", choice(lit(max(num_cases, 1)), seed, "bootstrap", "draw_no")
    )
    return cases.join(broadcast_if_small(sampled_indices), "seq").select(
        "draw_no", *cases.columns
    )


def class_counts() -> list[Column]:
    """Return aggregates that count each class, as ``n_attended`` and ``n_no_shows``."""
    return [
        expr("count_if(no_show = 0) AS n_attended"),
        expr("count_if(no_show = 1) AS n_no_shows"),
    ]


def balanced_weights() -> list[Column]:
    """Derive ``weight_0`` and ``weight_1`` from :func:`class_counts` so that each class has half the total weight."""
    half_total = (col("n_attended") + col("n_no_shows")) / 2
    return [
        try_divide(half_total, "n_attended").alias("weight_0"),
        try_divide(half_total, "n_no_shows").alias("weight_1"),
    ]
