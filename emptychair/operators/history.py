"""Patient attendance history and the no-show rates derived from it.

``nsp_p`` is a patient's rate within one specialty and ``nsp_p_g`` the rate across all specialties; the underlying
counts use the same suffix. Patients are keyed by ``patient_id``, plus ``site`` if that column is present.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)

from emptychair.operators.frames import (
    broadcast_if_small,
    choose_task_count,
    filter_by_keys,
    null_safe_join,
)
from emptychair.operators.ordering import (
    assign_range_buckets,
    sum_preceding,
    with_prefix_sums,
)
from emptychair.workspace import materialise, store

VISIT_KEYS = ("patient_id", "appt_date", "specialty")
FACT_COLUMNS = (*VISIT_KEYS, "no_show")
HISTORY_SCHEMA = "patient_id string, appt_date date, specialty string, no_show int"
PRIOR_RATE_COLUMNS = ("visits", "nsp_p", "visits_g", "nsp_p_g")

COLD_START_RATE = 0.5

# A patient with more history rows than this, such as a placeholder id, is treated as skewed and split across tasks.
SKEW_THRESHOLD_SETTING = "spark.emptychair.crowdedPatientRows"
DEFAULT_SKEW_THRESHOLD_ROWS = 200_000

# Skew detection samples about this many rows of a patient at the threshold. The sample never affects results.
_SAMPLES_PER_SKEWED_KEY = 200


def _site_scoped_keys(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return ["site", *columns] if "site" in df.columns else list(columns)


def build_attendance_history(appointments: DataFrame) -> DataFrame:
    """Return the distinct known outcomes per patient, day and specialty. A day with both outcomes keeps two rows."""
    return (
        appointments.filter(col("no_show").isNotNull())
        .select(*_site_scoped_keys(appointments, FACT_COLUMNS))
        .distinct()
    )


def _find_skewed_patients(df: DataFrame) -> DataFrame:
    threshold = int(
        df.sparkSession.conf.get(
            SKEW_THRESHOLD_SETTING, str(DEFAULT_SKEW_THRESHOLD_ROWS)
        )
    )
    fraction = min(_SAMPLES_PER_SKEWED_KEY / threshold, 1.0)
    sample_counts = (
        df.sample(fraction, seed=0)
        .groupBy(*_site_scoped_keys(df, ["patient_id"]))
        .count()
    )
    return sample_counts.filter(col("count") > threshold * fraction).drop("count")


def _with_prior_counts(
    history: DataFrame, order: Sequence[str], visits: Column, misses: Column, ties: bool
) -> DataFrame:
    """Sum ``visits`` and ``misses`` over each patient's strictly earlier rows, both overall and per specialty.

    ``history`` must be materialised. Both windows share one shuffle for non-skewed patients; skewed patients are
    split into range buckets.
    """
    patient_keys = _site_scoped_keys(history, ["patient_id"])
    scopes = (
        (patient_keys, {"visits_g": visits, "misses_g": misses}),
        ([*patient_keys, "specialty"], {"visits": visits, "misses": misses}),
    )

    def with_window_counts(df: DataFrame) -> DataFrame:
        df = df.repartition(choose_task_count(history), *patient_keys)
        for partition_keys, measures in scopes:
            window = Window.partitionBy(*partition_keys).orderBy(*order)
            df = df.withColumns(
                {
                    name: sum_preceding(measure, window, ties)
                    for name, measure in measures.items()
                }
            )
        return df

    skewed_patients = _find_skewed_patients(history)
    if skewed_patients.isEmpty():
        return with_window_counts(history)

    skewed_patients = broadcast_if_small(skewed_patients)
    skewed_df = materialise(
        assign_range_buckets(
            null_safe_join(history, skewed_patients, patient_keys, "left_semi"),
            patient_keys,
            order,
        )
    )
    for partition_keys, measures in scopes:
        skewed_df = with_prefix_sums(skewed_df, partition_keys, order, measures, ties)
    non_skewed_df = with_window_counts(
        null_safe_join(history, skewed_patients, patient_keys, "left_anti")
    )
    return non_skewed_df.union(skewed_df.select(*non_skewed_df.columns))


def _with_rates(counts_df: DataFrame) -> DataFrame:
    def no_show_rate(misses_column: str, visits_column: str) -> Column:
        return coalesce(try_divide(misses_column, visits_column), lit(COLD_START_RATE))

    return counts_df.withColumns(
        {
            "nsp_p": no_show_rate("misses", "visits"),
            "nsp_p_g": no_show_rate("misses_g", "visits_g"),
        }
    )


def compute_inclusive_rates(history: DataFrame) -> DataFrame:
    """For each row of a materialised history, divide the no-shows up to and including it by the visits before it.

    The row's own outcome is in the numerator, so these rates can exceed 1 and they leak the label. They
    keep results comparable with earlier feature tables; train new models on :func:`compute_prior_rates`.
    """
    outcome = col("no_show")
    counts_df = _with_prior_counts(
        history, ["appt_date", "specialty", "no_show"], lit(1), outcome, ties=False
    )
    counts_df = counts_df.withColumns(
        {name: col(name) + outcome for name in ("misses", "misses_g")}
    )
    return _with_rates(counts_df).select(
        *_site_scoped_keys(history, FACT_COLUMNS),
        "visits",
        "misses",
        "nsp_p",
        "visits_g",
        "misses_g",
        "nsp_p_g",
    )


def compute_prior_rates(outcomes: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Compute no-show rates over strictly earlier days for each patient, day and specialty in ``outcomes``.

    ``outcomes`` may be a history or labelled appointments: each outcome counts once per day and specialty.
    A row with a null ``no_show`` receives rates but does not contribute to them. ``extra_aggs`` are additional
    aggregates at the same grain, so callers can avoid joining back to the input.
    """
    visit_keys = _site_scoped_keys(outcomes, VISIT_KEYS)
    daily_df = outcomes.groupBy(*visit_keys).agg(
        coalesce(1 + F.max("no_show") - F.min("no_show"), lit(0)).alias("_outcomes"),
        coalesce(F.max("no_show"), lit(0)).alias("_missed"),
        *[agg_expr.alias(name) for name, agg_expr in extra_aggs.items()],
    )
    daily_df = store(daily_df).withColumn("_day", unix_date("appt_date"))
    counts_df = _with_prior_counts(
        daily_df, ["_day"], col("_outcomes"), col("_missed"), ties=True
    )
    return _with_rates(counts_df).select(*visit_keys, *PRIOR_RATE_COLUMNS, *extra_aggs)


def with_prior_rates(appointments: DataFrame, history: DataFrame) -> DataFrame:
    """Add the rates known before each materialised appointment's date, which need not appear in ``history``.

    This as-of lookup unions the requested dates with the history instead of using a range join.
    """
    visit_keys = _site_scoped_keys(appointments, VISIT_KEYS)
    requested_visits = appointments.select(*visit_keys)
    patient_history = filter_by_keys(
        history,
        requested_visits.select(*_site_scoped_keys(appointments, ["patient_id"])),
    )
    rates = compute_prior_rates(
        patient_history.select(*visit_keys, "no_show").unionByName(
            requested_visits, allowMissingColumns=True
        )
    )
    return null_safe_join(appointments, rates, visit_keys)


def compute_current_rates(history: DataFrame) -> DataFrame:
    """Compute each patient's totals and the overall no-show rate that would apply to a future appointment."""
    totals = history.withColumns(
        {"visits": lit(1), "misses": col("no_show"), "last_date": col("appt_date")}
    )
    return combine_current_rates(totals)


def combine_current_rates(totals: DataFrame) -> DataFrame:
    """Merge :func:`compute_current_rates` results for disjoint subsets of a history into one row per patient."""
    return totals.groupBy(*_site_scoped_keys(totals, ["patient_id"])).agg(
        F.sum("visits").alias("visits"),
        F.sum("misses").alias("misses"),
        (F.sum("misses") / F.sum("visits")).alias("nsp_p_g"),
        F.max("last_date").alias("last_date"),
    )


def find_changed_rates(history: DataFrame, stored_rates: DataFrame) -> DataFrame:
    """Return the prior rates of ``history`` that are new or differ from ``stored_rates``, tagged with ``change_kind``."""
    visit_keys = _site_scoped_keys(history, VISIT_KEYS)
    rates_struct = struct(*PRIOR_RATE_COLUMNS)
    change_kind = when(col("_before").isNull(), "insert").otherwise("update")
    return (
        compute_prior_rates(history)
        .join(
            stored_rates.select(*visit_keys, rates_struct.alias("_before")),
            visit_keys,
            "left",
        )
        .filter(~rates_struct.eqNullSafe(col("_before")))
        .select(*visit_keys, change_kind.alias("change_kind"), *PRIOR_RATE_COLUMNS)
    )
