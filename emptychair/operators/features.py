"""Feature engineering and cohort selection that turn consolidated appointments into training cases."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    map_from_arrays,
    posexplode,
    when,
)

from emptychair.functions import temporal
from emptychair.functions.literals import constant_array
from emptychair.functions.text import recode
from emptychair.operators.consolidation import no_show_label
from emptychair.operators.frames import all_of, null_safe_join
from emptychair.operators.history import (
    FACT_COLUMNS,
    VISIT_KEYS,
    compute_inclusive_rates,
    compute_prior_rates,
)
from emptychair.sites import Site
from emptychair.vocabulary import OTHER_CLASS, SERVICE_CLASSES, STAFF_CLASSES
from emptychair.workspace import store

RATE_COLUMNS = ("nsp_p", "nsp_p_g")


def with_service_and_staff_classes(appointments: DataFrame) -> DataFrame:
    """Add ``service_class`` (the type of service) and ``staff_class`` (whether the staff is medical)."""
    return appointments.withColumns(
        {
            "service_class": recode(col("service_code"), SERVICE_CLASSES, OTHER_CLASS),
            "staff_class": recode(col("professional_type"), STAFF_CLASSES, OTHER_CLASS),
        }
    )


def with_row_features(appointments: DataFrame, site: Site) -> DataFrame:
    """Add the label and all features that can be derived from a single appointment row."""
    appt_date = col("appt_date")
    age = temporal.age_years(col("birth_date"), appt_date)
    derived_columns = {
        "no_show": no_show_label(site),
        "age": age,
        "age_band": temporal.age_band(age, site.age_bands),
        "month_name": temporal.month_name(appt_date),
        "day_name": temporal.day_name(appt_date),
        "appt_hour": temporal.hour_of_day(col("appt_sec")),
    }
    if "booked_at" in appointments.columns:
        derived_columns["lead_weeks"] = temporal.lead_weeks(col("booked_at"), appt_date)
    features_df = appointments.withColumns(derived_columns)
    return (
        with_service_and_staff_classes(features_df)
        if "service_class" in site.categories
        else features_df
    )


def _isin_range(column: Column, lower: int, upper: int) -> Column:
    """Test an inclusive range with ``isin``, which, unlike ``between``, evaluates ``column`` once after filter pushdown."""
    return column.isin(*range(lower, upper + 1))


def cohort_rules(features_df: DataFrame, site: Site) -> dict[str, Column]:
    """Return the cohort inclusion rules in reporting order.

    A rule passes every row if it does not apply to the site or its input column is missing.
    """
    has_lead_time = "lead_weeks" in features_df.columns
    return {
        "resolved": col("no_show").isNotNull(),
        "age": col("age").between(*site.ages) if site.ages else lit(True),
        "lead": (
            _isin_range(col("lead_weeks"), *site.lead_weeks)
            if has_lead_time
            else lit(True)
        ),
        "hour": _isin_range(col("appt_hour"), *site.hours),
    }


def select_cohort(appointments: DataFrame, site: Site) -> DataFrame:
    """Add row-level features and keep the appointments that pass all cohort rules."""
    features_df = with_row_features(appointments, site)
    return features_df.filter(all_of(cohort_rules(features_df, site).values()))


def select_scorable(appointments: DataFrame, site: Site) -> DataFrame:
    """Return cohort appointments with row-level features for scoring, whether or not the outcome is known."""
    features_df = with_row_features(appointments, site)
    rules = cohort_rules(features_df, site)
    del rules["resolved"]
    return features_df.filter(all_of(rules.values())).drop("no_show")


def funnel_aggregates(
    steps: Mapping[str, Column], weight: Column | None = None
) -> list[Column]:
    """Build one aggregate per step, named after it, that counts the rows passing it and all earlier steps.

    ``weight`` is the number of rows each input row represents, and defaults to one.
    """
    weight = lit(1) if weight is None else weight
    cumulative_conditions = zip(steps, accumulate(steps.values(), operator.and_))
    return [
        coalesce(F.sum(when(condition, weight)), lit(0)).alias(name)
        for name, condition in cumulative_conditions
    ]


def funnel_counts(
    df: DataFrame, steps: Mapping[str, Column], weight: Column | None = None
) -> DataFrame:
    """Evaluate :func:`funnel_aggregates` on ``df`` in a single scan and return one row per step."""
    step_counts = array(*funnel_aggregates(steps, weight))
    counts_df = df.agg(
        map_from_arrays(constant_array(steps, "string"), step_counts).alias("steps")
    )
    return counts_df.select(posexplode("steps")).selectExpr(
        "pos + 1 AS step_no", "key AS step_name", "value AS n_rows"
    )


def categories(cases: DataFrame, site: Site) -> list[str]:
    """List the site's categorical features present in ``cases``. Lead time is absent without booking data."""
    return [category for category in site.categories if category in cases.columns]


def build_inclusive_cases(
    appointments: DataFrame,
    history: DataFrame,
    site: Site,
    id_columns: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Join the cohort to each visit's inclusive rates, computed from the appointments' materialised ``history``.

    An appointment yields two cases if its day has both outcomes in the history.
    """
    rates = compute_inclusive_rates(history).select(
        *VISIT_KEYS, col("no_show").alias("history_no_show"), *RATE_COLUMNS
    )
    cases = null_safe_join(select_cohort(appointments, site), rates, VISIT_KEYS)
    return cases.select(
        *id_columns,
        "history_no_show",
        "no_show",
        *RATE_COLUMNS,
        *categories(cases, site),
    )


def materialise_with_cohort_flag(appointments: DataFrame, site: Site) -> DataFrame:
    """Materialise every appointment with its label, categorical features and an ``in_cohort`` flag.

    Rates, category levels and cases are all derived from this table, so the raw extract is parsed only once.
    """
    features_df = with_row_features(appointments, site)
    in_cohort = all_of(cohort_rules(features_df, site).values())
    columns = dict.fromkeys(["row_id", *FACT_COLUMNS, *categories(features_df, site)])
    return store(features_df.select(*columns, in_cohort.alias("in_cohort")))


def leak_free_cases(screened: DataFrame, site: Site) -> DataFrame:
    """Build one case per cohort appointment in :func:`materialise_with_cohort_flag`, with rates from earlier days only.

    Appointments outside the cohort still count as history. A sort-merge join is forced because the rates have one row
    per visit but compress so well that Spark would underestimate their size and broadcast them.
    """
    rates = (
        compute_prior_rates(screened)
        .select(*VISIT_KEYS, *RATE_COLUMNS)
        .hint("shuffle_merge")
    )
    cases = null_safe_join(screened.filter("in_cohort"), rates, VISIT_KEYS)
    return cases.select(
        "row_id", "appt_date", "no_show", *RATE_COLUMNS, *categories(cases, site)
    )
