"""Jobs that build each site's feature table and encode the cases as vectors."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit

from emptychair.operators import features
from emptychair.operators.consolidation import with_no_show_label
from emptychair.operators.encoding import FeatureLayout
from emptychair.operators.frames import create_local_table
from emptychair.operators.history import build_attendance_history
from emptychair.plans.consolidation import (
    has_extracts,
    read_appointments,
    read_booked_appointments,
)
from emptychair.sites import PEDIATRIC, REFERRAL, REGIONAL, Site
from emptychair.sources.files import has_success_marker
from emptychair.sources.tables import store_parquet, write_csv
from emptychair.workspace import output_folder, run_concurrently, store

_CASE_COLUMNS = ("row_id", "appt_date", "no_show", *features.RATE_COLUMNS)


def fit_levels(cases: DataFrame, site: Site) -> FeatureLayout:
    """Fit a feature layout on the site's categorical levels in ``cases``, always including every age band."""
    return FeatureLayout.fit(
        cases, features.categories(cases, site), site.declared_levels
    )


def read_cohort(spark: SparkSession, data_dir: str, site: Site = REGIONAL) -> DataFrame:
    """Read a site's cohort without the history rates, which are expensive to compute."""
    return features.select_cohort(read_appointments(spark, data_dir, site), site)


def read_matrix(
    spark: SparkSession, data_dir: str, site: Site = REGIONAL
) -> tuple[DataFrame, FeatureLayout]:
    """Return a site's encoded leak-free cases, materialised for reuse, and their feature layout.

    If ``data_dir`` is the output of :func:`feature_matrix`, both are loaded from it instead of being recomputed.
    """
    if not has_extracts(spark, data_dir, site) and has_success_marker(
        spark, f"{data_dir}/matrix"
    ):
        return spark.read.parquet(f"{data_dir}/matrix").drop(
            "width"
        ), FeatureLayout.load(spark, f"{data_dir}/levels")
    flagged = features.materialise_with_cohort_flag(
        read_appointments(spark, data_dir, site, on_all_cores=True), site
    )
    cases, layout = run_concurrently(
        spark,
        partial(features.leak_free_cases, flagged, site),
        partial(fit_levels, flagged.filter("in_cohort"), site),
    )
    return store(layout.encode(cases).select(*_CASE_COLUMNS, "ones")), layout


def _store_and_count(
    appointments: DataFrame, site: Site, path: str
) -> tuple[DataFrame, DataFrame]:
    """Write appointments to ``path``; return them and the row count after each cohort rule, observed while writing."""
    enriched = features.with_row_features(appointments, site)
    observation = Observation()
    steps = {"consolidated": lit(True), **features.cohort_rules(enriched, site)}
    stored = store_parquet(
        enriched.observe(observation, *features.funnel_aggregates(steps)).select(
            *appointments.columns
        ),
        path,
    )
    row_counts = observation.get
    funnel = [
        (step_no, name, row_counts[name]) for step_no, name in enumerate(steps, 1)
    ]
    return stored, create_local_table(
        stored.sparkSession, funnel, "step_no int, step_name string, n_rows bigint"
    ).coalesce(1)


def publish_features(
    appointments: DataFrame,
    site: Site,
    folder: str,
    keep: Sequence[str] = (),
    gzip: bool = False,
) -> DataFrame:
    """Write a site's appointments and history, then the one-hot feature CSV built from them, compressed if ``gzip``.

    The CSV contains the label, the inclusive rates and one column per level saved in ``levels``. Patient identifiers
    and dates are excluded unless listed in ``keep``. Returns the unencoded cases with their ``appt_date``. The row
    count after each filter is written to ``row_counts``.
    """
    stored, funnel = _store_and_count(
        appointments, site, f"{folder}/consolidated/{site.name}"
    )
    history = store_parquet(
        build_attendance_history(with_no_show_label(stored, site)), f"{folder}/history"
    )
    id_columns = [
        name for name in ("row_id", "booking_id", "appt_date") if name in stored.columns
    ]

    def write_features() -> DataFrame:
        cases = store(features.build_inclusive_cases(stored, history, site, id_columns))
        layout = fit_levels(cases, site)
        table = layout.widen(layout.encode(cases), [*keep, "no_show"])
        writes = partial(write_csv, table, f"{folder}/features", gzip=gzip), partial(
            layout.save, f"{folder}/levels"
        )
        run_concurrently(cases.sparkSession, *writes)
        return cases

    return run_concurrently(
        appointments.sparkSession,
        write_features,
        partial(write_csv, funnel, f"{folder}/row_counts"),
    )[0]


def publish_site_features(
    spark: SparkSession,
    data_dir: str,
    site: Site,
    folder: str,
    keep: Sequence[str] = (),
    gzip: bool = False,
) -> DataFrame:
    """Run :func:`publish_features` on a site's raw tables. Pediatric lead times come from the booking export."""
    if site.name == PEDIATRIC.name:
        return publish_features(
            read_booked_appointments(spark, data_dir), site, folder, keep, gzip
        )
    return publish_features(
        read_appointments(spark, data_dir, site, on_all_cores=True),
        site,
        folder,
        keep,
        gzip,
    )


def features_regional(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the regional hospital's feature table for all ages, with booking lead time."""
    folder = output_folder(spark, "features_regional", output_dir)
    return publish_site_features(spark, data_dir, REGIONAL, folder).drop("appt_date")


def features_referral(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the referral centre's feature table for all ages, without booking lead time."""
    folder = output_folder(spark, "features_referral", output_dir)
    return publish_site_features(spark, data_dir, REFERRAL, folder).drop("appt_date")


def features_pediatric(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the pediatric hospital's feature table from the appointments that have a booking."""
    folder = output_folder(spark, "features_pediatric", output_dir)
    return publish_site_features(spark, data_dir, PEDIATRIC, folder).drop("appt_date")


def features_pediatric_no_lead(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the pediatric hospital's feature table without the booking export, and therefore without lead time."""
    folder = output_folder(spark, "features_pediatric_no_lead", output_dir)
    appointments = read_appointments(spark, data_dir, PEDIATRIC, on_all_cores=True)
    return publish_features(appointments, PEDIATRIC, folder).drop("appt_date")


def service_and_staff_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pediatric appointment by service type and by medical or non-medical staff."""
    classified = features.with_service_and_staff_classes(
        read_appointments(spark, data_dir, PEDIATRIC)
    )
    return classified.select(
        "row_id", "service_code", "service_class", "professional_type", "staff_class"
    )


def features_leak_free(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    site: Site = REGIONAL,
) -> DataFrame:
    """Write the training cases, with rates computed only from days before the appointment to avoid label leakage."""
    folder = output_folder(spark, "features_leak_free", output_dir)
    flagged = features.materialise_with_cohort_flag(
        read_appointments(spark, data_dir, site, on_all_cores=True), site
    )
    return store_parquet(features.leak_free_cases(flagged, site), f"{folder}/cases")


def feature_levels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    site: Site = REGIONAL,
) -> DataFrame:
    """Fit and save the feature layout, which maps each categorical level to a vector index."""
    layout = fit_levels(read_cohort(spark, data_dir, site), site)
    layout.save(f"{output_folder(spark, 'feature_levels', output_dir)}/levels")
    return layout.table


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    site: Site = REGIONAL,
) -> DataFrame:
    """Encode the cases with the saved feature layout and write one row per case with its features and label.

    To train on another ``site``, pass this job's output directory to the training jobs as ``data_dir``.
    """
    folder = output_folder(spark, "feature_matrix", output_dir)
    flagged = features.materialise_with_cohort_flag(
        read_appointments(spark, data_dir, site, on_all_cores=True), site
    )

    def fit_and_save_layout() -> FeatureLayout:
        fit_levels(flagged.filter("in_cohort"), site).save(f"{folder}/levels")
        return FeatureLayout.load(spark, f"{folder}/levels")

    cases, layout = run_concurrently(
        spark, partial(features.leak_free_cases, flagged, site), fit_and_save_layout
    )
    matrix = layout.encode(cases).select(
        *_CASE_COLUMNS, lit(layout.width).alias("width"), "ones"
    )
    return store_parquet(matrix, f"{folder}/matrix").drop("appt_date")
