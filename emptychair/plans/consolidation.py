"""Jobs that consolidate the sites' extracts into clean appointment tables and audit the dropped rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import col, count, greatest, lag, least, lit

from emptychair.functions.temporal import lead_weeks
from emptychair.operators import bookings
from emptychair.operators.consolidation import (
    cleaning_counts,
    consolidate,
    is_complete,
    with_no_show_label,
    standardise,
)
from emptychair.operators.features import cohort_rules, with_row_features, funnel_counts
from emptychair.operators.frames import null_safe_join, union_by_name
from emptychair.sites import (
    APPOINTMENT_TYPES,
    PEDIATRIC,
    REFERRAL,
    REGIONAL,
    SITES,
    Site,
)
from emptychair.sources.files import exists, has_success_marker, report_counts
from emptychair.sources.tables import (
    read_csv,
    read_table,
    overwrite_writer,
    repartition_if_few_splits,
    store_csv,
    table_path,
    write_csv,
)
from emptychair.workspace import map_concurrently, output_folder, run_concurrently

BOOKINGS_TABLE = "pediatric_bookings"


def has_extracts(spark: SparkSession, data_dir: str, site: Site) -> bool:
    """Return whether ``data_dir`` contains the site's raw extracts, rather than the output of an upstream job."""
    return exists(spark, table_path(data_dir, site.extracts_table))


def read_extracts(spark: SparkSession, data_dir: str, site: Site) -> DataFrame:
    """Read a site's raw extracts."""
    return read_table(spark, data_dir, site.extracts_table)


def appointments_path(folder: str, site: Site) -> str:
    """Return the path of the site's consolidated CSV table under ``folder``."""
    return f"{folder}/appointments/{site.name}"


def read_appointments(
    spark: SparkSession, data_dir: str, site: Site, on_all_cores: bool = False
) -> DataFrame:
    """Read a site's complete appointments from its raw extracts, falling back to a consolidation job's output.

    ``on_all_cores`` first repartitions input that has few splits, which is worthwhile before expensive per-row work.
    """
    csv_path = appointments_path(data_dir, site)
    is_raw = has_extracts(spark, data_dir, site) or not has_success_marker(
        spark, csv_path
    )
    df = (
        read_extracts(spark, data_dir, site)
        if is_raw
        else read_csv(spark, csv_path, site.schema)
    )
    df = repartition_if_few_splits(df, "row_id") if on_all_cores else df
    return consolidate(df, site) if is_raw else df


def read_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the usable rows of the pediatric hospital's booking export."""
    return bookings.usable_bookings(read_table(spark, data_dir, BOOKINGS_TABLE))


def read_booked_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pediatric appointments joined to their bookings, with one row per match."""
    appointments = read_appointments(spark, data_dir, PEDIATRIC, on_all_cores=True)
    return bookings.match_bookings(appointments, read_bookings(spark, data_dir))


def read_labelled(
    spark: SparkSession, data_dir: str, sites: Sequence[Site] = SITES
) -> DataFrame:
    """Read and union the appointments of ``sites``, adding ``site`` and a three-valued ``no_show`` label."""

    def read_site(site: Site) -> DataFrame:
        return with_no_show_label(
            read_appointments(spark, data_dir, site), site
        ).withColumn("site", lit(site.name))

    return union_by_name(map_concurrently(spark, read_site, sites))


def consolidate_site(
    spark: SparkSession, data_dir: str, site: Site, output_dir: str | None = None
) -> DataFrame:
    """Write a site's clean appointments as CSV, along with counts of rows read and kept per source file."""
    folder = output_folder(spark, f"consolidate_{site.name}", output_dir)
    extracts = read_extracts(spark, data_dir, site)
    appointments, _ = run_concurrently(
        spark,
        lambda: store_csv(
            consolidate(repartition_if_few_splits(extracts, "row_id"), site),
            appointments_path(folder, site),
        ),
        lambda: write_csv(
            cleaning_counts(extracts, site), f"{folder}/cleaning_counts/{site.name}"
        ),
    )
    return appointments


def consolidate_regional(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the regional hospital's files and sheets into one typed table, stripping rooms from specialty names."""
    return consolidate_site(spark, data_dir, REGIONAL, output_dir)


def consolidate_referral(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the referral centre's extracts into one typed table of complete appointments."""
    return consolidate_site(spark, data_dir, REFERRAL, output_dir)


def consolidate_pediatric(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the pediatric hospital's old and new extract schemas into one typed table of complete appointments."""
    return consolidate_site(spark, data_dir, PEDIATRIC, output_dir)


def consolidate_pediatric_with_bookings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keys: Sequence[str] = bookings.MATCH_KEYS,
) -> DataFrame:
    """Write the pediatric appointments with their booking timestamps.

    An appointment appears once per matching booking, and is dropped if it has none. Row counts before and after
    cleaning and matching are written to ``row_counts.json``.
    """
    folder = output_folder(spark, "consolidate_pediatric_with_bookings", output_dir)
    raw_bookings = read_table(spark, data_dir, BOOKINGS_TABLE)
    appointments = read_appointments(spark, data_dir, PEDIATRIC)
    matched = bookings.match_bookings(
        appointments, bookings.usable_bookings(raw_bookings), keys
    )
    # Observe only the write stage. Stages upstream of the join are recomputed on executor loss and would double-count.
    observation = Observation()
    stored, booking_counts, n_appointments = run_concurrently(
        spark,
        lambda: store_csv(
            matched.observe(observation, count("*").alias("rows")),
            f"{folder}/booked_appointments",
        ),
        bookings.booking_counts(raw_bookings).first,
        appointments.count,
    )
    counts = {
        **booking_counts.asDict(),
        "before_matching": n_appointments,
        "after_matching": observation.get["rows"],
    }
    report_counts(spark, f"{folder}/row_counts.json", counts)
    return stored


def appointments_all_sites(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sites: Sequence[Site] = SITES,
) -> DataFrame:
    """Write all sites' labelled appointments to Parquet with a common schema, partitioned by site.

    Only the partitions of the given ``sites`` are overwritten.
    """
    path = f"{output_folder(spark, 'appointments_all_sites', output_dir)}/all_sites"
    dtypes = {
        "site": "string",
        "row_id": "bigint",
        **APPOINTMENT_TYPES,
        "no_show": "int",
    }
    del dtypes["confirmed_at"]
    appointments = read_labelled(spark, data_dir, sites)
    null_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in dtypes.items()
        if name not in appointments.columns
    }
    table = appointments.withColumns(null_columns).select(*dtypes)
    overwrite_writer(table, ["site"], keep_others=True).parquet(path)
    return spark.read.schema(table.schema).parquet(path).select(*dtypes)


def booking_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pediatric appointments that the booking join drops, duplicates or matches to the wrong patient."""
    appointments = read_appointments(spark, data_dir, PEDIATRIC)
    return bookings.audit_matches(appointments, read_bookings(spark, data_dir))


def _compute_site_funnel(
    extracts: DataFrame, site: Site, booked: DataFrame | None
) -> DataFrame:
    """Count a site's remaining rows after each step. Bookings are pre-aggregated by lead time before the join."""
    df = with_row_features(standardise(extracts, site), site)
    cleaning_steps = {"read": lit(True), "complete": is_complete(site)}
    if booked is None:
        return funnel_counts(
            df, {**cleaning_steps, "booked": lit(True), **cohort_rules(df, site)}
        )
    lead_time = lead_weeks(col("booked_at"), col("appt_date"))
    min_weeks, max_weeks = site.lead_weeks
    clamped_lead_time = greatest(
        least(lead_time, lit(max_weeks + 1)), lit(min_weeks - 1)
    ).alias("lead_weeks")
    booking_counts = booked.groupBy(*bookings.MATCH_KEYS, clamped_lead_time).count()
    matched = null_safe_join(
        df.filter(is_complete(site)), booking_counts, bookings.MATCH_KEYS, "inner"
    )
    post_join_funnel = funnel_counts(
        matched, {"booked": lit(True), **cohort_rules(matched, site)}, col("count")
    )
    post_join_funnel = post_join_funnel.withColumn(
        "step_no", col("step_no") + len(cleaning_steps)
    )
    return funnel_counts(df, cleaning_steps).unionByName(post_join_funnel)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's rows after every cleaning and cohort step of the feature pipeline."""

    def build_site_funnel(site: Site) -> DataFrame:
        booked = read_bookings(spark, data_dir) if site is PEDIATRIC else None
        funnel = _compute_site_funnel(
            read_extracts(spark, data_dir, site), site, booked
        )
        return funnel.select(lit(site.name).alias("site"), "*")

    step_counts = union_by_name(map_concurrently(spark, build_site_funnel, SITES))
    previous_count = lag("n_rows").over(Window.partitionBy("site").orderBy("step_no"))
    return step_counts.withColumn("n_change", col("n_rows") - previous_count)
