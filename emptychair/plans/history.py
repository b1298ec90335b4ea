"""Jobs that build and incrementally update patients' attendance history and no-show rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, year

from emptychair.operators import history
from emptychair.operators.consolidation import consolidate, with_no_show_label
from emptychair.operators.frames import union_by_name
from emptychair.plans.consolidation import (
    read_appointments,
    read_extracts,
    read_labelled,
)
from emptychair.sites import PEDIATRIC, REFERRAL, REGIONAL, Site
from emptychair.sources.arrivals import ArrivalLog
from emptychair.sources.batches import PARTITION_BY_PATIENT, BatchTable
from emptychair.sources.tables import store_parquet
from emptychair.vocabulary import OPEN
from emptychair.workspace import (
    map_concurrently,
    materialise,
    output_folder,
    scratch_space,
    store,
)

STATUS_SITES = (REFERRAL, PEDIATRIC)

HISTORY_WITH_LINEAGE_SCHEMA = f"{history.HISTORY_SCHEMA}, n_source_rows bigint, first_loaded_at timestamp_ntz, last_loaded_at timestamp_ntz"
RATES_SCHEMA = "patient_id string, appt_date date, specialty string, visits bigint, nsp_p double, visits_g bigint, nsp_p_g double"


def _build_history_from_stored(
    spark: SparkSession, data_dir: str, site: Site, folder: str
) -> DataFrame:
    appointments = store_parquet(
        read_appointments(spark, data_dir, site), f"{folder}/consolidated/{site.name}"
    )
    return history.build_attendance_history(with_no_show_label(appointments, site))


def history_from_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the stored attendance history of the two sites that record an appointment status."""
    folder = output_folder(spark, "history_from_status", output_dir)

    def build_site_history(site: Site) -> DataFrame:
        return _build_history_from_stored(spark, data_dir, site, folder).select(
            lit(site.name).alias("site"), "*"
        )

    return store_parquet(
        union_by_name(map_concurrently(spark, build_site_history, STATUS_SITES)),
        f"{folder}/history",
    )


def history_from_confirmation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the regional hospital's stored history, treating a missing arrival confirmation as a no-show."""
    folder = output_folder(spark, "history_from_confirmation", output_dir)
    return store_parquet(
        _build_history_from_stored(spark, data_dir, REGIONAL, folder),
        f"{folder}/history",
    )


def history_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running no-show rates for each history row, including the row's own outcome."""
    return history.compute_inclusive_rates(
        store(history.build_attendance_history(read_labelled(spark, data_dir)))
    )


def history_rates_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the patient's no-show rates for each visit, using only earlier days."""
    return history.compute_prior_rates(
        read_labelled(spark, data_dir).filter(col("no_show").isNotNull())
    )


def open_appointment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the history rates of appointments that are still open, so that they can be scored."""
    appointments = read_labelled(spark, data_dir, STATUS_SITES)
    open_appointments = appointments.filter(col("status") == OPEN).select(
        "site", "row_id", *history.VISIT_KEYS
    )
    return history.with_prior_rates(
        materialise(open_appointments), appointments.filter(col("no_show").isNotNull())
    )


def traced_history(spark: SparkSession, folder: str) -> BatchTable:
    """Return the incremental history table in ``folder``, with each fact's source row count and load timestamps."""
    return BatchTable(
        spark,
        f"{folder}/traced_history",
        HISTORY_WITH_LINEAGE_SCHEMA,
        history.FACT_COLUMNS,
        PARTITION_BY_PATIENT,
    )


def stored_rates(spark: SparkSession, folder: str) -> BatchTable:
    """Return the incremental table of prior rates in ``folder``."""
    return BatchTable(
        spark, f"{folder}/rates", RATES_SCHEMA, history.VISIT_KEYS, PARTITION_BY_PATIENT
    )


def _upsert_arrivals(arrival_log: ArrivalLog, table: BatchTable) -> None:
    """Upsert each pending batch into ``table``, inserting new history rows and updating existing rows' lineage."""
    for batch_id, batch in arrival_log.lacking_in(table):
        existing = table.read(
            before=batch_id, matching=batch.select(*history.FACT_COLUMNS)
        )
        unioned = existing.union(
            batch.selectExpr(*history.FACT_COLUMNS, "1L", "loaded_at", "loaded_at")
        )
        merged = unioned.groupBy(*history.FACT_COLUMNS).agg(
            F.sum("n_source_rows").alias("n_source_rows"),
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
        table.commit(batch_id, merged)
    table.compact()


def history_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the regional extracts into the stored history, in one batch per calendar year of ``loaded_at``.

    Each extract row is counted exactly once, regardless of arrival order or load timestamp. The job is idempotent:
    rerunning it, even after an interruption or new deliveries, gives the same result as a fresh run.
    """
    folder = output_folder(spark, "history_upsert", output_dir)
    arrival_log = ArrivalLog(spark, folder)
    history_table = traced_history(spark, folder)
    arrival_log.take_in(
        read_extracts(spark, data_dir, REGIONAL), REGIONAL, year("loaded_at")
    )
    _upsert_arrivals(arrival_log, history_table)
    return history_table.read()


def history_rates_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert and return only the prior rates changed by the latest regional load.

    Earlier rows missing from the stored rates are backfilled first. Rates are recomputed only for patients with
    new rows. Neither the stored rates nor the result depend on what previous runs processed.
    """
    folder = output_folder(spark, "history_rates_refresh", output_dir)
    arrival_log = ArrivalLog(spark, folder)
    history_table = traced_history(spark, folder)
    rates_table = stored_rates(spark, folder)
    extracts = read_extracts(spark, data_dir, REGIONAL)
    max_loaded_at = lit(
        extracts.select(F.max("loaded_at").cast("string")).first()[0]
    ).cast("timestamp_ntz")
    arrival_log.take_in(extracts, REGIONAL, col("loaded_at") == max_loaded_at)
    _upsert_arrivals(arrival_log, history_table)
    for batch_id, batch in arrival_log.lacking_in(rates_table):
        with scratch_space(spark):
            patient_ids = batch.select("patient_id")
            patient_history = history_table.read(
                before=batch_id + 1, matching=patient_ids
            )
            rates_table.commit(
                batch_id,
                history.find_changed_rates(
                    patient_history,
                    rates_table.read(before=batch_id, matching=patient_ids),
                ),
            )
    rates_table.compact()

    latest_appointments = consolidate(
        extracts.filter(col("loaded_at") == max_loaded_at), REGIONAL
    )
    affected_history = materialise(
        history_table.read(matching=latest_appointments.select("patient_id"))
    )
    return history.find_changed_rates(
        affected_history,
        history.compute_prior_rates(
            affected_history.filter(col("first_loaded_at") < max_loaded_at)
        ),
    )
