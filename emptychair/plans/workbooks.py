"""Jobs that ingest the workbook files delivered by the sites."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, inline

from emptychair.operators import intake
from emptychair.operators.ordering import number_rows
from emptychair.plans.consolidation import appointments_path
from emptychair.sites import SITES, Site
from emptychair.sources import workbooks
from emptychair.sources.files import exists
from emptychair.sources.tables import read_table, repartition_if_few_splits, write_csv
from emptychair.workspace import (
    map_concurrently,
    materialise,
    output_folder,
    run_concurrently,
    store,
)


def read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read input files from the site folders in ``inbox`` if it exists, otherwise from the ``inbox_files`` table."""
    inbox_dir = f"{data_dir}/{workbooks.INBOX}"
    if exists(spark, inbox_dir):
        return workbooks.read_inbox(spark, inbox_dir)
    return repartition_if_few_splits(
        read_table(spark, data_dir, "inbox_files"), "file_id"
    )


def publish_workbooks(
    files_df: DataFrame, folder: str, sites: Sequence[Site] = SITES
) -> DataFrame:
    """Convert the workbooks in ``files_df`` to one CSV table per site, parsing each file once.

    Rejected files and their rejection reasons are listed in ``quarantine``, and input and output row counts per
    accepted file in ``file_counts``. Returns all sites' appointments.
    """
    spark = files_df.sparkSession
    raw_rows_df = store(intake.rows_to_read(files_df, sites))
    validation_df = materialise(intake.verdicts(files_df, raw_rows_df, sites))
    appointments = intake.accepted_appointments(raw_rows_df, validation_df, sites)

    def write_tables() -> None:
        numbered_df = number_rows(
            appointments, ["site", "file_name", *intake.SHEET_ROW], number="row_id"
        )

        def write_site(site: Site) -> None:
            site_df = numbered_df.filter(col("site") == site.name).select(
                "row_id", *site.columns
            )
            write_csv(site_df, appointments_path(folder, site))

        map_concurrently(spark, write_site, sites)

    output_counts = appointments.groupBy("file_id").agg(count("*").alias("rows_kept"))
    accepted_df = validation_df.filter(col("verdict") == intake.ACCEPTED)
    file_counts = (
        accepted_df.selectExpr(*workbooks.FILE, "n_rows AS rows_read")
        .join(output_counts, "file_id", "left")
        .fillna(0)
    )
    run_concurrently(
        spark,
        write_tables,
        partial(write_csv, file_counts, f"{folder}/file_counts"),
        partial(write_csv, intake.rejected(validation_df), f"{folder}/quarantine"),
    )
    return appointments.drop("file_name")


def consolidate_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the sites' raw workbooks to clean appointment tables, quarantining invalid files.

    The history and feature jobs accept the output folder as their ``data_dir``.
    """
    folder = output_folder(spark, "consolidate_workbooks", output_dir)
    return publish_workbooks(read_files(spark, data_dir), folder)


def workbook_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every input file and write the reason for each rejection."""
    files_df = read_files(spark, data_dir)
    validation_df = materialise(
        intake.verdicts(files_df, intake.rows_to_read(files_df))
    )
    write_csv(
        intake.rejected(validation_df),
        f"{output_folder(spark, 'workbook_verdicts', output_dir)}/rejects",
    )
    return validation_df.drop("reason")


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all non-empty cells below the header row of each sheet, regardless of its schema."""
    rows_df = workbooks.sheet_rows(read_files(spark, data_dir)).filter("row_no > 1")
    cells_df = rows_df.select(*intake.SHEET_ROW, "sheet_name", inline("cells"))
    return cells_df.select(
        *intake.SHEET_ROW,
        "col_no",
        "sheet_name",
        "header",
        "text_value",
        "number_value",
        "bool_value",
    )
