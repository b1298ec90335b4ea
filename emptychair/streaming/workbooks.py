"""Streaming ingestion of the workbooks that sites deliver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from emptychair.operators import intake
from emptychair.sites import APPOINTMENT_TYPES, SITES, Site
from emptychair.sources.batches import PARTITION_BY_BATCH_RANGE, BatchTable
from emptychair.sources.tables import repartition_if_few_splits
from emptychair.sources.workbooks import INBOX, read_inbox
from emptychair.streaming.deliveries import StreamJob
from emptychair.workspace import run_concurrently, store

_FILE_SCHEMA = "file_id bigint, site string, file_name string, verdict string"
_APPOINTMENTS_SCHEMA = ", ".join(
    [
        "file_id bigint, sheet_no int, row_no int, site string",
        *map(" ".join, APPOINTMENT_TYPES.items()),
    ]
)


class WorkbookStream(StreamJob):
    """Validates incoming files, appends their cleaned appointments and quarantines rejected files.

    The input is a stream of files or the output of :func:`emptychair.sources.workbooks.stream_inbox`.
    """

    inputs = (INBOX,)

    def __init__(self, spark: SparkSession, folder: str, sites: Sequence[Site] = SITES):
        super().__init__(spark, folder)
        self.sites = sites
        schemas = {
            "verdicts": f"{_FILE_SCHEMA}, n_rows bigint, reason string",
            "quarantine": f"{_FILE_SCHEMA}, reason string",
            "appointments": _APPOINTMENTS_SCHEMA,
        }
        self.verdicts, self.quarantine, self.appointments = (
            BatchTable(
                spark,
                f"{self.folder}/{name}",
                schema,
                partition=PARTITION_BY_BATCH_RANGE,
            )
            for name, schema in schemas.items()
        )

    def prepare(self, files_df: DataFrame) -> DataFrame:
        return files_df

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_df.columns == [INBOX]:
            files_df = read_inbox(
                self.spark,
                batch_df.first()[INBOX],
                self.verdicts.read(before=batch_id).select("file_id"),
            )
            if files_df.select("file_id").isEmpty():
                return
        else:
            files_df = repartition_if_few_splits(batch_df, "file_id")
        rows_df = store(intake.rows_to_read(files_df, self.sites))
        verdicts_df = self.verdicts.commit(
            batch_id, intake.verdicts(files_df, rows_df, self.sites)
        )
        run_concurrently(
            self.spark,
            lambda: self.quarantine.commit(batch_id, intake.rejected(verdicts_df)),
            lambda: self.appointments.commit(
                batch_id, intake.accepted_appointments(rows_df, verdicts_df, self.sites)
            ),
        )

    def result(self) -> DataFrame:
        """Return one row per processed file with its verdict and the count and date range of its stored appointments."""
        appointment_stats_df = (
            self.appointments.read()
            .groupBy("file_id")
            .agg(
                count("*").alias("n_kept"),
                F.min("appt_date").alias("first_date"),
                F.max("appt_date").alias("last_date"),
            )
        )
        files_df = self.verdicts.read().select("file_id", "site", "verdict")
        return files_df.join(appointment_stats_df, "file_id", "left").fillna(
            0, ["n_kept"]
        )
