"""Streaming file source for Parquet deliveries, and the base class for all streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from emptychair.sources.batches import BatchTable
from emptychair.workspace import scratch_space

_LOAD_METADATA_SCHEMA = "row_id bigint, src_file string, loaded_at timestamp_ntz"

# Read schema for each input table of the streaming jobs.
SCHEMAS = {
    "regional_extracts": (
        f"{_LOAD_METADATA_SCHEMA}, src_sheet string, rut string, fechanac date, sexo string, comuna string, especialidad string, "
        "tipo_atencion string, tipo_profesional string, fecha_cita date, hora_cita string, "
        "fecha_reserva timestamp_ntz, fecha_hora_confirmacion_cita string"
    ),
    "referral_extracts": (
        f"{_LOAD_METADATA_SCHEMA}, rut string, fechadenac date, sexo string, comuna string, prevision string, especialidad string, "
        "tipoatencion string, tipoprofesional string, codigoprestacion string, fechacita date, estadocita string, "
        "horacita string"
    ),
    "pediatric_extracts": (
        f"{_LOAD_METADATA_SCHEMA}, layout string, paid bigint, fechanac date, sexo string, comuna string, prevision string, "
        "especialidad string, tipoatencion string, tipoprofesional string, codprestacion string, fechacita string, "
        "estadocita string, horacita string, fechadenac date, plan_salud string, tipoatencionsobreescrita string, "
        "codigoprestacion string"
    ),
    "pediatric_bookings": (
        "booking_id bigint, paid string, fechanac date, sexo string, comuna string, prevision string, "
        "especialidad string, tipoatencion string, tipoprofesional string, codprestacion string, fechacita date, "
        "estadocita string, fechareserva timestamp_ntz"
    ),
    "inbox_files": "file_id bigint, site string, file_name string, file_bytes binary",
    "archived_scores": (
        "case_id bigint, model_name string, site string, specialty string, appt_at timestamp_ntz, truth int, "
        "predicted int, p0 double, p1 double"
    ),
}


def read_deliveries(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the schema declared for ``table_name``."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(SCHEMAS[table_name]).options(**options).parquet(folder)
    )


class StreamJob(ABC):
    """Base class for jobs that incrementally update tables in ``folder`` and resume from its checkpoint on restart.

    Deliveries can arrive months late and must still be processed, so no watermark can safely expire state. Unbounded
    state is therefore kept in the job's Parquet tables rather than in state stores. Each micro-batch is computed
    from the table state preceding it and committed under its batch ID, which gives exactly-once semantics.

    Attributes:
        inputs: The names of the input tables whose streams :meth:`start` expects, in order.
    """

    inputs: tuple[str, ...]
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs as a streaming query."""

    @abstractmethod
    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch in its own scratch space, then compact the tables as needed."""
        with scratch_space(self.spark):
            self.commit(batch_df, batch_id)
        for table in vars(self).values():
            if isinstance(table, BatchTable):
                table.compact()

    def start(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query. Without a ``trigger`` such as ``processingTime``, it processes the available data and stops."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        return writer.trigger(**(trigger or {"availableNow": True})).start()
