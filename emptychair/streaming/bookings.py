"""Join the appointment stream with the booking stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from emptychair.functions.temporal import lead_weeks
from emptychair.operators.bookings import MATCH_KEYS, match_bookings, usable_bookings
from emptychair.operators.consolidation import consolidate
from emptychair.operators.frames import union_by_name
from emptychair.sites import PEDIATRIC
from emptychair.sources.batches import (
    PARTITION_BY_BATCH_RANGE,
    BatchTable,
    partition_by_month,
)
from emptychair.streaming.deliveries import StreamJob

_STATE_SCHEMA = (
    "birth_date date, appt_date date, service_code string, row_id bigint, patient_id string, "
    "booking_id bigint, booked_at timestamp_ntz"
)
_PAIRS_SCHEMA = "row_id bigint, booking_id bigint, patient_id string, appt_date date, booked_at timestamp_ntz, lead_weeks int"


def _select_appointments(df: DataFrame) -> DataFrame:
    return df.filter(col("row_id").isNotNull()).select(
        "row_id", "patient_id", *MATCH_KEYS
    )


def _select_bookings(df: DataFrame) -> DataFrame:
    return df.filter(col("booking_id").isNotNull()).select(
        "booking_id", "booked_at", *MATCH_KEYS
    )


class BookingMatchStream(StreamJob):
    """Appends each matching pair of pediatric appointment and booking as soon as both have arrived."""

    inputs = ("pediatric_extracts", "pediatric_bookings")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = BatchTable(
            spark,
            f"{self.folder}/seen",
            _STATE_SCHEMA,
            partition=partition_by_month("appt_date"),
        )
        self.pairs = BatchTable(
            spark,
            f"{self.folder}/pairs",
            _PAIRS_SCHEMA,
            partition=PARTITION_BY_BATCH_RANGE,
        )

    def prepare(self, extracts_df: DataFrame, bookings_df: DataFrame) -> DataFrame:
        return union_by_name(
            [
                _select_appointments(consolidate(extracts_df, PEDIATRIC)),
                _select_bookings(usable_bookings(bookings_df)),
            ]
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self.seen.commit(batch_id, batch_df)
        existing_df = self.seen.read(
            before=batch_id, matching=new_df.select(*MATCH_KEYS)
        )
        new_appointment_pairs_df = match_bookings(
            _select_appointments(new_df),
            _select_bookings(new_df.unionByName(existing_df)),
        )
        new_booking_pairs_df = match_bookings(
            _select_appointments(existing_df), _select_bookings(new_df)
        )
        lead_time = lead_weeks(col("booked_at"), col("appt_date"))
        self.pairs.commit(
            batch_id,
            new_appointment_pairs_df.unionByName(new_booking_pairs_df).withColumn(
                "lead_weeks", lead_time
            ),
        )

    def result(self) -> DataFrame:
        return self.pairs.read()
