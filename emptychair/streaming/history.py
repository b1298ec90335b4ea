"""Incrementally update the attendance history and patient no-show rates from streaming extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emptychair.operators import history
from emptychair.operators.consolidation import consolidate, with_no_show_label
from emptychair.sites import REGIONAL, Site
from emptychair.sources.batches import (
    PARTITION_BY_PATIENT,
    BatchTable,
    partition_by_month,
)
from emptychair.streaming.deliveries import StreamJob
from emptychair.workspace import materialise

_RATES_SCHEMA = (
    "patient_id string, visits bigint, misses bigint, nsp_p_g double, last_date date"
)


class HistoryStream(StreamJob):
    """Appends deduplicated attendance facts from a site's extracts to its history, however late they arrive."""

    def __init__(self, spark: SparkSession, folder: str, site: Site = REGIONAL):
        super().__init__(spark, folder)
        self.site = site
        self.inputs = (site.extracts_table,)
        self.facts = BatchTable(
            spark,
            f"{self.folder}/history",
            history.HISTORY_SCHEMA,
            (),
            partition_by_month("appt_date"),
        )

    def prepare(self, extracts_df: DataFrame) -> DataFrame:
        return with_no_show_label(
            consolidate(extracts_df, self.site), self.site
        ).select(*history.FACT_COLUMNS)

    def append_facts(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the facts in ``batch_df`` that are not already in the history."""
        incoming_df = materialise(history.build_attendance_history(batch_df))
        existing_df = self.facts.read(before=batch_id, matching=incoming_df)
        return self.facts.commit(
            batch_id,
            incoming_df.join(existing_df, list(history.FACT_COLUMNS), "left_anti"),
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self.append_facts(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.facts.read()


class PatientRatesStream(HistoryStream):
    """Maintains the history and upserts the totals and current no-show rate of each patient with new facts."""

    def __init__(self, spark: SparkSession, folder: str, site: Site = REGIONAL):
        super().__init__(spark, folder, site)
        self.rates = BatchTable(
            spark,
            f"{self.folder}/rates",
            _RATES_SCHEMA,
            ["patient_id"],
            PARTITION_BY_PATIENT,
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        new_facts_df = self.append_facts(batch_df, batch_id)
        previous_rates_df = self.rates.read(
            before=batch_id, matching=new_facts_df.select("patient_id")
        )
        self.rates.commit(
            batch_id,
            history.combine_current_rates(
                history.compute_current_rates(new_facts_df).unionByName(
                    previous_rates_df
                )
            ),
        )

    def result(self) -> DataFrame:
        return self.rates.read()
