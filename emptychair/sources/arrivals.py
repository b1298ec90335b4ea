"""Ingestion log of extract rows, used to update incremental tables."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, collect_set, count, sort_array, xxhash64

from emptychair.operators import history
from emptychair.operators.consolidation import consolidate, with_no_show_label
from emptychair.operators.frames import filter_by_keys
from emptychair.sites import Site
from emptychair.sources.batches import BatchTable, partition_by_month
from emptychair.workspace import materialise, scratch_space, store

_DELIVERY_KEYS = ("src_file", "loaded_at")
_DELIVERY_SCHEMA = (
    "src_file string, loaded_at timestamp_ntz, n_rows bigint, digest bigint"
)
_ROW_SCHEMA = (
    f"row_id bigint, src_file string, loaded_at timestamp_ntz, {history.HISTORY_SCHEMA}"
)


class ArrivalLog:
    """Log that records each ingested appointment with a known outcome once, in batches numbered from 0.

    A *delivery* is identified by its source file and load timestamp. Timestamps cannot serve as a high-water mark,
    because a file can arrive with an old timestamp or gain rows. Changes are instead detected from each delivery's row
    count and row ID checksum, and changed deliveries are compared row by row.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.rows = BatchTable(
            spark,
            f"{folder}/arrivals",
            _ROW_SCHEMA,
            partition=partition_by_month("loaded_at"),
        )
        self.deliveries = BatchTable(
            spark,
            f"{folder}/deliveries",
            _DELIVERY_SCHEMA,
            _DELIVERY_KEYS,
            partition_by_month("loaded_at"),
        )

    def take_in(self, extracts_df: DataFrame, site: Site, batch_key: Column) -> None:
        """Ingest new rows, one batch per value of ``batch_key`` (an expression over ``loaded_at``), in ascending order."""
        with scratch_space(extracts_df.sparkSession):
            checksum_aggs = count("*").alias("n_rows"), bit_xor(
                xxhash64("row_id")
            ).alias("digest")
            incoming_df = extracts_df.groupBy(*_DELIVERY_KEYS).agg(*checksum_aggs)
            changed_df = materialise(
                incoming_df.join(
                    self.deliveries.read(), incoming_df.columns, "left_anti"
                )
            )
            if not (
                batch_values := changed_df.select(
                    sort_array(collect_set(batch_key))
                ).first()[0]
            ):
                return
            row_keys = ["row_id", *_DELIVERY_KEYS]
            changed_keys_df = changed_df.select(*_DELIVERY_KEYS)
            appointments_df = with_no_show_label(
                consolidate(
                    filter_by_keys(extracts_df, changed_keys_df), site, keep=row_keys
                ),
                site,
            )
            resolved_df = appointments_df.filter("no_show IS NOT NULL").select(
                *row_keys, *history.FACT_COLUMNS
            )
            new_rows_df = store(
                resolved_df.join(
                    self.rows.read(matching=changed_keys_df), row_keys, "left_anti"
                )
            )
            for batch_id, value in enumerate(batch_values, self.rows.next_batch()):
                self.rows.commit(batch_id, new_rows_df.filter(batch_key == value))
            self.deliveries.commit(self.deliveries.next_batch(), changed_df)
            for table in (self.rows, self.deliveries):
                table.compact()

    def lacking_in(self, table: BatchTable) -> Iterator[tuple[int, DataFrame]]:
        """Yield the ID and rows of each logged batch that ``table`` has not yet committed, oldest first."""
        for batch_id in range(table.next_batch(), self.rows.next_batch()):
            yield batch_id, self.rows.batch(batch_id)
