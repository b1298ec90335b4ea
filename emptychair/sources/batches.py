"""Parquet tables written in numbered batches, for jobs that must tolerate restarts and replays."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, collect_set, desc, expr, lit, row_number
from pyspark.sql.types import StructType

from emptychair.operators.frames import filter_by_keys, create_local_table
from emptychair.sources.files import (
    has_success_marker,
    list_names,
    read_json,
    write_json,
    write_text,
)
from emptychair.sources.tables import overwrite_writer

# Compact a table once it has more than this many batches since its last snapshot.
BATCHES_PER_SNAPSHOT = 16

# Partitioning schemes, as SQL expressions that compute a row's partition ID.
PARTITION_BY_PATIENT = "pmod(xxhash64(patient_id), 256)"
PARTITION_BY_BATCH_RANGE = "batch_id div 256"

_FOLDER_PATTERN = re.compile(r"(batch|snapshot)_(-?\d+)")


def partition_by_month(column: str) -> str:
    """Return a SQL expression that partitions by the calendar month of ``column``."""
    return f"coalesce(100 * year({column}) + month({column}), 0)"


def collect_partition_ids(rows: DataFrame, partition: str) -> list[int]:
    """Collect the distinct partition IDs of ``rows``."""
    return rows.select(collect_set(expr(partition))).first()[0]


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table with one subdirectory per batch, plus compacted snapshots that supersede older batches.

    Commits are atomic and idempotent: a batch becomes visible once Spark finishes writing it and is never rewritten,
    so interrupted writes and replays leave the table unchanged. Write cost scales with batch size, not table size.
    With ``keys``, a batch is an upsert, because readers take each key's row from its latest batch (merge-on-read).
    Without keys, it is an append. Snapshots are partitioned by ``partition``, which must be derived from the keys.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    partition: str = "0"

    def _contents(self, before: int | None = None) -> tuple[list[int], int | None]:
        """Return the batch IDs committed since the latest complete snapshot, newest first, and that snapshot's ID."""
        matches = filter(
            None, map(_FOLDER_PATTERN.fullmatch, list_names(self.spark, self.path))
        )
        batch_ids = []
        for batch_id, kind in sorted(
            ((int(match[2]), match[1]) for match in matches), reverse=True
        ):
            if (before is None or batch_id < before) and has_success_marker(
                self.spark, f"{self.path}/{kind}_{batch_id}"
            ):
                if kind == "snapshot":
                    return batch_ids, batch_id
                batch_ids.append(batch_id)
        return batch_ids, None

    def _holders(self, snapshot_id: int | None) -> dict[int, int]:
        """Read a snapshot's manifest, which maps each partition ID to the snapshot that last wrote it."""
        return (
            {}
            if snapshot_id is None
            else dict(
                read_json(
                    self.spark, f"{self.path}/snapshot_{snapshot_id}/holders.json"
                )
            )
        )

    def _rows(
        self,
        batch_ids: list[int],
        manifest: dict[int, int],
        matching: DataFrame | None = None,
    ) -> DataFrame:
        paths = [f"{self.path}/batch_{batch_id}" for batch_id in batch_ids]
        paths += [
            f"{self.path}/snapshot_{snapshot_id}/rows/part={part}"
            for part, snapshot_id in manifest.items()
        ]
        schema = f"{self.schema}, batch_id bigint"
        if not paths:
            return create_local_table(self.spark, [], schema)
        df = self.spark.read.schema(schema).parquet(*paths)
        if matching is not None:
            df = filter_by_keys(df, matching)
        if self.keys and len(batch_ids) + bool(manifest) > 1:
            row_num = row_number().over(
                Window.partitionBy(*self.keys).orderBy(desc("batch_id"))
            )
            df = df.withColumn("_age", row_num).filter("_age = 1").drop("_age")
        return df

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if there are no commits."""
        batch_ids, snapshot_id = self._contents()
        return batch_ids[0] if batch_ids else snapshot_id

    def next_batch(self) -> int:
        """Return the next batch ID to commit, starting from 0."""
        last_batch_id = self.last_batch()
        return 0 if last_batch_id is None else last_batch_id + 1

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single committed batch."""
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/batch_{batch_id}"
        )

    def commit(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as batch ``batch_id`` unless it is already committed, and return the stored batch."""
        batch_dir = f"{self.path}/batch_{batch_id}"
        if not has_success_marker(self.spark, batch_dir):
            columns = [
                col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(self.schema)
            ]
            overwrite_writer(
                rows.select(*columns, lit(batch_id).cast("bigint").alias("batch_id"))
            ).parquet(batch_dir)
        return self.batch(batch_id)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state just prior to the batch ID ``before``.

        ``matching`` is a materialised DataFrame with a subset of the columns, including those used by ``partition``.
        If given, only matching rows are returned and unrelated snapshot partitions are pruned.
        """
        batch_ids, snapshot_id = self._contents(before)
        manifest = self._holders(snapshot_id)
        if manifest and matching is not None:
            manifest = {
                part: manifest[part]
                for part in collect_partition_ids(matching, self.partition)
                if part in manifest
            }
        return self._rows(batch_ids, manifest, matching).drop("batch_id")

    def compact(self, max_batches: int | None = None) -> None:
        """Merge the uncompacted batches into a snapshot if there are more than ``max_batches``.

        Only affected partitions are rewritten. A retention policy may expire batches older than the last two
        snapshots, and partitions that neither snapshot references.
        """
        batch_ids, snapshot_id = self._contents()
        if len(batch_ids) <= (
            BATCHES_PER_SNAPSHOT if max_batches is None else max_batches
        ):
            return
        manifest = self._holders(snapshot_id)
        snapshot_dir = f"{self.path}/snapshot_{batch_ids[0]}"
        affected_partitions = collect_partition_ids(
            self._rows(batch_ids, {}), self.partition
        )
        merged_df = self._rows(
            batch_ids,
            {part: manifest[part] for part in affected_partitions if part in manifest},
        )
        rebalanced_df = merged_df.withColumn("part", expr(self.partition)).hint(
            "rebalance", "part"
        )
        overwrite_writer(rebalanced_df, ["part"]).parquet(f"{snapshot_dir}/rows")
        write_json(
            self.spark,
            f"{snapshot_dir}/holders.json",
            list((manifest | dict.fromkeys(affected_partitions, batch_ids[0])).items()),
        )
        write_text(self.spark, f"{snapshot_dir}/_SUCCESS", "")
