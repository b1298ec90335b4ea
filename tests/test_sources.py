"""Tests for CSV round trips and BatchTable reads, commits and compaction."""

import json
import math
import os
from datetime import date, datetime

import pytest

from emptychair.operators.frames import create_local_table
from emptychair.sources import reports
from emptychair.sources.batches import BatchTable, partition_by_month
from emptychair.sources.tables import store_csv
from tests.support import assert_rows, csv_records, write_files, write_table


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    texts = [
        'a,"b"',
        " padded ",
        "two\nlines",
        "crlf\r\nhere",
        "back\\slash\\",
        "ñandú",
        "#7",
        "007",
        "null",
        None,
    ]
    rows = [
        (text, date(1901, 1, 1), datetime(2022, 9, 11, 0, 30, 1, 123456), 0.1 + 0.2)
        for text in texts
    ]
    df = create_local_table(
        spark, rows, "text string, day date, moment timestamp_ntz, rate double"
    )
    store_csv(df.limit(1), str(tmp_path))
    assert_rows(store_csv(df, str(tmp_path)), rows)
    assert sorted(record["text"] for record in csv_records(tmp_path)) == sorted(
        text or "" for text in texts
    )


class TestBatchTable:
    SCHEMA = "day date, visits int"
    MONDAY, FRIDAY = date(2022, 3, 28), date(2022, 4, 1)

    @pytest.fixture
    def table(self, spark, tmp_path):
        table = BatchTable(
            spark,
            str(tmp_path),
            self.SCHEMA,
            keys=["day"],
            partition=partition_by_month("day"),
        )
        table.commit(
            2,
            create_local_table(
                spark, [(self.MONDAY, 1), (self.FRIDAY, 1)], self.SCHEMA
            ),
        )
        table.commit(10, create_local_table(spark, [(self.MONDAY, 2)], self.SCHEMA))
        return table

    def test_read_returns_latest_record_per_key(self, spark, table):
        assert_rows(table.read(), [(self.MONDAY, 2), (self.FRIDAY, 1)])
        assert_rows(table.read(before=10), [(self.MONDAY, 1), (self.FRIDAY, 1)])
        assert_rows(
            table.read(
                matching=create_local_table(spark, [(self.MONDAY,)], "day date")
            ),
            [(self.MONDAY, 2)],
        )
        assert table.read(before=2).isEmpty()

    def test_commit_is_idempotent_per_batch_id(self, spark, table):
        assert_rows(
            table.commit(
                10, create_local_table(spark, [(self.MONDAY, 99)], self.SCHEMA)
            ),
            [(self.MONDAY, 2)],
        )

    def test_uncommitted_batch_is_ignored(self, spark, table, tmp_path):
        write_files(tmp_path, {"batch_11/part-0.parquet": "cut short on purpose"})
        assert table.last_batch() == 10
        table.commit(11, create_local_table(spark, [(self.FRIDAY, 5)], self.SCHEMA))
        assert_rows(table.read(), [(self.MONDAY, 2), (self.FRIDAY, 5)])

    def test_read_uses_snapshot_after_compaction(self, table):
        table.compact(1)
        assert all("snapshot_10" in path for path in table.read().inputFiles())
        assert_rows(table.read(), [(self.MONDAY, 2), (self.FRIDAY, 1)])
        assert_rows(table.read(before=10), [(self.MONDAY, 1), (self.FRIDAY, 1)])

    def test_small_batch_reads_and_rewrites_only_affected_partitions(
        self, spark, table, tmp_path
    ):
        table.compact(0)
        (input_file,) = table.read(
            matching=create_local_table(spark, [(self.FRIDAY,)], "day date")
        ).inputFiles()
        assert "snapshot_10/rows/part=202204" in input_file
        table.commit(
            11, create_local_table(spark, [(self.FRIDAY, 7), (None, 3)], self.SCHEMA)
        )
        table.compact(0)
        assert {path.name for path in tmp_path.glob("snapshot_11/rows/part=*")} == {
            "part=202204",
            "part=0",
        }
        assert_rows(table.read(), [(self.MONDAY, 2), (self.FRIDAY, 7), (None, 3)])
