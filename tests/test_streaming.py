"""Tests that streaming jobs match their batch equivalents after recovering from a mid-batch failure."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from emptychair.operators.history import compute_current_rates
from emptychair.plans import history, models
from emptychair.sites import REFERRAL
from emptychair.sources import batches
from emptychair.sources.batches import BatchTable
from emptychair.streaming.bookings import BookingMatchStream
from emptychair.streaming.deliveries import read_deliveries
from emptychair.streaming.history import HistoryStream, PatientRatesStream
from emptychair.streaming.scoring import ScoringStream
from emptychair.workspace import shared_folder
from tests.support import assert_rows, assert_same_table, run_reference_query


@pytest.fixture
def replay(spark, data_dir, tmp_path, monkeypatch):
    """Return a function that runs a streaming job on its input tables, split into two deliveries.

    A failure is injected after the first commit of the second delivery, and the job is then restarted.
    The job must compact all its tables after each batch and clean up its scratch files.
    """
    monkeypatch.setattr(batches, "BATCHES_PER_SNAPSHOT", 0)
    original_commit = BatchTable.commit

    def commit_and_fail(table, batch_id, rows):
        original_commit(table, batch_id, rows)
        raise InterruptedError

    def run_with_restart(job_class, **options):
        def process_available(delivery_index=None):
            job = job_class(spark, str(tmp_path / "out"), **options)
            for name in job.inputs if delivery_index is not None else ():
                table = pq.read_table(f"{data_dir}/{name}.parquet")
                (tmp_path / name).mkdir(exist_ok=True)
                pq.write_table(
                    table[delivery_index::2],
                    tmp_path / name / f"{delivery_index}.parquet",
                )
            initial_scratch_files = set(Path(shared_folder(spark)).rglob("part-*"))
            job.start(
                *[
                    read_deliveries(spark, str(tmp_path / name), name)
                    for name in job.inputs
                ]
            ).awaitTermination()
            assert (
                set(Path(shared_folder(spark)).rglob("part-*")) <= initial_scratch_files
            )
            tables = [
                table for table in vars(job).values() if isinstance(table, BatchTable)
            ]
            assert all(
                "/snapshot_" in path
                for table in tables
                for path in table.read().inputFiles()
            )
            return job.result()

        process_available(delivery_index=0)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(BatchTable, "commit", commit_and_fail)
            process_available(delivery_index=1)
        return process_available()

    return run_with_restart


def test_history_stream_appends_each_fact_exactly_once(data_dir, replay):
    facts = run_reference_query(data_dir, "history_from_status").to_pylist()
    expected = [
        list(fact.values())[1:] for fact in facts if fact["site"] == REFERRAL.name
    ]
    assert_rows(replay(HistoryStream, site=REFERRAL), expected)


def test_patient_rates_stream_counts_duplicates_once(spark, data_dir, replay):
    assert_rows(
        replay(PatientRatesStream),
        compute_current_rates(
            history.history_from_confirmation(spark, data_dir)
        ).collect(),
    )


def test_booking_stream_joins_regardless_of_arrival_order(data_dir, replay):
    assert_same_table(
        replay(BookingMatchStream), run_reference_query(data_dir, "booking_lead_times")
    )


def test_scoring_stream_matches_saved_model_scores(
    spark, data_dir, matrix_dir, tmp_path, replay
):
    artifact_dir = str(tmp_path / "stored")
    batch_scores = dict(
        models.model_logistic(spark, matrix_dir, artifact_dir)
        .select("row_id", "p1")
        .collect()
    )
    history.history_from_confirmation(spark, data_dir, artifact_dir)
    stream_scores = replay(
        ScoringStream, model_dir=artifact_dir, history_dir=f"{artifact_dir}/history"
    ).collect()
    expected_ids = run_reference_query(data_dir, "features_leak_free")[
        "row_id"
    ].to_pylist()
    assert sorted(row.row_id for row in stream_scores) == sorted(expected_ids)
    assert {
        row.row_id: row.p1 for row in stream_scores if row.row_id in batch_scores
    } == batch_scores
    assert all(row.remind == (row.p1 >= 0.5) for row in stream_scores)
