"""Tests for no-show rates and incremental updates to the history and rates tables."""

from datetime import date, datetime

import pytest

from emptychair.operators import history
from emptychair.operators.frames import create_local_table
from emptychair.plans import history as jobs
from emptychair.sources import batches
from emptychair.sources.batches import BatchTable
from tests.samples import regional_row
from tests.support import (
    assert_rows,
    assert_same_table,
    run_reference_query,
    write_table,
)

APPOINTMENT_ROWS = [
    ("p1", date(2021, 1, 4), "A", 1),
    ("p1", date(2021, 1, 11), "A", 1),
    ("p1", date(2021, 1, 18), "B", 0),
    ("p1", date(2021, 1, 25), "A", 0),
    ("p2", date(2021, 1, 4), "A", 0),
    ("p2", date(2021, 1, 4), "A", 1),
]

# A visit, a later visit, a duplicate of the first, and a late-arriving no-show dated before both.
INGESTED_ROWS = [
    regional_row(1, loaded_at=datetime(2021, 12, 31, 23, 59, 59, 999999)),
    regional_row(2, loaded_at=datetime(2022, 1, 1), fecha_cita=date(2022, 5, 2)),
    regional_row(3, loaded_at=datetime(2022, 6, 1)),
    regional_row(
        4,
        loaded_at=datetime(2023, 1, 1),
        fecha_cita=date(2021, 1, 4),
        fecha_hora_confirmacion_cita=None,
    ),
]


@pytest.fixture
def facts(spark):
    return create_local_table(spark, APPOINTMENT_ROWS, history.HISTORY_SCHEMA)


def test_inclusive_rates_include_current_row_outcome(facts):
    rates = [(0.5, 0.5), (2.0, 2.0), (0.5, 1.0), (1.0, 2 / 3), (0.5, 0.5), (1.0, 1.0)]
    expected = [(*fact, *rate) for fact, rate in zip(APPOINTMENT_ROWS, rates)]
    assert_rows(
        history.compute_inclusive_rates(facts).select(
            *history.FACT_COLUMNS, "nsp_p", "nsp_p_g"
        ),
        expected,
    )


def test_prior_rates_count_only_earlier_days(facts):
    rates = [(0.5, 0.5), (1.0, 1.0), (0.5, 1.0), (1.0, 2 / 3), (0.5, 0.5)]
    expected = [(*fact[:3], *rate) for fact, rate in zip(APPOINTMENT_ROWS, rates)]
    assert_rows(
        history.compute_prior_rates(facts.union(facts)).select(
            *history.VISIT_KEYS, "nsp_p", "nsp_p_g"
        ),
        expected,
    )


def test_prior_rates_handle_dates_and_patients_not_in_history(spark, facts):
    visits = [
        ("p1", date(2021, 1, 20), "B"),
        ("p2", date(2021, 1, 5), "A"),
        ("new", date(2021, 1, 5), "A"),
    ]
    visits_df = create_local_table(
        spark, visits, "patient_id string, appt_date date, specialty string"
    )
    rates = [(1, 0.0, 3, 2 / 3), (2, 0.5, 2, 0.5), (0, 0.5, 0, 0.5)]
    assert_rows(
        history.with_prior_rates(visits_df, facts),
        [(*visit, *rate) for visit, rate in zip(visits, rates)],
    )


def test_upsert_is_independent_of_batch_boundaries(spark, tmp_path):
    for num_rows in (2, 4, 4):
        input_dir = write_table(
            tmp_path / "in", "regional_extracts", INGESTED_ROWS[:num_rows]
        )
        history_df = jobs.history_upsert(spark, input_dir, str(tmp_path / "out"))
        assert_same_table(history_df, run_reference_query(input_dir, "history_upsert"))


def test_rates_refresh_recovers_from_interruption_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "out")
    original_commit = BatchTable.commit

    def fail_on_rates_commit(table, batch_id, rows):
        if table.path.endswith("rates"):
            raise InterruptedError
        return original_commit(table, batch_id, rows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "commit", fail_on_rates_commit)
        jobs.history_rates_refresh(
            spark,
            write_table(tmp_path / "in", "regional_extracts", INGESTED_ROWS[:3]),
            output_dir,
        )

    input_dir = write_table(tmp_path / "in", "regional_extracts", INGESTED_ROWS)
    expected = [("insert", 0, 0.5), ("update", 1, 1.0), ("update", 2, 0.5)]
    for _ in range(2):
        assert_rows(
            jobs.history_rates_refresh(spark, input_dir, output_dir).select(
                "change_kind", "visits", "nsp_p"
            ),
            expected,
        )
    assert_rows(
        jobs.stored_rates(spark, output_dir).read().select("visits", "nsp_p"),
        [row[1:] for row in expected],
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.history_upsert, jobs.traced_history),
        (jobs.history_rates_refresh, jobs.stored_rates),
    ],
)
def test_rerun_ingests_late_arriving_file_and_rows_added_to_latest_file(
    spark, tmp_path, monkeypatch, job, table
):
    monkeypatch.setattr(batches, "BATCHES_PER_SNAPSHOT", 1)
    for table_name in ("referral_extracts", "pediatric_extracts"):
        write_table(tmp_path / "in", table_name, [])
    output_dir = str(tmp_path / "out")
    rebuild_dir = str(tmp_path / "fresh")
    job(
        spark,
        write_table(tmp_path / "in", "regional_extracts", INGESTED_ROWS),
        output_dir,
    )
    late_rows = [
        regional_row(
            9,
            src_file="found later.xlsx",
            loaded_at=datetime(2022, 1, 1),
            fecha_cita=date(2021, 6, 7),
        ),
        regional_row(0, loaded_at=datetime(2023, 1, 1), rut="200"),
    ]
    input_dir = write_table(
        tmp_path / "in", "regional_extracts", INGESTED_ROWS + late_rows
    )
    assert_same_table(
        job(spark, input_dir, output_dir), run_reference_query(input_dir, job.__name__)
    )
    job(spark, input_dir, rebuild_dir)
    assert_rows(
        table(spark, output_dir).read(), table(spark, rebuild_dir).read().collect()
    )

    files_before_rerun = set((tmp_path / "out").rglob("*"))
    assert_same_table(
        job(spark, input_dir, output_dir), run_reference_query(input_dir, job.__name__)
    )
    assert set((tmp_path / "out").rglob("*")) == files_before_rerun
