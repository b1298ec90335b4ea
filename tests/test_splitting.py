"""Tests for holdout splits and the bootstrap sample used for tuning."""

from datetime import date

import numpy as np
import pytest

from emptychair.operators import splitting
from emptychair.operators.frames import create_local_table
from emptychair.plans import training_sets
from tests.samples import regional_row
from tests.support import csv_records, write_table


@pytest.mark.parametrize("split", [splitting.holdout, splitting.holdout_unnumbered])
@pytest.mark.parametrize(
    ("size", "test_size"), [(0, 0), (1, 1), (3, 1), (10, 4), (100, 33)]
)
def test_holdout_contains_latest_third_of_rows(spark, split, size, test_size):
    ids = [-(2**63), 2**63 - 1, *range(-40, 58)][:size]
    rows = [(date(2022, 3, 1 + (row_id % 5 > 0)), row_id) for row_id in ids]
    cases_df = create_local_table(spark, rows, "appt_date date, row_id bigint")
    holdout_df = splitting.holdout_set(split(cases_df)).select(*cases_df.columns)
    assert sorted(holdout_df.collect()) == sorted(rows)[size - test_size :]


def test_written_splits_contain_each_case_exactly_once(spark, matrix_dir, tmp_path):
    cases = training_sets.training_sets(spark, matrix_dir, str(tmp_path)).collect()
    for split in (splitting.TRAIN, splitting.TEST):
        written = [
            (int(r["row_id"]), int(r["no_show"]))
            for r in csv_records(tmp_path / "sets" / f"split={split}")
        ]
        assert sorted(written) == sorted(
            (case.row_id, case.no_show) for case in cases if case.split == split
        )


def test_partitions_by_normalized_specialty_and_reports_single_case_specialties(
    spark, tmp_path
):
    names = ["Cirugía General", "CIRUGIA GENERAL", "Cirugía General", "Piel", "1", "2"]
    rows = [
        regional_row(row_id, especialidad=f"{name} - 1")
        for row_id, name in enumerate(names)
    ]
    training_sets.training_sets_by_specialty(
        spark, write_table(tmp_path, "regional_extracts", rows), str(tmp_path)
    )
    partitions = {
        str(path.relative_to(tmp_path / "sets"))
        for path in tmp_path.glob("sets/*/split=*")
    }
    assert partitions == {
        f"specialty={key}/split={name}"
        for key in ("cirugiageneral", "-")
        for name in ("train", "test")
    }
    assert csv_records(tmp_path / "skipped_specialties") == [
        {"specialty_key": "piel", "row_id": "3"}
    ]
    assert {
        len(case.slots) for case in spark.read.parquet(str(tmp_path / "sets")).collect()
    } == {11}


def test_bootstrap_sample_is_uniform_and_deterministic(spark, data_dir):
    sample = training_sets.bootstrap_sample(spark, data_dir).collect()
    assert sorted(row.draw_no for row in sample) == list(range(1, 30_001))
    draw_counts = np.bincount([row.seq for row in sample])[1:]
    assert np.abs(draw_counts - draw_counts.mean()).max() < 5 * np.sqrt(
        draw_counts.mean()
    )
    assert (
        sorted(training_sets.bootstrap_sample(spark, data_dir, draws=50).collect())
        == sorted(sample)[:50]
    )
    assert splitting.sample_with_replacement(
        create_local_table(spark, [], "seq bigint")
    ).isEmpty()
