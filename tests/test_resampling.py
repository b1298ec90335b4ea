"""Tests for resampled training sets, checked against brute-force results."""

from collections import Counter

import numpy as np
import pytest
from emptychair.plans import training_sets
from tests.samples import one_hot_cases
from tests.support import assert_rows, csv_records, dense, squared_distances


@pytest.fixture(scope="module")
def train(spark):
    return one_hot_cases(spark, 400, copies=40)


def assert_oversampled(rows, width):
    """Assert balanced classes, with each synthetic row between a minority row and one of its 5 nearest neighbours."""
    assert len(set(Counter(row.no_show for row in rows).values())) == 1
    assert len({(row.row_id, row.copy_no) for row in rows}) == len(rows)
    synthetic = [row for row in rows if row.copy_no]
    minority = [
        row
        for row in rows
        if not row.copy_no and synthetic and row.no_show == synthetic[0].no_show
    ]
    if minority:
        vectors = dense(minority, width)
        index_by_id = {row.row_id: idx for idx, row in enumerate(minority)}
        sq_distances = squared_distances(vectors)
    for row, vector in zip(synthetic, dense(synthetic, width)):
        base_idx = index_by_id[row.row_id]
        neighbour_idx = index_by_id[row.neighbour_id]
        assert 0 <= row.gap < 1 and row.slots == sorted(row.slots) and all(row.amounts)
        assert (
            sq_distances[base_idx, neighbour_idx]
            <= np.sort(sq_distances[base_idx])[4] + 1e-9
        )
        assert np.array_equal(
            vector,
            vectors[base_idx] + row.gap * (vectors[neighbour_idx] - vectors[base_idx]),
        )


def test_smote_enn_matches_brute_force_and_writes_retained_rows(
    spark, matrix_dir, tmp_path
):
    flagged_rows = training_sets.training_sets_smote_enn(
        spark, matrix_dir, str(tmp_path)
    ).collect()
    width = max(row.slots[-1] for row in flagged_rows) + 1
    assert_oversampled(flagged_rows, width)
    labels, keep_mask = np.array([(row.no_show, row.kept) for row in flagged_rows]).T
    neighbour_indices = np.argsort(squared_distances(dense(flagged_rows, width)))[:, :3]
    assert (
        np.mean((labels[neighbour_indices] == labels[:, None]).all(axis=1) == keep_mask)
        > 0.97
    )
    assert (
        spark.read.parquet(str(tmp_path / "sets" / "split=rebalanced")).count()
        == keep_mask.sum()
    )
    assert (tmp_path / "class_sizes.json").exists()


@pytest.mark.parametrize("method", ["smote", "undersampled", "near_miss"])
def test_resampling_jobs_write_rebalanced_split_and_preserve_train_and_test(
    spark, matrix_dir, tmp_path, method
):
    job = getattr(training_sets, f"training_sets_{method}")
    rebalanced = (
        job(spark, matrix_dir, str(tmp_path)).select("row_id", "no_show").collect()
    )
    assert sum(row.no_show for row in rebalanced) * 2 == len(rebalanced) > 0
    cases_df = training_sets.read_split_vectors(spark, matrix_dir)[0].drop("appt_date")
    written_df = spark.read.parquet(str(tmp_path / "sets"))
    assert_rows(
        written_df.filter("split != 'rebalanced'").select(*cases_df.columns),
        cases_df.collect(),
    )
    assert_rows(
        written_df.filter("split = 'rebalanced'").select("row_id", "no_show"),
        rebalanced,
    )


def test_smote_runs_per_specialty_and_reports_undersized_specialties(
    spark, matrix_dir, tmp_path
):
    balanced = training_sets.training_sets_by_specialty_smote(
        spark, matrix_dir, str(tmp_path)
    ).collect()
    width = max(row.slots[-1] for row in balanced) + 1
    keys = {row.specialty_key for row in balanced}
    for key in keys:
        assert_oversampled([row for row in balanced if row.specialty_key == key], width)
    skipped = csv_records(tmp_path / "skipped_specialties")
    assert (
        keys
        and skipped
        and keys.isdisjoint(record["specialty_key"] for record in skipped)
    )
    assert all(
        min(int(record["n_attended"]), int(record["n_no_shows"])) < 6
        for record in skipped
    )
    assert len(list(tmp_path.glob("sets/specialty=*/split=*"))) == 3 * len(keys)
