"""Tests for the command-line interface."""

import shutil

import pytest

from emptychair import cli
from tests.support import assert_same_table, run_reference_query


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "cluster_session", lambda: spark)


def test_list_prints_jobs_with_descriptions(capsys):
    cli.main(["list"])
    listing = capsys.readouterr().out
    assert "run tune_threshold: Choose for each model" in listing
    assert "stream scoring: " in listing
    assert "run read_" not in listing


def test_batch_job_accepts_options_and_writes_result(spark, data_dir, tmp_path):
    result_path = str(tmp_path / "result")
    cli.main(
        [
            "run",
            "feature_levels",
            data_dir,
            f"--output={tmp_path}",
            f"--result={result_path}",
            "--set=site=referral",
        ]
    )
    assert not spark.read.parquet(result_path).filter("feature = 'insurance'").isEmpty()
    assert (tmp_path / "levels" / "_SUCCESS").exists()


def test_streaming_job_processes_available_files(spark, data_dir, tmp_path):
    (tmp_path / "regional_extracts").mkdir()
    shutil.copy(f"{data_dir}/regional_extracts.parquet", tmp_path / "regional_extracts")
    cli.main(["stream", "history", str(tmp_path), str(tmp_path / "out")])
    result_df = cli.STREAMING_JOBS["history"](spark, str(tmp_path / "out")).result()
    assert_same_table(
        result_df, run_reference_query(data_dir, "history_from_confirmation")
    )
