"""Tests for the corpus jobs' command-line interface."""

import pytest

from emptychair.llm import __main__ as command_line
from emptychair.llm.token_store import TokenStore
from tests.llm.samples import collect_by_doc_id, load_sample_mapping
from tests.support import data_folder


def test_help_lists_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    assert "boilerplate_report: Drop the long lines" in capsys.readouterr().out


def test_job_writes_report_and_output_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "cluster_session", lambda: spark)
    command_line.main(["token_export", data_folder("sf0.001"), str(tmp_path)])
    report = collect_by_doc_id(spark.read.parquet(f"{tmp_path}/report"))
    assert report.keys() == load_sample_mapping("documents", "doc_id", "text").keys()
    index = TokenStore.open(spark, f"{tmp_path}/tokens").index().collect()
    assert sum(row.n_ids for row in index) == sum(
        row.n_tokens for row in report.values()
    )
