"""Tests that exiting a scratch scope deletes only the temporary data created within it."""

from pathlib import Path

import pytest

from emptychair import workspace
from emptychair.sources.tables import store_parquet


def test_cleanup_removes_only_scratch_data_created_in_scope(spark):
    def list_data_dirs():
        return {
            path.parent for path in Path(workspace.shared_folder(spark)).rglob("part-*")
        }

    existing_df = workspace.store(spark.range(3))
    initial_dirs = list_data_dirs()
    with pytest.raises(InterruptedError), workspace.scratch_space(spark):
        workspace.map_concurrently(
            spark,
            lambda store_fn: store_fn(existing_df),
            [workspace.store, workspace.materialise],
        )
        output_df = store_parquet(existing_df, workspace.output_folder(spark, "kept"))
        assert len(list_data_dirs() - initial_dirs) == 3
        raise InterruptedError
    assert (
        len(list_data_dirs() - initial_dirs),
        existing_df.count(),
        output_df.count(),
    ) == (1, 3, 3)

    result_df = workspace.keeps_only_result(
        lambda df: workspace.store(workspace.materialise(df))
    )(existing_df)
    assert (len(list_data_dirs() - initial_dirs), result_df.count()) == (2, 3)
