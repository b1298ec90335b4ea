"""Tests for DataFrame utilities and ordering across partitions."""

from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from emptychair.operators import frames, ordering
from emptychair.operators.frames import create_local_table
from emptychair.workspace import materialise, output_folder, shared_folder
from tests.support import assert_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return randomly ordered rows where two thirds share a hot key and some have a null key."""
    ids = np.random.default_rng(0).permutation(300).tolist()
    rows = [
        (
            "hot" if row_id % 3 else [None, "a", "b"][row_id % 9 // 3],
            row_id,
            row_id // 7,
        )
        for row_id in ids
    ]
    return create_local_table(spark, rows, "name string, id int, day int")


def test_require_columns_reports_missing_columns(skewed):
    with pytest.raises(ValueError, match="visits lacks required columns: age, sex"):
        frames.require_columns(skewed, ["id", "sex", "age"], "visits")


def test_union_fills_missing_columns_and_all_null_columns_can_be_dropped(spark):
    first_df = create_local_table(spark, [(1, "nan")] * 2, "a int, b string")
    second_df = create_local_table(spark, [(3, 2)], "c int, a int")
    union_df = frames.nullify_missing_text(frames.union_by_name([first_df, second_df]))
    assert_rows(union_df, [(1, None, None), (1, None, None), (2, None, 3)])
    assert frames.drop_empty_columns(union_df).columns == ["a", "c"]
    assert frames.columns_matching(union_df.columns, "[bc]") == ["b", "c"]


def test_conflicting_headers_raise(spark):
    df = create_local_table(spark, [], "Rut string, RutPaciente string")
    with pytest.raises(ValueError, match="patient"):
        frames.harmonise_headers(df, {"patient": ["rut", "rutpaciente"]})


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10**6, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_group_summary_is_broadcast_only_below_size_threshold(
    skewed, monkeypatch, capsys, limit, strategy
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", limit)
    joined_df = frames.join_group_summary(
        skewed, skewed.groupBy("name").count(), ["name"]
    )
    joined_df.explain()
    assert strategy in capsys.readouterr().out
    group_sizes = Counter(row.name for row in skewed.collect())
    assert_rows(joined_df, [(*row, group_sizes[row.name]) for row in skewed.collect()])
    assert (
        frames.filter_by_keys(
            skewed, materialise(skewed.filter("id < 3").select("name"))
        ).count()
        == 234
    )


def test_replicated_rows_span_partitions(spark, monkeypatch):
    monkeypatch.setattr(frames, "COPIES_PER_CHUNK", 4)
    replicated_df = frames.replicate_rows(
        create_local_table(spark, [("a", 10), ("b", 0)], "name string, n bigint"),
        "n",
        "number",
    )
    assert_rows(replicated_df, [("a", 10, copy_number) for copy_number in range(1, 11)])
    assert replicated_df.select(spark_partition_id()).distinct().count() == 3


@pytest.mark.parametrize("by", [[], ["name"]])
def test_rows_are_numbered_in_order(skewed, by):
    rows = skewed.collect()
    ids_in_group = {
        row: [other.id for other in rows if not by or other.name == row.name]
        for row in rows
    }
    expected = [
        (*row, sum(other >= row.id for other in ids), len(ids))
        for row, ids in ids_in_group.items()
    ]
    assert_rows(
        ordering.number_rows(skewed, [desc("id")], by).select(
            *skewed.columns, "seq", "group_size"
        ),
        expected,
    )
    assert ordering.number_rows(skewed.filter("id < 0"), ["id"], by).isEmpty()


@pytest.mark.parametrize(("order", "ties"), [("id", False), ("day", True)])
def test_prefix_sums_span_range_buckets_of_hot_key(skewed, order, ties):
    bucketed_df = materialise(ordering.assign_range_buckets(skewed, ["name"], [order]))
    assert (
        bucketed_df.filter("name = 'hot'")
        .select(ordering.BUCKET_COLUMN)
        .distinct()
        .count()
        > 1
    )
    prefix_sums_df = ordering.with_prefix_sums(
        bucketed_df, ["name"], [order], {"earlier": col("id")}, ties
    )
    rows = skewed.collect()
    expected = [
        (
            row.id,
            sum(o.id for o in rows if o.name == row.name and o[order] < row[order]),
        )
        for row in rows
    ]
    assert_rows(prefix_sums_df.select("id", "earlier"), expected)


def test_ntile_index_puts_larger_buckets_first(spark):
    positions_df = create_local_table(
        spark,
        [(n, size) for size in (2, 9, 11) for n in range(1, size + 1)],
        "n int, size int",
    )
    expected = [
        (n, size, bucket)
        for size in (2, 9, 11)
        for bucket, positions in enumerate(np.array_split(range(1, size + 1), 3))
        for n in positions.tolist()
    ]
    assert_rows(
        positions_df.withColumn("run", ordering.ntile_index("n", "size", 3)), expected
    )


def test_default_output_dir_is_unique_and_under_checkpoint_dir(spark):
    assert output_folder(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert output_folder(spark, "job") != output_folder(spark, "job")


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
