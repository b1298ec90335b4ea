"""Tests for driver result size and block caching in passes over the training data."""

import numpy as np

from emptychair.ml import data as training_data
from emptychair.ml.cuts import BinnedCases
from emptychair.ml.data import TrainingData
from emptychair.sparse import SparseRows
from tests.samples import NUM_FEATURES, one_hot_cases


def test_sparse_histogram_has_small_driver_result_size(spark, monkeypatch):
    def accumulate(sums, block):
        sums[::1_000] += block.rows.size

    dataframe_class = type(spark.range(0))
    collected = []
    to_arrow = dataframe_class.toArrow
    monkeypatch.setattr(
        dataframe_class,
        "toArrow",
        lambda df: collected.append(to_arrow(df)) or collected[-1],
    )
    with TrainingData(one_hot_cases(spark, 100), NUM_FEATURES) as data:
        histogram = data.blocks.total((50_000,), accumulate)
    assert np.array_equal(histogram, 100 * (np.arange(50_000) % 1_000 == 0))
    assert collected[-1].nbytes < histogram.nbytes / 50


def test_large_sums_are_merged_before_collect_and_match_driver_merge_exactly(
    spark, monkeypatch
):
    def accumulate(sums, block):
        sums += np.sqrt(np.arange(sums.size) + block.rows.amounts.sum()).reshape(
            sums.shape
        )

    dataframe_class = type(spark.range(0))
    collected = []
    to_arrow = dataframe_class.toArrow
    monkeypatch.setattr(
        dataframe_class,
        "toArrow",
        lambda df: collected.append(to_arrow(df)) or collected[-1],
    )
    monkeypatch.setattr(training_data, "FEWEST_CASES_PER_TASK", 50)
    monkeypatch.setattr(training_data, "MERGE_FAN_IN", 3)
    with TrainingData(one_hot_cases(spark, 400), NUM_FEATURES) as data:
        merged = data.blocks.total((10, 4_001), accumulate)
        assert data.blocks.tasks == 8 and collected[-1].nbytes < 1.01 * merged.nbytes
        monkeypatch.setattr(training_data, "COLLECTED_BYTES", 1 << 40)
        assert np.array_equal(data.blocks.total((10, 4_001), accumulate), merged)


def test_binned_blocks_stay_cached_when_identical_blocks_are_released(spark):
    with TrainingData(one_hot_cases(spark, 100), NUM_FEATURES) as data, BinnedCases(
        data
    ) as binned:
        data.blocks.rewritten(binned.cuts.binned).release()
        assert binned.blocks.packed.storageLevel.useMemory


def test_bins_are_computed_from_cached_blocks_without_rereading_source(spark):
    cases_df = one_hot_cases(spark, 100)
    with TrainingData(cases_df, NUM_FEATURES) as data:
        del data.cases
        with BinnedCases(data) as binned:
            nonzero_cuts = {
                entry
                for entry in zip(binned.cuts.slots, binned.cuts.values)
                if entry[1]
            }
    assert nonzero_cuts == {
        entry for row in cases_df.collect() for entry in zip(row.slots, row.amounts)
    }


def test_binned_block_serialization_is_compact_and_lossless():
    rng, num_rows = np.random.default_rng(0), 1_000
    keys = rng.integers(0, 2**64, num_rows, np.uint64)
    labels = rng.integers(0, 2, num_rows, np.int32)
    bins = SparseRows(
        rng.integers(0, 600, (num_rows, 11), np.int32), np.zeros((num_rows, 0))
    )
    packed = training_data._pack_block(training_data.Block(3, keys, labels, bins))
    (block,) = training_data._unpack_blocks([packed])
    assert all(map(np.array_equal, (*block[:3], *block.rows), (3, keys, labels, *bins)))
    assert packed.nbytes < 32 * num_rows
