"""Tests for per-task memory usage and payload size when training linear models."""

import tracemalloc

import numpy as np
import pytest

from emptychair.ml import data as training_data
from emptychair.ml.curvature import SparsityPattern
from emptychair.ml.newton import SparseInputs
from emptychair.sparse import SparseRows

SIZE, ENTRIES, LEVELS = 5_000, 20, 4


@pytest.fixture(scope="module")
def rows():
    """Return one-hot encoded rows, with the first feature missing from every third row."""
    slots = np.random.default_rng(0).integers(
        0, LEVELS, (SIZE, ENTRIES)
    ) + LEVELS * np.arange(ENTRIES)
    amounts = np.ones(slots.shape)
    slots[::3, 0] = amounts[::3, 0] = 0
    return SparseRows(slots.astype(np.int32), amounts)


def test_hessian_is_accumulated_without_copying_block(rows):
    width = ENTRIES * LEVELS
    weights = np.random.default_rng(1).random((1, SIZE))
    pattern = SparsityPattern.full(width + 1)
    design_matrix = np.column_stack([rows.dense(width), np.ones(SIZE)])
    inputs = SparseInputs(rows, width, pattern.cells)
    tracemalloc.start()
    (products,) = inputs.products(weights)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert products == pytest.approx(
        ((design_matrix.T * weights) @ design_matrix)[pattern.rows, pattern.columns]
    )
    assert peak_bytes < 3 * rows.amounts.nbytes


def test_packing_compresses_one_hot_values_losslessly(rows):
    packed = training_data._pack_block(
        training_data.Block(
            0, np.zeros(SIZE, np.uint64), np.zeros(SIZE, np.int32), rows
        )
    )
    (block,) = training_data._unpack_blocks([packed])
    assert np.array_equal(block.rows.amounts, rows.amounts)
    assert packed["amounts"].nbytes < rows.amounts.nbytes / 20
