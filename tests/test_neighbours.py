"""Tests for nearest-neighbour search against brute-force pairwise distances."""

import logging
from pathlib import Path

import numpy as np
import pytest

from emptychair.operators.frames import create_local_table
from emptychair.operators.splitting import train_set
from emptychair.plans import training_sets
from tests.samples import CASES_SCHEMA, CATEGORIES, NUM_FEATURES, one_hot_cases
from tests.support import dense, squared_distances


@pytest.fixture(scope="module")
def cases(spark):
    return one_hot_cases(spark, 300, copies=150)


def assert_nearest_neighbours(neighbours_df, rows, k, is_query, is_candidate):
    sq_distances = squared_distances(dense(rows, NUM_FEATURES)).round(9)
    expected = {
        row.row_id: sorted(
            (d, other.row_id, other.no_show)
            for d, other in zip(row_distances, rows)
            if is_candidate(row, other)
        )
        for row_distances, row in zip(sq_distances, rows)
        if is_query(row)
    }
    actual = {
        row.row_id: [(n.rounded, n.neighbour_id, n.no_show) for n in row.neighbours]
        for row in neighbours_df.collect()
    }
    assert actual == {
        row_id: [n for n in ranked[:k] if np.isfinite(n[0])]
        for row_id, ranked in expected.items()
    }


def make_same_category_cases(spark, num_rows):
    """Return cases with identical categorical features. In half of them both rates are equal, making them collinear."""
    rates = np.random.default_rng(4).random((num_rows, 2))
    rates[::2, 1] = rates[::2, 0]
    level_indices = [category.start for category in CATEGORIES]
    rows = [
        (row_id, "a", row_id % 2, [0, 1, *level_indices], [*row_rates, *[1.0] * 5])
        for row_id, row_rates in enumerate(rates.tolist())
    ]
    return create_local_table(spark, rows, CASES_SCHEMA).checkpoint()


def test_train_set_neighbour_distances_match_brute_force(spark, matrix_dir):
    split_df, layout = training_sets.read_split_vectors(spark, matrix_dir)
    train_rows = train_set(split_df).orderBy("row_id").collect()
    index_by_row_id = {row.row_id: index for index, row in enumerate(train_rows)}
    distances = squared_distances(dense(train_rows, layout.width)) ** 0.5
    neighbours = sorted(training_sets.neighbours_approx(spark, matrix_dir).collect())
    assert np.allclose(
        [row.distance for row in neighbours],
        np.sort(distances)[:, :5].ravel(),
        rtol=0,
        atol=1e-9,
    )
    for row in neighbours:
        query_index = index_by_row_id[row.row_id]
        neighbour_index = index_by_row_id[row.neighbour_id]
        assert row.distance == pytest.approx(distances[query_index, neighbour_index])
        assert row.same_class == (
            train_rows[query_index].no_show == train_rows[neighbour_index].no_show
        )
