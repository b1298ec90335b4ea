"""Tests for hyperparameter candidate sampling in the restartable study."""

import gzip
import json
from dataclasses import replace

import numpy as np
import pytest

from emptychair.ml.families import ALL_FAMILIES, GRADIENT_BOOSTING, LOGISTIC, SVM


def test_grid_candidates_are_distinct_and_deterministic():
    for family in ALL_FAMILIES:
        candidates = family.candidates(10)
        assert len({json.dumps(candidate) for candidate in candidates}) == 10
        assert candidates == family.candidates(10) != family.candidates(10, seed=12)


def test_equivalent_grid_candidates_are_deduplicated():
    assert sum(params["kernel"] == "linear" for params in SVM.candidates(100)) == 4
    linear_candidates = [
        params
        for params in GRADIENT_BOOSTING.candidates(10**6)
        if params["booster"] == "linear"
    ]
    assert linear_candidates == [
        {"booster": "linear", "positive_weight": weight} for weight in (3, 4, 5)
    ]
