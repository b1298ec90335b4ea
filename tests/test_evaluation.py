"""Tests for metrics, ROC curves and thresholds against worked examples and brute-force results."""

from datetime import datetime

import numpy as np
import pytest

from emptychair.operators import roc
from emptychair.operators.evaluation import confusion_and_auc
from emptychair.operators.frames import create_local_table
from tests.support import pairwise_auc, write_table

SCORES = [
    (1, 0.9),
    (1, 0.8),
    (0, 0.7),
    (1, 0.605),
    (0, 0.605),
    (0, 0.555),
    (1, 0.4),
    (0, 0.3),
    (0, 0.2),
    (0, 0.1),
]


def store_scores(input_dir, scores_by_model):
    common_fields = {
        "site": "regional",
        "specialty": "Piel",
        "appt_at": datetime(2020, 1, 1),
        "predicted": 0,
    }
    rows = [
        {
            **common_fields,
            "case_id": case_id,
            "model_name": name,
            "truth": label,
            "p1": p1,
        }
        for name, scores in scores_by_model.items()
        for case_id, (label, p1) in enumerate(scores)
    ]
    return write_table(input_dir, "archived_scores", rows)


@pytest.fixture
def scores_dir(tmp_path):
    return store_scores(
        tmp_path / "in",
        {"m": [*SCORES, (None, 0.5), (2, 0.5), (1, None), (1, np.nan), (1, 1.5)]},
    )


def test_exact_and_approximate_auc_match_reference_across_score_distributions(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random(4_000) < 0.3).astype(int)
    base_scores = (rng.random(len(labels)) + 0.3 * labels) / 1.3
    distributions = {
        "spread": base_scores,
        "bunched": 0.5 + base_scores * 1e-9,
        "tied": base_scores.round(1),
        "constant": base_scores * 0,
    }
    rows = [
        (name, label, 0, p1)
        for name, scores in distributions.items()
        for label, p1 in zip(labels, scores)
    ]
    scores_df = create_local_table(
        spark,
        [*rows, ("lone", 0, 0, 0.5)],
        "name string, truth int, predicted int, p1 double",
    )

    expected_aucs = {
        name: pairwise_auc(labels, scores) for name, scores in distributions.items()
    }
    exact_df = confusion_and_auc(scores_df, ["name"]).select("name", "roc_auc")
    assert dict(exact_df.collect()) == pytest.approx(
        {**expected_aucs, "lone": None}, abs=1e-12
    )
    approx_aucs = {
        row.name: row for row in roc.approximate_auc(scores_df, ["name"]).collect()
    }
    assert approx_aucs.pop("lone")[1:] == (0, 1, None, None, None)
    for name, row in approx_aucs.items():
        assert row.auc_low - 1e-12 <= expected_aucs[name] <= row.auc_high + 1e-12
        assert row.auc_low <= row.auc <= row.auc_high <= row.auc_low + 0.01
