"""Tests for train/test splitting and model training from wide CSV feature tables."""

import csv
import gzip

import numpy as np
import pytest

from emptychair.operators.encoding import infer_one_hot_ranges
from emptychair.plans.feature_tables import train_from_feature_table
from emptychair.sources.feature_tables import FeatureTable
from tests.samples import CATEGORIES, one_hot_cases
from tests.solvers import fit_logistic
from tests.support import csv_records

HEADER = [
    "rate",
    "dept:Piel",
    "missed",
    "dept:PIEL",
    "dept:Oído Medio",
    "day",
    "rate ",
    'a,"b"\nc',
]
ROWS = [
    [0.5, 1, 1, 0, 0, 1, 2, 0],
    [0.0, 0, 0, 1, 0, 2, 0, 1],
    [1.0, 0, 0, 0, 1, 3, 1, 0],
    [0.2, 0, 0, 0, 0, 4, -1, 1],
    [0.9, 0, 1, 0.5, 0.5, 9, 3, 0],
    [0.1, 1, 0, 0, 0, 10, 0, 0],
]


def train(spark, input_dir, rows):
    with (input_dir / "wide.csv").open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([HEADER, *reversed(rows)])
    options = {
        "label": "missed",
        "keys": {"day": "int"},
        "specialty_pattern": "^dept:",
        "resampler": "undersample",
    }
    return sorted(
        train_from_feature_table(
            spark, str(input_dir), f"{input_dir}/out", "wide.csv", **options
        ).collect()
    )


def test_training_outputs_match_worked_example(spark, tmp_path):
    result = train(spark, tmp_path, ROWS)
    output_dir = tmp_path / "out"
    assert [row[:5] for row in result] == [
        (1, 1, "train", "piel", "train"),
        (2, 0, "train", "piel", "train"),
        (3, 0, "train", "oidomedio", None),
        (4, 0, "train", "piel", "train"),
        (9, 1, "test", "piel", "test"),
        (10, 0, "test", "piel", "test"),
    ]
    x = np.delete(ROWS, [2, 5], axis=1)
    y = np.array([row[2] for row in ROWS])
    assert [row.p1 for row in result] == pytest.approx(
        [None] * 4 + fit_logistic(x[:4], y[:4])(x[4:]).tolist()
    )

    written_rows = sorted(
        list(map(float, record.values()))
        for record in csv_records(output_dir / "train")
    )
    assert written_rows == [
        [row[5], row[2], *features] for row, features in zip(ROWS[:4], x)
    ]
    assert sorted(
        record["missed"] for record in csv_records(output_dir / "rebalanced")
    ) == ["0", "1"]
    first_record, _ = csv_records(
        output_dir / "specialties" / "specialty_set=piel" / "split_set=test"
    )
    assert list(first_record) == ["day", "missed", "rate", *HEADER[-2:]]
    assert csv_records(output_dir / "skipped_specialties") == [
        {"specialty_key": "oidomedio"}
    ]


def test_single_class_train_set_yields_split_without_scores(spark, tmp_path):
    result = train(spark, tmp_path, ROWS[1:5])
    assert [(row.split, row.p1) for row in result] == [("train", None)] * 2 + [
        ("test", None)
    ] * 2


def test_infers_one_hot_ranges_from_vectors(spark):
    assert infer_one_hot_ranges(one_hot_cases(spark, 300)) == list(CATEGORIES)


@pytest.mark.parametrize(("ending", "opener"), [("csv", open), ("csv.gz", gzip.open)])
def test_write_preserves_integer_indicators_and_source_compression(
    spark, tmp_path, ending, opener
):
    text = "day,missed,rate,a,b\n1,0,0.25,1,0\n2,1,-1.0E-9,0,1\n"
    path = str(tmp_path / f"wide.{ending}")
    with opener(path, "wt") as file:
        file.write(text)
    table = FeatureTable.at(spark, path, "missed", {"day": "int"})
    table.write(table.read(spark, path), str(tmp_path / "set"))
    (part_file,) = (tmp_path / "set").glob(f"part-*.{ending}")
    with opener(part_file, "rt") as file:
        assert file.read() == text
