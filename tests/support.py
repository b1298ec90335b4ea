"""Shared test helpers."""

from __future__ import annotations

import csv
import json
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from emptychair.operators.frames import create_local_table
from emptychair.plans.sql import build_statement


def data_folder(scale: str) -> str:
    """Return the test data directory for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    """Run the reference SQL query ``name`` over the tables in ``data_dir``."""
    return run_sql(data_dir, build_statement(name))


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | list)
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that two tables have the same rows in any order, comparing floats with a relative tolerance of 1e-9."""
    actual_rows = _sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected):
        assert row == expected_row or _is_close(
            row, expected_row
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows instead of {len(expected)}"


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows."""
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert (
        actual.schema.simpleString() == schema.simpleString()
    ), f"{actual.dtypes} != {schema.simpleString()}"
    assert_rows(actual, zip(*[column.to_pylist() for column in expected.columns]))


def evaluate(
    spark: SparkSession, column: Column, values: Sequence, schema: str = "value string"
) -> list:
    """Evaluate ``column`` for each input value. Pass tuples if ``schema`` has multiple columns."""
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in create_local_table(spark, rows, schema)
        .coalesce(1)
        .select(column)
        .collect()
    ]


def write_table(folder: Path, name: str, rows: Sequence[Mapping]) -> str:
    """Write ``rows`` as the input table ``name``, filling missing columns with nulls, and return the folder."""
    schema = pq.read_schema(
        Path(data_folder("sf0.001")) / f"{name}.parquet"
    ).remove_metadata()
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), folder / f"{name}.parquet")
    return str(folder)


def write_files(folder: Path, files: Mapping[str, bytes | str]) -> str:
    """Write each file to its relative path under ``folder`` and return the folder."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def csv_records(folder: Path) -> list[dict[str, str]]:
    """Read the records from all CSV files under ``folder`` using a parser independent of Spark."""
    records = []
    for path in sorted(folder.rglob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def json_records(folder: Path) -> list[dict]:
    """Read the records from all JSON Lines files under ``folder``."""
    return [
        json.loads(line)
        for path in sorted(folder.rglob("*.json"))
        for line in path.read_bytes().splitlines()
    ]


def dense(rows: Sequence, width: int) -> np.ndarray:
    """Convert collected sparse rows (indices in ``slots``, values in ``amounts``) to a dense matrix."""
    matrix = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        matrix[i, row["slots"]] = row["amounts"]
    return matrix


def squared_distances(vectors: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances, with infinity on the diagonal."""
    distances = np.array(
        [np.square(vectors - vector).sum(axis=1) for vector in vectors]
    )
    np.fill_diagonal(distances, np.inf)
    return distances


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by comparing every positive sample with every negative sample."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )
