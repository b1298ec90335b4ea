"""One class-balanced logistic regression per group, for any number of groups of any size.

The Newton solver state is a DataFrame with one row per group. Each pass joins the sample blocks to their group's state,
computes partial sums and aggregates them into the next state. Neither keys nor coefficients are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from emptychair.functions.vectors import VECTOR_COLUMNS
from emptychair.ml import newton
from emptychair.ml.curvature import SparsityPattern, lower_triangle_index, place_of
from emptychair.ml.linear import log_loss
from emptychair.operators.frames import (
    join_group_summary,
    measure_and_hint,
    null_safe_join,
    union_by_name,
)
from emptychair.operators.splitting import balanced_weights, class_counts
from emptychair.sparse import SparseRows
from emptychair.workspace import keeps_only_result, materialise

CASES_PER_BLOCK = 50_000
_TOLERANCE = 1e-15

_FLOAT_LIST = pa.list_(pa.float64())
_BLOCK_SCHEMA = pa.schema(
    {
        "group": pa.string(),
        **dict.fromkeys(["labels", "weights", "slots", "amounts"], pa.binary()),
    }
)
_STATE_SCHEMA = pa.schema(
    {
        "group": pa.string(),
        "point": _FLOAT_LIST,
        "step": _FLOAT_LIST,
        "value": pa.float64(),
        "settled": pa.bool_(),
    }
)
_SUMS_SCHEMA = pa.schema(
    [
        *_STATE_SCHEMA,
        ("loss", pa.float64()),
        ("gradient", _FLOAT_LIST),
        ("cells", pa.list_(pa.int64())),
        ("bends", _FLOAT_LIST),
    ]
)


def _pack_block(cases: pa.Table) -> pa.Table:
    cases = cases.sort_by("row_id")
    arrays = [
        cases["no_show"].to_numpy(),
        cases["weight"].to_numpy(),
        *SparseRows.of(cases["slots"], cases["amounts"]),
    ]
    return pa.table(
        [cases["group"][:1], *[[array.tobytes()] for array in arrays]], _BLOCK_SCHEMA
    )


def _block_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_struct_array()):
        column_dtypes = zip(
            _BLOCK_SCHEMA.names[1:], (np.int32, np.float64, np.int32, np.float64)
        )
        labels, weights, *entries = (
            np.frombuffer(row[name].as_buffer(), dtype) for name, dtype in column_dtypes
        )
        rows = SparseRows(*[flat.reshape(len(labels), -1) for flat in entries])
        point = row["point"].values.to_numpy()
        cells = newton.nonzero_hessian_cells(rows, len(point) - 1)
        inputs = newton.SparseInputs(rows, len(point) - 1, cells)
        loss, grad, hess = weights * np.array(log_loss(inputs.margins(point), labels))
        sums = [
            loss.sum(),
            inputs.sums(grad[None])[0],
            cells,
            inputs.products(hess[None])[0],
        ]
        yield pa.record_batch(
            [
                [value]
                for value in (
                    *(row[name].as_py() for name in _STATE_SCHEMA.names),
                    *sums,
                )
            ],
            _SUMS_SCHEMA,
        )


def _next_state(batches: Iterator[pa.RecordBatch], c: float) -> pa.RecordBatch:
    """Aggregate a group's partial sums and take a Newton step, or backtrack if the objective did not improve."""
    loss = 0.0
    gradient = 0.0
    cells = np.empty(0, np.int64)
    hessian = np.empty(0)
    for batch in batches:
        (state,) = batch.select(_STATE_SCHEMA.names).slice(0, 1).to_pylist()
        partials = {
            name: batch[name].flatten().to_numpy()
            for name in ("gradient", "cells", "bends")
        }
        loss += batch["loss"].to_numpy().sum()
        gradient = gradient + partials["gradient"].reshape(len(batch), -1).sum(axis=0)
        cells, inverse = np.unique(
            np.append(cells, partials["cells"]), return_inverse=True
        )
        hessian = np.bincount(inverse, np.append(hessian, partials["bends"]))

    point = np.array(state["point"])
    step = np.array(state["step"])
    l2_gradient = np.append(point[:-1], 0) / c
    objective = loss + l2_gradient @ point / 2
    gradient = gradient + l2_gradient
    if not newton.is_descent(objective, state["value"], _TOLERANCE):
        return pa.RecordBatch.from_pylist(
            [state | {"point": point - 0.75 * step, "step": 0.25 * step}], _STATE_SCHEMA
        )

    active, local_indices = np.unique(place_of(cells), return_inverse=True)
    pattern = SparsityPattern(
        lower_triangle_index(*local_indices.reshape(2, -1)), len(active)
    )
    step = np.zeros(len(point))
    step[active] = -pattern.solve(
        hessian + (pattern.on_diagonal & (pattern.rows < len(active) - 1)) / c,
        gradient[active],
    )
    converged = bool(
        -gradient @ step <= newton.negligible_change(objective, _TOLERANCE)
    )
    updates = {
        "point": point + step,
        "step": step,
        "value": objective,
        "settled": converged,
    }
    return pa.RecordBatch.from_pylist([state | updates], _STATE_SCHEMA)


@keeps_only_result
def fit_logistic_per_group(
    cases: DataFrame,
    group: str,
    width: int,
    c: float = 1.0,
    block_cases: int = CASES_PER_BLOCK,
) -> DataFrame:
    """Fit an ``intercept`` and ``coefficients`` for each value of the string column ``group`` that has both classes."""

    def update_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _next_state(batches, c)

    cases = cases.select(
        col(group).alias("group"), "row_id", col("no_show").cast("int"), *VECTOR_COLUMNS
    )
    counts_df = (
        cases.groupBy("group")
        .agg(*class_counts())
        .where("n_attended > 0 AND n_no_shows > 0")
    )
    num_blocks = expr(f"ceil((n_attended + n_no_shows) / {block_cases}) AS blocks")
    groups_df = materialise(counts_df.select("group", num_blocks, *balanced_weights()))
    weighted_df = (
        join_group_summary(cases, groups_df, ["group"])
        .where("blocks > 0")
        .selectExpr(
            *cases.columns,
            "IF(no_show = 1, weight_1, weight_0) AS weight",
            "pmod(xxhash64(row_id), blocks) AS block",
        )
    )
    blocks_df = materialise(
        weighted_df.groupBy("group", "block").applyInArrow(
            _pack_block, from_arrow_schema(_BLOCK_SCHEMA)
        )
    )

    zeros = f"array_repeat(0D, {width + 1})"
    state_df = groups_df.selectExpr(
        "group", zeros, zeros, "double('inf')", "false"
    ).toDF(*_STATE_SCHEMA.names)
    converged_dfs = []
    for _ in range(newton.MOST_PASSES):
        converged_dfs.append(state_df.where("settled"))
        if (unconverged_df := state_df.where("NOT settled")).isEmpty():
            fitted_df = union_by_name(converged_dfs).withColumnRenamed("group", group)
            return fitted_df.selectExpr(
                group,
                f"point[{width}] AS intercept",
                f"slice(point, 1, {width}) AS coefficients",
            )
        joined_df = null_safe_join(
            blocks_df, measure_and_hint(unconverged_df), ["group"], "inner"
        )
        partials_df = joined_df.mapInArrow(_block_sums, from_arrow_schema(_SUMS_SCHEMA))
        state_df = materialise(
            partials_df.groupBy("group").applyInArrow(
                update_state, from_arrow_schema(_STATE_SCHEMA)
            )
        )
    raise RuntimeError(f"A fit did not converge in {newton.MOST_PASSES} passes")
