"""Batched Newton's method for regularised linear models.

A hyperparameter search needs dozens of fits on overlapping samples, and a first-order solver takes about a hundred
passes per fit. Here one pass aggregates the gradient and Hessian of every fit, so all converge in ten to twenty passes.
A Hessian can grow quadratically with the number of features, so large systems are solved on the executors and only the
Newton steps are returned to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from emptychair.ml import curvature
from emptychair.ml.curvature import SparsityPattern, lower_triangle_index
from emptychair.ml.data import Block, FitSpec, TrainingData, fits_by_part
from emptychair.sparse import SparseRows

MOST_PASSES = 200
_ROUNDING_NOISE = 1e-11
_CELLS_SCHEMA = pa.schema({"cell": pa.int64()})

# A value with its first and second derivatives.
Derivatives = tuple[np.ndarray, np.ndarray, np.ndarray]

# Maps margins, labels and stages, indexed as in Trial, to the per-sample loss and its derivatives at the last margin.
Loss = Callable[[np.ndarray, np.ndarray, np.ndarray], Derivatives]


class Trial(NamedTuple):
    """The parameter vectors to evaluate in one pass for the ``chosen`` fits.

    Attributes:
        points: Previous iterates, oldest first, followed by the candidate. Indexed by iterate and fit.
        stages: The number of full steps taken before each point. A loss may reduce its smoothing at each stage.
    """

    chosen: np.ndarray
    points: np.ndarray
    stages: np.ndarray


def _with_intercept(rows: SparseRows, width: int) -> SparseRows:
    slots = np.vstack([rows.slots.T, np.full(rows.size, width)])
    return SparseRows(slots.T, np.vstack([rows.amounts.T, np.ones(rows.size)]).T)


def _entries(
    vectors: SparseRows,
) -> Iterator[tuple[np.ndarray | slice, Iterator[tuple[np.ndarray, np.ndarray]]]]:
    """For each entry position, yield the rows where it is nonzero and an iterator over its outer-product terms.

    A term holds the Hessian cell indices and the products of the entry with itself or a later entry. Terms are
    generated lazily so their arrays stay in the CPU cache. Entries that are nonzero in every row are not copied.
    """
    slots = vectors.slots.T
    amounts = vectors.amounts.T
    row_offsets = lower_triangle_index(np.arange(slots.max() + 1), 0).take(slots)

    def iter_pairs(
        entry: int, rows: np.ndarray | slice
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        entry_slots = slots[entry][rows]
        entry_amounts = amounts[entry][rows]
        for other in range(entry, len(slots)):
            yield row_offsets[other][rows] + entry_slots, amounts[other][
                rows
            ] * entry_amounts

    for entry, is_nonzero in enumerate(amounts != 0):
        rows = slice(None) if is_nonzero.all() else np.flatnonzero(is_nonzero)
        yield rows, iter_pairs(entry, rows)


def nonzero_hessian_cells(rows: SparseRows, width: int) -> np.ndarray:
    """Return the sorted indices of the Hessian cells that these vectors and the intercept contribute to."""
    entries = _entries(_with_intercept(rows, width))
    return np.unique(
        np.concatenate([pd.unique(cells) for _, pairs in entries for cells, _ in pairs])
    )


def compute_hessian_pattern(data: TrainingData) -> SparsityPattern:
    """Compute the Hessian's sparsity pattern.

    If the Hessian fits in the dense block, use the full pattern, since finding its zeros is not worth a pass.
    """
    width = data.width
    if width < curvature.DENSE_SLOTS:
        return SparsityPattern.full(width + 1)
    cells = data.blocks.emit(
        lambda block: [
            pa.record_batch([nonzero_hessian_cells(block.rows, width)], _CELLS_SCHEMA)
        ],
        _CELLS_SCHEMA,
    )
    return SparsityPattern(cells.distinct().toArrow()["cell"].to_numpy(), width + 1)


class SparseInputs:
    """A block's sparse design matrix, with a trailing intercept column. ``weights`` arguments have one row per fit."""

    def __init__(self, rows: SparseRows, width: int, cells: np.ndarray):
        self.rows = _with_intercept(rows, width)
        self.size = width + 1
        self.cells = cells

    def margins(self, points: np.ndarray) -> np.ndarray:
        """Return the dot product of each parameter vector with each input row."""
        return self.rows.dot(points)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the input rows for each fit."""
        slots = self.rows.slots.T.ravel()
        amounts = self.rows.amounts.T
        return np.array(
            [
                np.bincount(slots, (amounts * fit_weights).ravel(), self.size)
                for fit_weights in weights
            ]
        )

    def products(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the rows' outer products for each fit, restricted to ``cells``."""
        matrices = np.zeros((len(weights), len(self.cells)))
        cell_index = pd.Index(self.cells)
        has_gaps = self.cells[-1] >= len(self.cells)
        for rows, pairs in _entries(self.rows):
            row_weights = [fit_weights[rows] for fit_weights in weights]
            for cells, products in pairs:
                positions = cell_index.get_indexer(cells) if has_gaps else cells
                for matrix, fit_weights in zip(matrices, row_weights):
                    np.add.at(matrix, positions, products * fit_weights)
        return matrices


class DenseInputs:
    """The dense counterpart of :class:`SparseInputs`, for features derived from the vectors."""

    def __init__(self, values: np.ndarray):
        self.matrix = np.column_stack([values, np.ones(len(values))])

    def margins(self, points: np.ndarray) -> np.ndarray:
        return points @ self.matrix.T

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return weights @ self.matrix

    def products(self, weights: np.ndarray) -> np.ndarray:
        scaled = (
            self.matrix * np.sqrt(fit_weights)[:, None] for fit_weights in weights
        )
        return np.array(
            [(rows.T @ rows)[np.tril_indices(rows.shape[1])] for rows in scaled]
        )


def class_weights(data: TrainingData, fit: FitSpec) -> np.ndarray:
    """Return the sample weight for each class: balanced, unless the fit sets ``positive_weight``."""
    positive_weight = fit.settings.get("positive_weight")
    return (
        data.balanced_weights(fit.parts)
        if positive_weight is None
        else np.array([1.0, positive_weight])
    )


def sums_per_fit(pattern: SparsityPattern) -> int:
    """Return the length of one fit's aggregation buffer, which holds its loss, gradient and Hessian."""
    return 1 + pattern.size + len(pattern.cells)


def propose_newton_step(
    pattern: SparsityPattern, value: float, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Return the objective value, the squared Newton decrement and the Newton step, packed into one array."""
    step = -pattern.solve(hessian, gradient)
    return np.append([value, -(gradient * step).sum()], step)


@dataclass(frozen=True)
class Objectives:
    """The objectives of several fits: weighted loss plus ``coefficients @ penalty @ coefficients / (2 * c)``.

    A point holds the coefficients of ``inputs``, followed by the unpenalised intercept. The ``penalty`` matrix and
    all Hessians share the sparsity ``pattern``.
    """

    data: TrainingData
    fits: Sequence[FitSpec]
    inputs: Callable[[SparseRows], SparseInputs | DenseInputs]
    pattern: SparsityPattern
    penalty: np.ndarray

    def origin(self) -> np.ndarray:
        """Return an all-zero parameter vector for each fit."""
        return np.zeros((len(self.fits), self.pattern.size))

    def proposals(self, loss: Loss, trial: Trial) -> list[np.ndarray]:
        """Evaluate :func:`propose_newton_step` for each objective in ``trial``, in one pass over the data."""
        fits = [self.fits[fit_index] for fit_index in trial.chosen]
        points = trial.points[-1]
        build_inputs = self.inputs
        pattern = self.pattern
        penalty = self.penalty
        size = points.shape[1]
        reg_strengths = 1 / np.array([[fit.settings["c"]] for fit in fits])
        reg_grads = reg_strengths * pattern.times(penalty, points)
        weight_by_class = np.array([class_weights(self.data, fit) for fit in fits])
        fit_indices_by_part = fits_by_part([fit.parts for fit in fits])

        def accumulate(sums: np.ndarray, block: Block) -> None:
            if active := fit_indices_by_part.get(block.part):
                inputs = build_inputs(block.rows)
                weights = weight_by_class[active].take(block.labels, axis=1)
                margins = inputs.margins(trial.points[:, active])
                value, first_derivative, second_derivative = loss(
                    margins, block.labels, trial.stages[:, active, None]
                )
                sums[active, 0] += (weights * value).sum(axis=1)
                sums[active, 1 : size + 1] += inputs.sums(weights * first_derivative)
                sums[active, size + 1 :] += inputs.products(weights * second_derivative)

        def propose_step(i: int, sums: np.ndarray) -> np.ndarray:
            value = sums[0] + (reg_grads[i] * points[i]).sum() / 2
            gradient = sums[1 : size + 1] + reg_grads[i]
            return propose_newton_step(
                pattern, value, gradient, sums[size + 1 :] + reg_strengths[i] * penalty
            )

        return self.data.blocks.conclusions(
            (len(fits), sums_per_fit(pattern)), accumulate, propose_step
        )


def negligible_change(values: np.ndarray, tolerance: float) -> np.ndarray:
    """Return the threshold below which a change in the objective is treated as zero."""
    return 1e-10 + tolerance * (1 + values)


def is_descent(
    trial_values: np.ndarray, before: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return whether each objective value is no worse than ``before``, allowing for rounding error."""
    return trial_values <= before * (1 + _ROUNDING_NOISE) + negligible_change(
        trial_values, tolerance
    )


def minimise(
    propose_steps: Callable[[Trial], Sequence[np.ndarray]],
    initial: np.ndarray,
    tolerance: float = 1e-15,
    last_stage: int = 0,
    history_size: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise smooth convex objectives with backtracking, returning the minimisers and objective values.

    A fit converges once it has reached ``last_stage`` and its predicted improvement is within the relative
    ``tolerance``. Each trial includes ``history_size`` previous iterates.

    Raises:
        RuntimeError: If a fit does not converge within ``MOST_PASSES`` passes.
    """
    points = np.array([initial] * (history_size + 1))
    stages = np.zeros((history_size + 1, len(initial)), int)
    values = np.full(len(initial), np.inf)
    steps = np.zeros_like(initial)
    backtracked = np.zeros(len(initial), bool)
    active = np.arange(len(initial))
    for _ in range(MOST_PASSES):
        trial = Trial(active, points[:, active], stages[:, active])
        proposals = np.array(propose_steps(trial))
        trial_values = proposals[:, 0]
        predicted_gains = proposals[:, 1]
        newton_steps = proposals[:, 2:]
        is_accepted = is_descent(trial_values, values[active], tolerance)
        accepted = active[is_accepted]
        rejected = active[~is_accepted]

        values[accepted], steps[accepted] = (
            trial_values[is_accepted],
            newton_steps[is_accepted],
        )
        points[:-1, accepted], stages[:-1, accepted] = (
            points[1:, accepted],
            stages[1:, accepted],
        )
        points[-1, accepted] += steps[accepted]
        stages[-1, accepted] += ~backtracked[accepted]

        points[-1, rejected] -= 0.75 * steps[rejected]
        steps[rejected] *= 0.25
        backtracked[active] = ~is_accepted

        within_tolerance = predicted_gains <= negligible_change(trial_values, tolerance)
        converged = is_accepted & (trial.stages[-1] >= last_stage) & within_tolerance
        active = active[~converged]
        if not len(active):
            return points[-1], values
    raise RuntimeError(f"A fit did not converge in {MOST_PASSES} passes")
