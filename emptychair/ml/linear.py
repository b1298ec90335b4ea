"""Logistic regression and support vector machines, where ``c`` is the inverse L2 regularisation strength.

All folds and candidates are fitted together by ``newton``, regardless of the number of features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import groupby, pairwise

import numpy as np
from pyspark.sql.functions import lit, xxhash64

from emptychair.functions.vectors import VECTOR_COLUMNS
from emptychair.ml import newton
from emptychair.ml.curvature import SparsityPattern
from emptychair.ml.data import (
    Block,
    FitSpec,
    TrainingData,
    fits_by_part,
    train_in_batches,
)
from emptychair.ml.models import ArrayModel
from emptychair.ml.newton import Derivatives
from emptychair.ml.scorers import (
    KernelMachine,
    LinearMachine,
    Logistic,
    gaussian_kernel,
    sigmoid,
)
from emptychair.sparse import SparseRows

_MARGIN_BINS = 1_024

# The hinge loss is smoothed over a width that halves at each stage, ending at about 0.001.
_HINGE_STAGES = 10

# Number of previous iterates used in each pass to estimate the dual variables of the hinge loss.
_HINGE_MEMORY = 4


def log_loss(margins: np.ndarray, labels: np.ndarray) -> Derivatives:
    """Return the per-sample logistic loss and its first and second derivatives with respect to the margin."""
    p1 = sigmoid(margins)
    return (
        np.log1p(np.exp(-np.abs(margins))) + np.maximum(margins, 0) - labels * margins,
        p1 - labels,
        p1 * (1 - p1),
    )


def _logistic_loss(
    margins: np.ndarray, labels: np.ndarray, stages: np.ndarray
) -> Derivatives:
    return log_loss(margins[-1], labels)


def _smoothed_hinge_loss(
    margins: np.ndarray, labels: np.ndarray, stages: np.ndarray
) -> Derivatives:
    """Compute the smoothed hinge loss with primal-dual Newton curvature (Chan, Golub and Mulet 1999).

    Plain Newton steps overshoot near the hinge point. A per-sample dual variable damps them, and it need not be stored
    because it is recomputed from the sample's margins at the last few iterates.
    """
    signs = 2 * labels - 1
    slacks = 1 - signs * margins
    norms = np.sqrt(slacks**2 + 0.25 ** np.minimum(stages, _HINGE_STAGES))
    dual = 0.0
    for (prev_slack, next_slack), norm in zip(pairwise(slacks), norms):
        dual = np.clip(
            (prev_slack + (1 - dual * prev_slack / norm) * (next_slack - prev_slack))
            / norm,
            -1,
            1,
        )
    slack, norm = slacks[-1], norms[-1]
    smooth_sign = slack / norm
    return (
        (slack + norm) / 2,
        -signs * (1 + smooth_sign) / 2,
        (1 - dual * smooth_sign) / (2 * norm),
    )


def _total_weight(data: TrainingData, fit: FitSpec) -> float:
    return float(newton.class_weights(data, fit) @ data.class_sizes(fit.parts))


def _linear_objectives(data: TrainingData) -> newton.Objectives:
    """Build the base objectives, with no fits yet, for models that are linear in the input features."""
    pattern = newton.compute_hessian_pattern(data)
    make_inputs = partial(newton.SparseInputs, width=data.width, cells=pattern.cells)
    return newton.Objectives(
        data,
        [],
        make_inputs,
        pattern,
        1.0 * (pattern.on_diagonal & (pattern.rows < data.width)),
    )


def train_logistic(
    data: TrainingData, fits: Sequence[FitSpec], seed: int
) -> list[ArrayModel]:
    """Train logistic regressions, using balanced class weights unless ``positive_weight`` is set."""
    if not fits:
        return []
    base_objectives = _linear_objectives(data)

    def train_batch(batch: Sequence[FitSpec]) -> list[ArrayModel]:
        objectives = replace(base_objectives, fits=batch)
        solutions, losses = newton.minimise(
            partial(objectives.proposals, _logistic_loss), objectives.origin()
        )
        return [
            ArrayModel(
                Logistic(solution[:-1], solution[-1], loss / _total_weight(data, fit))
            )
            for fit, solution, loss in zip(batch, solutions, losses)
        ]

    return train_in_batches(
        fits, newton.sums_per_fit(base_objectives.pattern), train_batch
    )


def _minimise_hinge(
    base_objectives: newton.Objectives, fits: Sequence[FitSpec]
) -> list[dict]:
    """Minimise the smoothed hinge loss and return each fit's ``coefficients`` and ``intercept``."""

    def train_batch(batch: Sequence[FitSpec]) -> list[dict]:
        objectives = replace(base_objectives, fits=batch)
        propose_steps = partial(objectives.proposals, _smoothed_hinge_loss)
        solutions, _ = newton.minimise(
            propose_steps, objectives.origin(), 1e-6, _HINGE_STAGES, _HINGE_MEMORY
        )
        return [
            {"coefficients": solution[:-1], "intercept": solution[-1]}
            for solution in solutions
        ]

    return train_in_batches(
        fits, newton.sums_per_fit(base_objectives.pattern), train_batch
    )


def _train_linear_svms(
    data: TrainingData, fits: Sequence[FitSpec]
) -> list[LinearMachine]:
    return [
        LinearMachine(**hyperplane)
        for hyperplane in _minimise_hinge(_linear_objectives(data), fits)
    ]


def _train_kernel_svms(
    data: TrainingData,
    fits: Sequence[FitSpec],
    gamma: float,
    num_landmarks: int,
    seed: int,
) -> list[LinearMachine]:
    """Train RBF SVMs on all samples, using a Nystroem approximation with ``num_landmarks`` random landmarks."""
    sampled = (
        data.cases.orderBy(xxhash64(lit(seed), "key"))
        .limit(num_landmarks)
        .select(*VECTOR_COLUMNS)
        .toArrow()
    )
    landmarks = SparseRows.of(sampled["slots"], sampled["amounts"])
    landmarks = landmarks.take(
        np.unique(np.hstack(landmarks), axis=0, return_index=True)[1]
    )

    def make_kernel_inputs(rows: SparseRows) -> newton.DenseInputs:
        return newton.DenseInputs(gaussian_kernel(rows, landmarks, gamma))

    pattern = SparsityPattern.full(landmarks.size + 1)
    penalty = np.pad(gaussian_kernel(landmarks, landmarks, gamma), (0, 1))[
        pattern.rows, pattern.columns
    ]
    hyperplanes = _minimise_hinge(
        newton.Objectives(data, [], make_kernel_inputs, pattern, penalty), fits
    )
    kernel_params = {
        "landmark_slots": landmarks.slots,
        "landmark_amounts": landmarks.amounts,
        "gamma": gamma,
    }
    return [KernelMachine(**hyperplane, **kernel_params) for hyperplane in hyperplanes]


def _calibrate(
    data: TrainingData, trained: Sequence[tuple[FitSpec, LinearMachine]]
) -> list[LinearMachine]:
    """Calibrate each SVM's margins to no-show probabilities with Platt scaling (Platt 1999).

    One pass builds a fine-grained histogram of margins per class, and the sigmoids are fitted to the bin means.
    """
    fits, svms = zip(*trained)
    fit_indices = fits_by_part([fit.parts for fit in fits])

    def update_histograms(sums: np.ndarray, block: Block) -> None:
        for index in fit_indices.get(block.part, ()):
            margins = svms[index].margins(block.rows)
            bins = block.labels * _MARGIN_BINS + (
                sigmoid(margins / 2) * (_MARGIN_BINS - 1)
            ).astype(int)
            sums[index] += [
                np.bincount(bins, weights, 2 * _MARGIN_BINS)
                for weights in (None, margins)
            ]

    counts, margin_sums = data.blocks.total(
        (len(fits), 2, 2 * _MARGIN_BINS), update_histograms
    ).transpose(1, 0, 2)
    inputs = np.stack(
        [margin_sums / np.maximum(counts, 1), np.ones_like(counts)], axis=-1
    )
    n_attended, n_no_shows = counts.reshape(-1, 2, _MARGIN_BINS).sum(axis=2).T
    smoothed_labels = np.repeat(
        np.column_stack([1 / (n_attended + 2), 1 - 1 / (n_no_shows + 2)]),
        _MARGIN_BINS,
        axis=1,
    )

    def propose_steps(trial: newton.Trial) -> list[np.ndarray]:
        x, weights, targets = (
            array[trial.chosen] for array in (inputs, counts, smoothed_labels)
        )
        loss, grad, hess = weights * np.array(
            log_loss(np.einsum("fbi,fi->fb", x, trial.points[-1]), targets)
        )
        hessians = np.einsum(
            "fb,fbc,fbc->fc", hess, x[..., pattern.rows], x[..., pattern.columns]
        )
        derivatives = zip(loss.sum(axis=1), np.einsum("fb,fbi->fi", grad, x), hessians)
        return [
            newton.propose_newton_step(pattern, *fit_derivatives)
            for fit_derivatives in derivatives
        ]

    pattern = SparsityPattern.full(2)
    platt_params, _ = newton.minimise(propose_steps, np.zeros((len(fits), 2)))
    return [
        replace(svm, curve_slope=slope, curve_offset=offset)
        for svm, (slope, offset) in zip(svms, platt_params)
    ]


def train_svm(
    data: TrainingData, fits: Sequence[FitSpec], seed: int
) -> list[ArrayModel]:
    """Train class-balanced support vector machines with calibrated probabilities.

    ``kernel`` is ``linear``, or ``rbf`` with ``gamma``. The RBF kernel is approximated from ``landmarks`` random samples:
    more landmarks improve the approximation, but the cost of a pass grows quadratically with their number.
    """

    def get_kernel_params(index: int) -> tuple:
        settings = fits[index].settings
        return {"linear": (), "rbf": (settings["gamma"], settings["landmarks"])}[
            settings["kernel"]
        ]

    svms = {}
    for kernel_params, group in groupby(
        sorted(range(len(fits)), key=get_kernel_params), key=get_kernel_params
    ):
        indices = list(group)
        group_fits = [fits[index] for index in indices]
        group_svms = (
            _train_kernel_svms(data, group_fits, *kernel_params, seed)
            if kernel_params
            else _train_linear_svms(data, group_fits)
        )
        svms.update(zip(indices, group_svms))

    trained = [(fit, svms[index]) for index, fit in enumerate(fits)]
    return list(
        map(
            ArrayModel,
            train_in_batches(trained, 4 * _MARGIN_BINS, partial(_calibrate, data)),
        )
    )
