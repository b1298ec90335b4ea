"""The learned numbers of the simple models, and how each scores a batch of vectors inside a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Protocol

import numpy as np

from emptychair.ml.cuts import Cuts
from emptychair.ml.trees import Nodes
from emptychair.sparse import SparseRows

Scores = dict[str, np.ndarray]

_ROWS_PER_LAYER = 512


class Scorer(Protocol):
    """Gives each vector a ``prediction``, a no-show probability ``p1`` and the numbers named in ``details``."""

    details: tuple[str, ...]

    def score(self, rows: SparseRows) -> Scores: ...


def sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic curve, without overflow."""
    small = np.exp(-np.abs(x))
    return np.where(x >= 0, 1, small) / (1 + small)


def gaussian_kernel(
    rows: SparseRows, landmarks: SparseRows, gamma: float
) -> np.ndarray:
    """``exp(-gamma * squared distance)`` of each row to each landmark."""
    slots = np.unique(landmarks.slots)
    exponents = rows.columns(slots) @ (2 * gamma * landmarks.columns(slots)).T
    exponents -= gamma * np.square(rows.amounts).sum(axis=1)[:, None]
    exponents -= gamma * np.square(landmarks.amounts).sum(axis=1)
    return np.exp(exponents, out=exponents)


def _scores_from_probability(p1: np.ndarray, **details: np.ndarray) -> Scores:
    return {"prediction": (p1 > 0.5).astype(np.int32), "p1": p1, **details}


@dataclass(frozen=True)
class Prior:
    """The share of no-shows as everyone's ``p1``."""

    p1: float
    details = ()

    def score(self, rows: SparseRows) -> Scores:
        return _scores_from_probability(np.full(rows.size, float(self.p1)))


@dataclass(frozen=True)
class Logistic:
    """A logistic regression. ``objective`` is the minimum that its fit reached, per unit of case weight."""

    coefficients: np.ndarray
    intercept: float
    objective: float
    details = ()

    def score(self, rows: SparseRows) -> Scores:
        return _scores_from_probability(
            sigmoid(rows.dot(self.coefficients) + self.intercept)
        )


@dataclass(frozen=True, kw_only=True)
class LinearMachine:
    """A support vector machine. The sign of ``margin`` decides, and ``p1`` is a logistic curve of it."""

    coefficients: np.ndarray
    intercept: float
    curve_slope: float = 1.0
    curve_offset: float = 0.0
    details = ("margin",)

    def margins(self, rows: SparseRows) -> np.ndarray:
        """The signed decision values."""
        return rows.dot(self.coefficients) + self.intercept

    def score(self, rows: SparseRows) -> Scores:
        margin = self.margins(rows)
        p1 = sigmoid(self.curve_slope * margin + self.curve_offset)
        return {"prediction": (margin > 0).astype(np.int32), "p1": p1, "margin": margin}


@dataclass(frozen=True, kw_only=True)
class KernelMachine(LinearMachine):
    """A machine that is linear in the Gaussian kernels around some landmark vectors."""

    landmark_slots: np.ndarray
    landmark_amounts: np.ndarray
    gamma: float

    def margins(self, rows: SparseRows) -> np.ndarray:
        kernels = gaussian_kernel(
            rows, SparseRows(self.landmark_slots, self.landmark_amounts), self.gamma
        )
        # A matrix product's last bits depend on a row's place in the batch; rounding makes equal vectors tie.
        return np.round(kernels @ self.coefficients + self.intercept, 9)


@dataclass(frozen=True)
class Votes:
    """Boosted one-split trees. ``p1`` is their ``vote_share``, the weighted share that votes for a no-show.

    Attributes:
        splits: Rows of slot, cut, and the share that a case gains at or below and above the cut.
        undecided: The share that every case gets from members without trees.
    """

    splits: np.ndarray
    undecided: float
    details = ("vote_share",)

    def score(self, rows: SparseRows) -> Scores:
        splits = self.splits.reshape(-1, 4)
        slots, places = np.unique(splits[:, 0].astype(int), return_inverse=True)
        values = np.asfortranarray(rows.columns(slots))
        share = np.full(rows.size, float(self.undecided))
        for place, (_, cut, low, high) in zip(places, splits):
            share += np.where(values[:, place] <= cut, low, high)
        share = np.minimum(share, 1.0)
        return _scores_from_probability(share, vote_share=share)


@dataclass(frozen=True)
class Forest:
    """Trees, as the arrays of their ``Cuts`` and ``Nodes``. ``p1`` is the mean of the ``shares`` of a case's leaves."""

    cut_slots: np.ndarray
    cut_values: np.ndarray
    roots: np.ndarray
    firsts: np.ndarray
    spans: np.ndarray
    children: np.ndarray
    shares: np.ndarray
    details = ()

    @property
    def cuts(self) -> Cuts:
        """The bins that the splits refer to."""
        return Cuts(self.cut_slots, self.cut_values, self.cut_values)

    def leaves(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        """Tree by tree, the leaf of each case."""
        nodes = Nodes(
            self.firsts.astype(bins.dtype), self.spans.astype(bins.dtype), self.children
        )
        return (nodes.walk(np.full(bins.shape[1], root), bins) for root in self.roots)

    def score(self, rows: SparseRows) -> Scores:
        return _scores_from_probability(
            sum(map(self.shares.take, self.leaves(self.cuts.bin_matrix(rows))))
            / len(self.roots)
        )


@dataclass(frozen=True)
class BoostedTrees(Forest):
    """Trees in which the ``shares`` of a case's leaves add up to half the log odds of a no-show."""

    def score(self, rows: SparseRows) -> Scores:
        return _scores_from_probability(
            sigmoid(
                2 * sum(map(self.shares.take, self.leaves(self.cuts.bin_matrix(rows))))
            )
        )


@dataclass(frozen=True)
class Network:
    """A fully connected network with layers of these ``sizes``: logistic units, and a softmax over the two classes."""

    sizes: Sequence[int]
    weights: np.ndarray
    details = ()

    def layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Views of the ``weights``: for each layer a matrix with a row per input, and the biases."""
        layers, rest = [], self.weights
        for inputs, units in pairwise(self.sizes):
            own = rest[: (inputs + 1) * units].reshape(-1, units)
            rest = rest[(inputs + 1) * units :]
            layers.append((own[:-1], own[-1]))
        return layers

    def _margins(self, rows: SparseRows) -> np.ndarray:
        """Summed without matrix products, whose last bits depend on a row's place, so that equal vectors tie."""
        (matrix, bias), *later = self.layers()
        units = (
            np.einsum("ij,ijk->ik", rows.amounts, matrix.take(rows.slots, axis=0))
            + bias
        )
        for matrix, bias in later:
            units = np.einsum("ij,jk->ik", sigmoid(units), matrix) + bias
        return units[:, 1] - units[:, 0]

    def score(self, rows: SparseRows) -> Scores:
        steps = np.array_split(np.arange(rows.size), rows.size // _ROWS_PER_LAYER + 1)
        return _scores_from_probability(
            sigmoid(np.concatenate([self._margins(rows.take(some)) for some in steps]))
        )


SCORERS = {
    scorer.__name__: scorer
    for scorer in (
        Prior,
        Logistic,
        LinearMachine,
        KernelMachine,
        Votes,
        Forest,
        BoostedTrees,
        Network,
    )
}
