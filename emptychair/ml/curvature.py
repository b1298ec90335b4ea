"""Sparse Hessian matrices and a Newton step solver for any number of features.

A pair of features has an entry only if they co-occur in some sample. The levels of a categorical feature are mutually
exclusive, so even with thousands of levels the number of entries grows linearly rather than quadratically.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Number of highest-degree features solved as one dense block. Affects performance only, not the resulting step.
DENSE_SLOTS = 512
_ROWS_PER_PRODUCT = 4_096
_RESIDUAL_TOLERANCE = 1e-24


def lower_triangle_index(row: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Return the row-major packed index of a lower-triangle entry."""
    return row * (row + 1) // 2 + column


def place_of(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert packed lower-triangle indices to row and column indices."""
    rows = ((np.sqrt(8.0 * cells + 1) - 1) / 2).astype(np.int64)
    rows -= lower_triangle_index(rows, 0) > cells
    return rows, cells - lower_triangle_index(rows, 0)


class SparsityPattern:
    """Sparsity pattern of a symmetric matrix: sorted lower-triangle indices (``cells``), including the full diagonal.

    A matrix with this pattern is an array with one value per index in ``cells``.
    """

    def __init__(self, cells: np.ndarray, size: int, n_dense: int | None = None):
        self.size = size
        self.cells = np.union1d(
            cells, lower_triangle_index(np.arange(size), np.arange(size))
        )
        self.rows, self.columns = place_of(self.cells)
        self.on_diagonal = self.rows == self.columns
        degrees = np.bincount(self.rows, minlength=size) + np.bincount(
            self.columns, minlength=size
        )
        self._order = np.argsort(-degrees, kind="stable")
        self._dense = min(n_dense or DENSE_SLOTS, size)
        ranks = np.argsort(self._order)
        self._ranks = min_rank, max_rank = np.sort(
            [ranks[self.rows], ranks[self.columns]], axis=0
        )
        self._inside = np.flatnonzero(max_rank < self._dense)
        self._across = np.flatnonzero(
            (min_rank < self._dense) & (max_rank >= self._dense)
        )
        self._among_rest = np.flatnonzero((min_rank >= self._dense) & ~self.on_diagonal)
        self._in_block = np.full((self._dense, self._dense), len(self.cells))
        self._in_block[tuple(self._ranks[:, self._inside])] = self._inside
        self._in_block = np.minimum(self._in_block, self._in_block.T)

    def __reduce__(self) -> tuple:
        """Serialize only the constructor arguments; each task recomputes the derived arrays."""
        return SparsityPattern, (self.cells, self.size, self._dense)

    @classmethod
    def full(cls, size: int) -> SparsityPattern:
        """Return the pattern of a dense matrix."""
        return cls(np.arange(lower_triangle_index(size, 0)), size, size)

    def times(self, matrix: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Multiply ``matrix`` by each row of ``vectors``."""
        nonzero_idx = np.flatnonzero(matrix)
        rows = self.rows[nonzero_idx]
        columns = self.columns[nonzero_idx]
        symmetric_values = np.tile(matrix[nonzero_idx] / (1 + (rows == columns)), 2)
        row_idx = np.append(rows, columns)
        col_idx = np.append(columns, rows)
        return np.array(
            [
                np.bincount(row_idx, symmetric_values * vector[col_idx], self.size)
                for vector in vectors
            ]
        )

    def solve(self, matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
        """Solve the positive definite system ``matrix @ x = rhs`` by preconditioned conjugate gradients.

        One-hot columns are collinear with the intercept, so a small diagonal jitter keeps the matrix nonsingular.
        """
        matrix = matrix + self.on_diagonal * (1e-11 * matrix + 1e-12)
        precondition = self._eliminate(matrix)
        direction = precondition(rhs)
        if not len(self._among_rest):
            return direction
        solution = np.zeros(self.size)
        residual = rhs
        residual_norm_sq = rhs @ direction
        tolerance = _RESIDUAL_TOLERANCE * residual_norm_sq
        for _ in range(10 * self.size):
            if residual_norm_sq <= tolerance:
                return solution
            (matvec,) = self.times(matrix, direction[None])
            step_size = residual_norm_sq / (direction @ matvec)
            solution = solution + step_size * direction
            residual = residual - step_size * matvec
            correction = precondition(residual)
            direction = (
                correction + (residual @ correction) / residual_norm_sq * direction
            )
            residual_norm_sq = residual @ correction
        raise RuntimeError("A Newton step did not converge")

    def _eliminate(self, matrix: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """Build a preconditioner that exactly solves an approximation of ``matrix``.

        Entries between features outside the dense block are lumped onto the diagonal. Those features are then coupled
        only to the dense block, and are eliminated using the Schur complement.
        """
        n_dense, schur = self._dense, np.append(matrix, 0)[self._in_block]
        magnitudes = np.abs(matrix[self._among_rest])
        lumped = sum(
            np.bincount(ranks[self._among_rest], magnitudes, self.size)
            for ranks in self._ranks
        )
        diagonal = (matrix[self.on_diagonal][self._order] + lumped)[n_dense:]
        (dense_idx, sparse_idx), values = (
            self._ranks[:, self._across] - [[0], [n_dense]],
            matrix[self._across],
        )
        for start in range(0, len(diagonal), _ROWS_PER_PRODUCT):
            scaled = np.zeros((_ROWS_PER_PRODUCT, n_dense))
            in_batch = (sparse_idx >= start) & (sparse_idx < start + _ROWS_PER_PRODUCT)
            scaled[sparse_idx[in_batch] - start, dense_idx[in_batch]] = values[
                in_batch
            ] / np.sqrt(diagonal[sparse_idx[in_batch]])
            schur -= scaled.T @ scaled

        def precondition(rhs: np.ndarray) -> np.ndarray:
            dense_part, sparse_part = np.split(rhs[self._order], [n_dense])
            dense_part = np.linalg.solve(
                schur,
                dense_part
                - np.bincount(
                    dense_idx, values * (sparse_part / diagonal)[sparse_idx], n_dense
                ),
            )
            sparse_part = (
                sparse_part
                - np.bincount(sparse_idx, values * dense_part[dense_idx], len(diagonal))
            ) / diagonal
            solution = np.empty(self.size)
            solution[self._order] = np.concatenate([dense_part, sparse_part])
            return solution

        return precondition
