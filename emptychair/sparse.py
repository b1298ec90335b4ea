"""A batch of sparse vectors as NumPy arrays, for the numeric work inside one task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class SparseRows(NamedTuple):
    """Vectors as two matrices with a row each. Shorter vectors are padded in front with amounts of 0 in slot 0."""

    slots: np.ndarray
    amounts: np.ndarray

    @classmethod
    def of(
        cls, slots: pa.Array | pa.ChunkedArray, amounts: pa.Array | pa.ChunkedArray
    ) -> SparseRows:
        """From the Arrow form of the ``slots`` and ``amounts`` columns."""
        lengths = pc.list_value_length(slots).to_numpy()
        longest = lengths.max(initial=1)
        filled = np.arange(longest) >= longest - lengths[:, None]
        rows = cls(
            np.zeros(filled.shape, np.int32, order="F"),
            np.zeros(filled.shape, order="F"),
        )
        rows.slots[filled] = pc.list_flatten(slots).to_numpy()
        rows.amounts[filled] = pc.list_flatten(amounts).to_numpy()
        return rows

    @property
    def size(self) -> int:
        """The number of vectors."""
        return len(self.slots)

    def take(self, rows: np.ndarray | slice) -> SparseRows:
        """Only the given ``rows``."""
        return self._make((self.slots[rows], self.amounts[rows]))

    def dense(self, width: int) -> np.ndarray:
        """The rows as a matrix of ``width`` columns."""
        cells = np.arange(self.size)[:, None] * width + self.slots
        return np.bincount(
            cells.ravel(), self.amounts.ravel(), self.size * width
        ).reshape(self.size, width)

    def columns(self, slots: np.ndarray) -> np.ndarray:
        """The rows as a matrix of only these distinct ``slots``."""
        places = np.full(
            max(self.slots.max(initial=0), slots.max(initial=0)) + 1, len(slots)
        )
        places[slots] = np.arange(len(slots))
        return self._replace(slots=places[self.slots]).dense(len(slots) + 1)[:, :-1]

    def dot(self, coefficients: np.ndarray) -> np.ndarray:
        """Each row's product with one dense vector, or with each of several. Equal rows agree to the last bit."""
        return sum(
            coefficients.take(slots, axis=-1) * amounts
            for slots, amounts in zip(self.slots.T, self.amounts.T)
        )
