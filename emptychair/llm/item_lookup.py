"""Inverted index for finding every position in a batch of texts that matches a hash from a block of items."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd

from emptychair.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets

_HITS_PER_STEP = 1 << 16


class ItemLookup:
    """An index of (item, hash) entries, deduplicated by keeping the first occurrence of each pair."""

    def __init__(self, item_idx: np.ndarray, hashes: np.ndarray) -> None:
        codes, self._hashes = pd.Index(hashes).factorize()
        self._entries = np.unique(
            item_idx * len(self._hashes) + codes, return_index=True
        )[1]
        self._items, self._codes = item_idx[self._entries], codes[self._entries]
        self._first_of_item = np.searchsorted(self._items, self._items)

    @property
    def nbytes(self) -> int:
        """The size in bytes of the underlying arrays."""
        return self._hashes.nbytes + 4 * self._entries.nbytes

    def hits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching entry indices and their positions in ``hashes``, sorted by item and position.

        An item's hits are never split across batches.
        """
        codes = self._hashes.get_indexer(hashes)
        matched_positions = np.flatnonzero(codes >= 0)
        positions_by_code = matched_positions[np.argsort(codes[matched_positions])]
        code_counts = np.bincount(codes[matched_positions], minlength=len(self._hashes))
        offsets = lengths_to_offsets(code_counts)[self._codes]
        hit_counts = code_counts[self._codes]
        for start, stop in pairwise(
            find_run_offsets(
                lengths_to_offsets(hit_counts)[self._first_of_item] // _HITS_PER_STEP
            )
        ):
            entry_idx = np.repeat(np.arange(start, stop), hit_counts[start:stop])
            positions = positions_by_code[
                concat_ranges(offsets[start:stop], hit_counts[start:stop])
            ]
            order = np.argsort(self._items[entry_idx] * len(hashes) + positions)
            yield self._entries[entry_idx[order]], positions[order]
