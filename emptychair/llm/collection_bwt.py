"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

The strings are treated as left-aligned rows and processed from the last column to the first. Each column adds one
suffix per string. That suffix's sort position and its LCP with its neighbours are derived from counts in the partial
BWT. Each column therefore needs one sequential pass: read the previous file, merge in the new entries, and write the
next file (Bauer, Cox and Rosone, 2013; LCP extension by Cox et al., 2016).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

MAX_LCP = 255
BLOCK_ENTRIES = 1 << 17
_ALPHABET = np.arange(256, dtype=np.uint8)


@dataclass(frozen=True)
class _Insertions:
    """Target ``rows`` for the suffixes of ``strings``, and new LCPs (``prefixes``) of ``changed`` rows, in row order."""

    rows: np.ndarray
    strings: np.ndarray
    changed: np.ndarray
    prefixes: np.ndarray


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range. An empty range is only allowed at the end, and yields :data:`MAX_LCP`."""
    padded = np.append(values, np.uint8(MAX_LCP))
    return np.minimum.reduceat(padded, np.column_stack([starts, stops]).ravel())[
        ::2
    ].astype(np.int16)


class _InsertionScanner:
    """Computes the next column's insertions while scanning the BWT block by block.

    A suffix extended by symbol ``c`` has the same rank among suffixes starting with ``c`` as that ``c`` has in the BWT
    (LF mapping). Its LCP with its predecessor is one plus the minimum LCP since the previous ``c`` in the BWT.
    """

    def __init__(self) -> None:
        self._seen = np.zeros(256, np.int64)
        self._least_since = np.full(256, -1, np.int16)
        self._last_was_new = np.zeros(256, bool)
        self._found: list[tuple[np.ndarray, ...]] = []

    def add(
        self,
        symbols: np.ndarray,
        lcps: np.ndarray,
        is_new: np.ndarray,
        string_ids: np.ndarray,
    ) -> None:
        """Process the next block. Where ``is_new`` is set, ``string_ids`` identifies the inserted suffix's string."""
        order = np.argsort(symbols, kind="stable")
        stops = np.searchsorted(symbols, _ALPHABET, "right", order)
        counts = np.diff(stops, prepend=0)
        starts = stops - counts
        present = np.flatnonzero(counts)
        sorted_is_new = is_new.take(order)
        follows_new = np.roll(sorted_is_new, 1)
        follows_new[starts[present]] = self._last_was_new[present]

        position = np.flatnonzero(sorted_is_new | follows_new)
        row = order[position]
        symbol = symbols[row]
        rank = position - starts[symbol]
        min_lcp = _range_minima(
            lcps, np.where(rank > 0, order[position - 1] + 1, 0), row + 1
        )
        min_lcp = np.where(
            rank > 0, min_lcp, np.minimum(min_lcp, self._least_since[symbol])
        )
        self._found.append(
            (
                symbol,
                self._seen[symbol] + rank,
                min_lcp + 1,
                np.where(sorted_is_new[position], string_ids[row], -1),
            )
        )

        last_positions = stops[present] - 1
        np.minimum(self._least_since, lcps.min(), out=self._least_since)
        self._least_since[present] = _range_minima(
            lcps, order[last_positions] + 1, np.full(len(last_positions), len(lcps))
        )
        self._last_was_new[present] = sorted_is_new[last_positions]
        self._seen += counts

    def insertions(self, new_string_ids: np.ndarray, n_active: int) -> _Insertions:
        """Return the next insertions. New strings add empty suffixes, so the first ``n_active`` suffixes are empty."""
        empty_arrays = (np.empty(0, np.uint8), *np.empty((3, 0), np.int64))
        symbol, rank, lcp, string_id = map(
            np.concatenate, zip(empty_arrays, *self._found)
        )
        order = np.argsort(symbol, kind="stable")
        rows = np.concatenate(
            [
                new_string_ids,
                (n_active + (np.cumsum(self._seen) - self._seen)[symbol] + rank)[order],
            ]
        )
        string_ids = np.concatenate([new_string_ids, string_id[order]])
        lcps = np.concatenate(
            [np.zeros_like(new_string_ids), np.minimum(lcp[order], MAX_LCP)]
        )
        return _Insertions(
            rows[string_ids >= 0], string_ids[string_ids >= 0], rows, lcps
        )


def _merge_insertions(
    source: pa.NativeFile,
    sink: pa.NativeFile,
    size: int,
    insertions: _Insertions,
    symbols: np.ndarray,
    block_size: int,
) -> _InsertionScanner:
    """Merge ``source`` with ``insertions`` and write ``size`` (symbol, LCP) entries to ``sink``."""
    scanner = _InsertionScanner()
    for start in range(0, size, block_size):
        length = min(block_size, size - start)
        added, changed = (
            slice(*np.searchsorted(rows, [start, start + length]))
            for rows in (insertions.rows, insertions.changed)
        )
        rows = insertions.rows[added] - start
        entries = np.empty(length, "<u2")
        is_new = np.zeros(length, bool)
        string_ids = np.empty(length, np.int32)
        entries[rows], is_new[rows], string_ids[rows] = (
            symbols[insertions.strings[added]],
            True,
            insertions.strings[added],
        )
        entries[~is_new] = np.frombuffer(
            source.read_buffer(2 * (length - len(rows))), "<u2"
        )
        entries.view(np.uint8)[2 * (insertions.changed[changed] - start) + 1] = (
            insertions.prefixes[changed]
        )
        sink.write(entries.view(np.uint8))
        scanner.add(
            entries.astype(np.uint8),
            (entries >> 8).astype(np.uint8),
            is_new,
            string_ids,
        )
    return scanner


@contextmanager
def _scratch_dir(parent_uri: str) -> Iterator[fs.FileSystem]:
    """Create a unique temporary directory for one build, so that task attempts never share a file."""
    file_system, parent = fs.FileSystem.from_uri(parent_uri)
    temp_dir = f"{parent}/{uuid.uuid4().hex}"
    file_system.create_dir(temp_dir)
    try:
        yield fs.SubTreeFileSystem(temp_dir, file_system)
    finally:
        file_system.delete_dir(temp_dir)


@dataclass(frozen=True)
class SuffixIndex:
    """An index of all suffixes of a collection in sorted order, starting with each string's empty suffix.

    ``transform`` is the BWT: the byte before each suffix, or -1 for a whole string. ``prefixes`` is the LCP with the
    previous suffix, capped at :data:`MAX_LCP`. ``rows`` maps each byte offset to the row of the suffix starting there.
    """

    transform: np.ndarray
    prefixes: np.ndarray
    rows: np.ndarray


def sort_suffixes(
    data: np.ndarray,
    offsets: np.ndarray,
    scratch_uri: str,
    block_size: int = BLOCK_ENTRIES,
) -> SuffixIndex:
    """Sort the suffixes of the strings in ``data``, delimited by ``offsets``, spilling to files under ``scratch_uri``."""
    longest_first = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[longest_first]
    lengths = np.diff(offsets)[longest_first]
    columns = range(lengths.max(initial=0), -1, -1)
    active_counts = np.searchsorted(-lengths, -np.arange(columns.start + 2), "right")

    with _scratch_dir(scratch_uri) as scratch_fs:
        scratch_fs.open_output_stream(f"column-{columns.start + 1}").close()
        scanner, size = _InsertionScanner(), 0
        for column in columns:
            previous_path, n_active = f"column-{column + 1}", active_counts[column]
            insertions = scanner.insertions(
                np.arange(active_counts[column + 1], n_active), n_active
            )
            symbols = (
                data[starts[:n_active] + column - 1]
                if column
                else np.zeros(n_active, np.uint8)
            )
            size += n_active
            with scratch_fs.open_input_stream(
                previous_path
            ) as source, scratch_fs.open_output_stream(f"column-{column}") as sink:
                scanner = _merge_insertions(
                    source, sink, size, insertions, symbols, block_size
                )
            scratch_fs.delete_file(previous_path)
        with scratch_fs.open_input_stream("column-0") as final_file:
            entries = np.frombuffer(final_file.read(2 * size), "<u2")

    bwt = (entries & 0xFF).astype(np.int16)
    bwt[insertions.rows] = -1
    lf_mapping = np.empty(size, np.int32)
    rows = np.empty(len(data), np.int32)
    row = np.arange(len(starts))
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(size)
    for column in columns[:-1]:
        n_active = active_counts[column]
        rows[starts[:n_active] + column - 1] = row[:n_active] = lf_mapping[
            row[:n_active]
        ]
    return SuffixIndex(bwt, (entries >> 8).astype(np.uint8), rows)
