"""Task-level text utilities: size-bounded batching and word splitting into offset and hash arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emptychair.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix,
    concat_ranges,
    find_run_offsets,
    segment_sums,
    unpack_column,
)

SLICE_BYTES = 1 << 19
_ROW_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``target_bytes`` of ``text`` each, so their arrays fit in the CPU cache."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        for start, stop in pairwise(
            find_run_offsets(lengths_to_offsets(row_sizes)[:-1] // target_bytes)
        ):
            yield batch.slice(start, stop - start)


def chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group consecutive slices from :func:`iter_slices` into chunks of about ``target_bytes``."""
    chunk, chunk_bytes = [], 0
    for batch in iter_slices(batches, min(target_bytes, SLICE_BYTES)):
        chunk.append(batch)
        chunk_bytes += batch.nbytes
        if chunk_bytes >= target_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & (data - np.uint8(0x09) > 4)


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in A-Z or a-z."""
    return (data | 0x20) - np.uint8(ord("a")) < 26


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters, ASCII digits and all bytes of non-ASCII characters."""
    return is_ascii_letter(data) | (data - np.uint8(ord("0")) < 10) | (data >= 0x80)


@dataclass(frozen=True)
class Spans:
    """Byte ranges of words or lines in :class:`Texts`. Text ``i`` has spans ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)


class Texts:
    """A text column stored as one UTF-8 byte array, with a newline after each text."""

    def __init__(self, column: pa.Array, lower_ascii: bool = False) -> None:
        data, self.bounds = unpack_column(
            pc.binary_join_element_wise(column.cast(pa.binary()), b"", b"\n"), np.uint8
        )
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self.data = padded[: len(data)]
        if lower_ascii:
            self.data += (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(
                0x20
            )
        self.eight_bytes_at = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def words(self, word_mask: np.ndarray | None = None) -> Spans:
        """Return the maximal runs of bytes selected by ``word_mask``, which defaults to non-whitespace bytes."""
        boundaries = np.flatnonzero(
            np.diff(
                is_not_space(self.data) if word_mask is None else word_mask,
                prepend=False,
            )
        )
        return self._spans(boundaries[::2].copy(), boundaries[1::2].copy())

    def lines(self) -> Spans:
        """Return the line spans, excluding newlines. An empty text has one empty line."""
        ends = np.flatnonzero(self.data == ord("\n"))
        return self._spans(np.concatenate([[0], ends[:-1] + 1]), ends)

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        lengths = ends - starts
        hashes = mix(
            self.eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_spans = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_spans] - 1) // 8
        block_idx = concat_ranges(1, n_extra_blocks)
        offsets = np.repeat(starts[long_spans], n_extra_blocks) + 8 * block_idx
        blocks = (
            self.eight_bytes_at[offsets]
            & _LOW_BYTE_MASKS[
                np.minimum(np.repeat(ends[long_spans], n_extra_blocks) - offsets, 8)
            ]
        )
        hashes[long_spans] += segment_sums(
            mix(blocks + block_idx.view(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(n_extra_blocks),
        )
        return Spans(starts, ends, np.searchsorted(starts, self.bounds), mix(hashes))
