"""Corpus TF-IDF weights and a distributed randomised SVD of the TF-IDF passage matrix."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from emptychair.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    packed,
    concat_ranges,
    find_run_offsets,
    unpack_column,
)
from emptychair.llm.texts import Spans, Texts, is_alphanumeric, iter_slices

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE
IDF_BITS = 18
_CELLS_PER_PART = 1 << 14
_ROWS_PER_STEP = 512


def extract_terms(texts: pa.Array) -> Spans:
    """Extract alphanumeric terms from texts that are already lowercased."""
    text_buffer = Texts(texts)
    return text_buffer.words(is_alphanumeric(text_buffer.data))


def sum_over_texts(
    texts: DataFrame, map_func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple
) -> np.ndarray:
    """Map each slice of ``texts`` to an array of fixed ``shape``, and sum the arrays in chunks on the executors."""
    n_cells = int(np.prod(shape))
    offsets = np.append(np.arange(0, n_cells, _CELLS_PER_PART), n_cells)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in iter_slices(batches):
            total += map_func(batch)
        if total.any():
            yield pa.record_batch(
                {
                    "part": np.arange(len(offsets) - 1),
                    "sums": packed(total.ravel(), offsets),
                }
            )

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            part = batch["part"][:1]
            total = total + unpack_column(batch["sums"], np.float64)[0].reshape(
                len(batch), -1
            ).sum(axis=0)
        yield pa.record_batch({"part": part, "sums": [total.tobytes()]})

    schema = "part long, sums binary"
    parts = (
        texts.mapInArrow(sum_partition, schema)
        .groupBy("part")
        .applyInArrow(merge_sums, schema)
        .toArrow()
    )
    return (
        unpack_column(parts.sort_by("part")["sums"], np.float64)[0].reshape(shape)
        if len(parts)
        else np.zeros(shape)
    )


def _hash_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - IDF_BITS).view(np.int64)


def compute_idf(texts: DataFrame, n_documents: int) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term hash slot over all ``texts``."""

    def count_documents_per_slot(batch: pa.RecordBatch) -> np.ndarray:
        terms = extract_terms(batch["text"])
        pairs = np.sort(
            offsets_to_segment_ids(terms.bounds) << IDF_BITS | _hash_slots(terms.hashes)
        )
        return np.bincount(
            pairs[find_run_offsets(pairs)[:-1]] % (1 << IDF_BITS),
            minlength=1 << IDF_BITS,
        )

    doc_frequencies = sum_over_texts(texts, count_documents_per_slot, (1 << IDF_BITS,))
    return (1 + np.log((1 + n_documents) / (1 + doc_frequencies))).astype(np.float32)


@dataclass(frozen=True)
class Passages:
    """A sparse TF-IDF matrix with one row per passage of consecutive terms, zero-padded to a fixed width.

    Each occurrence of a term has its own entry. ``slots`` distinguishes the out-of-vocabulary terms in column 0.
    """

    text: np.ndarray
    first_term: np.ndarray
    columns: np.ndarray
    slots: np.ndarray
    weights: np.ndarray

    def squared_norms(self, with_next: np.ndarray | None = None) -> np.ndarray:
        """Return the squared L2 norm of each row, or of its sum with the next row where ``with_next`` is true."""
        entries = self.slots << 32 | self.weights.view(np.uint32)
        if with_next is not None:
            entries = np.hstack(
                [entries, np.roll(entries, -1, axis=0) * with_next[:, None]]
            )
        entries.sort(axis=1)
        squares = np.square(entries.astype(np.uint32).view(np.float32))
        # The square of a term's count grows by 3, 5, 7 and so on with each repeat.
        factor = np.ones(len(entries), np.float32)
        for position, is_repeat in enumerate((entries[:, 1:] == entries[:, :-1]).T, 1):
            factor = np.where(is_repeat, factor + 2, 1)
            squares[:, position] *= factor
        return squares.sum(axis=1)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense ``matrix`` that has one row per vocabulary column."""
        product = np.empty((len(self.text), matrix.shape[1]), np.float32)
        for start in range(0, len(product), _ROWS_PER_STEP):
            row_slice = slice(start, start + _ROWS_PER_STEP)
            product[row_slice] = (
                self.weights[row_slice, None, :]
                @ matrix.take(self.columns[row_slice], axis=0)
            )[:, 0]
        return product

    def transposed_times(self, matrix: np.ndarray, width: int) -> np.ndarray:
        """Multiply the transpose (``width`` rows) by a dense ``matrix`` that has one row per passage."""
        flat_columns = self.columns.ravel()
        return np.stack(
            [
                np.bincount(
                    flat_columns, (self.weights * vector[:, None]).ravel(), width
                )
                for vector in matrix.T
            ],
            axis=1,
        )


@dataclass(frozen=True)
class Vocabulary:
    """Maps term hashes to columns, starting at 1. Out-of-vocabulary terms map to column 0 and only affect norms."""

    hashes: pd.Index
    idf: np.ndarray

    @property
    def width(self) -> int:
        """The number of columns."""
        return len(self.hashes) + 1

    def columns(self, hashes: np.ndarray) -> np.ndarray:
        """Return the column index of each term hash."""
        return self.hashes.get_indexer(hashes) + 1

    def weights(self, hashes: np.ndarray) -> np.ndarray:
        """Return the inverse document frequency of each term hash."""
        return self.idf[_hash_slots(hashes)]

    def passages(self, terms: Spans, max_terms: int) -> Passages:
        """Split each text evenly into the fewest passages of at most ``max_terms`` terms."""
        passage_counts = -(-terms.counts // max_terms)
        text_idx = offsets_to_segment_ids(lengths_to_offsets(passage_counts))
        starts = (
            terms.bounds[text_idx]
            + concat_ranges(0, passage_counts)
            * terms.counts[text_idx]
            // passage_counts[text_idx]
        )
        term_mask = (
            np.arange(max_terms) < np.diff(starts, append=len(terms.hashes))[:, None]
        )
        (columns, slots), weights = np.zeros((2, *term_mask.shape), np.int64), np.zeros(
            term_mask.shape, np.float32
        )
        columns[term_mask], slots[term_mask] = self.columns(terms.hashes), _hash_slots(
            terms.hashes
        )
        weights[term_mask] = self.weights(terms.hashes)
        return Passages(text_idx, starts, columns, slots, weights)


def randomised_svd(
    texts: DataFrame,
    vocabulary: Vocabulary,
    rank: int,
    seed: int,
    oversampling: int = 8,
) -> np.ndarray:
    """Approximate the top ``rank`` right singular vectors of the passage matrix, returned as matrix columns.

    Each passage is scaled so its norm equals its text's ``weight``. The passage matrix ``A`` stays on the executors.
    One pass sketches its row space as ``A.T @ A`` times a Gaussian matrix, and a second projects ``A.T @ A`` onto that
    sketch, which leaves a small eigenproblem (Halko, Martinsson and Tropp, 2011).
    """

    def multiply_gram(matrix: np.ndarray) -> np.ndarray:
        factor = matrix.astype(np.float32)
        factor[0] = 0

        def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
            passages = vocabulary.passages(extract_terms(batch["text"]), PASSAGE_WORDS)
            scale = (
                batch["weight"].to_numpy()[passages.text] ** 2
                / passages.squared_norms()
            )
            return passages.transposed_times(
                passages.times(factor) * scale[:, None], vocabulary.width
            )

        return sum_over_texts(texts, multiply_batch, matrix.shape)

    gaussian = np.random.default_rng(seed).standard_normal(
        (vocabulary.width, rank + oversampling)
    )
    sketch = np.pad(np.linalg.qr(multiply_gram(gaussian)[1:])[0], ((1, 0), (0, 0)))
    _, eigenvectors = np.linalg.eigh(sketch.T @ multiply_gram(sketch))
    return np.ascontiguousarray(sketch @ eigenvectors[:, ::-1][:, :rank], np.float32)
