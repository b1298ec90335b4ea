"""Build word shingle sets for a corpus and reduce them to globally ordered tokens for a similarity join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emptychair.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix,
    column_to_numpy,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    window_hashes,
)
from emptychair.llm.corpus import Corpus
from emptychair.llm.postings import KeyGroups, Postings, map_reduce_postings
from emptychair.llm.texts import Texts, iter_slices

COMMON_DOCUMENTS = 128


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text and the per-text offsets.

    A text with at least one word but fewer than ``width`` yields a single shingle.
    """
    words = Texts(texts, lower_ascii=True).words()
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(texts))
    padded = np.zeros(len(words.hashes) + (width - 1) * len(texts), np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = window_hashes(padded, width)[concat_ranges(starts, counts)]
    offsets = lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = hashes != np.roll(hashes, 1)
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], lengths_to_offsets(segment_sums(is_first, offsets))


def _compute_digests(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.stack(
        [segment_sums(hashes, offsets), segment_sums(mix(hashes), offsets)]
    ).view(np.int64)


def compute_set_digests(corpus: Corpus, width: int) -> DataFrame:
    """Return the ``size`` and 128-bit digest (``high`` and ``low``) of each document's shingle set."""

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_slices(batches):
            hashes, offsets = shingle_sets(rows["text"], width)
            high, low = _compute_digests(hashes, offsets)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "size": np.diff(offsets),
                    "high": high,
                    "low": low,
                }
            )

    return corpus.rows.select("doc_id", "text").mapInArrow(
        digest_batches, "doc_id long, size long, high long, low long"
    )


def _groups_to_tokens(groups: KeyGroups) -> dict[str, np.ndarray]:
    is_shared = groups.repeat(groups.crowded | (groups.sizes > 1))
    doc_set_hashes = groups.reduce(
        np.add, mix(groups.postings["doc_id"].view(np.uint64) + GOLDEN_RATIO_64)
    )
    tokens = groups.repeat(np.where(groups.crowded, groups.keys, doc_set_hashes))[
        is_shared
    ].view(np.int64)
    doc_freqs = groups.repeat(
        np.where(groups.crowded, COMMON_DOCUMENTS, groups.sizes).astype(np.int32)
    )[is_shared]
    doc_ids = groups.postings["doc_id"][is_shared]
    _, first_idx, weights = np.unique(
        mix(tokens) + doc_ids.view(np.uint64), return_index=True, return_counts=True
    )
    return {
        "doc_id": doc_ids[first_idx],
        "rarity": doc_freqs[first_idx],
        "token": tokens[first_idx],
        "weight": weights,
    }


def find_shared_tokens(corpus: Corpus, width: int) -> DataFrame:
    """Return the shingles each document shares with others, as rows of ``rarity``, ``token`` and partial ``weight``.

    Shingles that occur in exactly the same documents are interchangeable, so they are merged into one token weighted by
    their count: two near-duplicates of any length share a single token. ``rarity`` is the document frequency, capped at
    :data:`COMMON_DOCUMENTS`. Each shingle that reaches the cap is its own token. A document may be omitted if one with
    a smaller id has the same set.
    """

    def build_postings(rows: pa.RecordBatch) -> Postings:
        hashes, offsets = shingle_sets(rows["text"], width)
        is_canonical = np.zeros(len(rows), bool)
        is_canonical[
            np.unique(_compute_digests(hashes, offsets), axis=1, return_index=True)[1]
        ] = True
        row_idx = offsets_to_segment_ids(offsets)
        return {
            "key": hashes[is_canonical[row_idx]],
            "doc_id": column_to_numpy(rows, "doc_id")[row_idx[is_canonical[row_idx]]],
        }

    return map_reduce_postings(
        corpus,
        build_postings,
        _groups_to_tokens,
        "doc_id long, rarity int, token long, weight long",
        COMMON_DOCUMENTS,
    )
