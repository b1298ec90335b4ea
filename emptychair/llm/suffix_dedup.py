"""Exact substring deduplication: use suffix sorting to remove passages that also occur in an earlier document.

A suffix array of the whole corpus does not fit on one machine, so the corpus is partitioned without losing any match:

1. Each *window* of ``min_bytes`` selects a content-defined substring as its *anchor*. Equal windows have equal anchors,
   so a window whose anchor occurs in only one document can be skipped.
2. All occurrences of any other anchor are assigned to one *group* (the ``home`` column), identified by the page of text
   where the anchor first occurs. Consecutive windows in the same group form a short string called a *piece*. Equal
   pieces are deduplicated before sorting and attributed to their earliest document.
3. Groups are hash-partitioned into collections of bounded size. In a collection's suffix array, equal windows form runs
   with high longest common prefix (LCP) values, and the earliest document is computed per run.

Anchors only determine which strings are co-located, and hashes only trim string ends that are not worth sorting.
Matches between different pieces are determined from the LCP values.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    length,
    struct,
    when,
    xxhash64,
)

from emptychair.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix,
    column_to_numpy,
    offsets_to_segment_ids,
    packed,
    concat_ranges,
    find_run_offsets,
    unpack_column,
)
from emptychair.llm.collection_bwt import MAX_LCP, sort_suffixes
from emptychair.llm.corpus import Corpus
from emptychair.llm.postings import KeyGroups, Postings, map_reduce_postings
from emptychair.llm.texts import Texts, iter_slices
from emptychair.llm.turns import map_groups, taking_turns
from emptychair.operators.frames import measure_and_hint, null_safe_join
from emptychair.sources.files import qualify_path
from emptychair.workspace import keeps_only_result, scratch_folder, store

PAGE_BYTES = 48
HOT_ANCHOR_OCCURRENCES = 128
HOT_GROUP_PIECES = 2_000
COLLECTION_BYTES = 1 << 19
_MAX_ANCHOR_BYTES = 32
_WINDOWS_PER_STEP = 1 << 15


def _select_anchors(texts: Texts, start: int, stop: int, choices: int) -> np.ndarray:
    """Return the anchor (minimizer) position of each window from ``start`` to ``stop``.

    This is the position with the smallest hash among the window's first ``choices`` bytes, the leftmost on ties.
    """
    sort_keys = texts.eight_bytes_at[start : stop + choices - 1] * GOLDEN_RATIO_64
    sort_keys &= np.uint64(0xFFFFFFFF00000000)
    sort_keys |= np.arange(start, start + len(sort_keys), dtype=np.uint64)
    width = 1
    while width < choices:
        shift = min(width, choices - width)
        sort_keys = np.minimum(sort_keys[:-shift], sort_keys[shift:])
        width = width + shift
    return sort_keys.astype(np.int32)


def _build_anchor_postings(rows: pa.RecordBatch, min_bytes: int) -> Postings:
    """Build one posting per run of consecutive windows with the same anchor."""
    texts = Texts(rows["text"])
    anchor_bytes = min(max(8, min_bytes // 16 * 8), _MAX_ANCHOR_BYTES)
    anchors = np.full(len(texts.data), -1, np.int32)
    num_windows = len(texts.data) - min_bytes
    for start in range(0, num_windows, _WINDOWS_PER_STEP):
        stop = min(start + _WINDOWS_PER_STEP, num_windows)
        anchors[start:stop] = _select_anchors(
            texts, start, stop, min_bytes - anchor_bytes + 1
        )
    tail_lengths = np.minimum(np.diff(texts.bounds), min_bytes)
    anchors[concat_ranges(texts.bounds[1:] - tail_lengths, tail_lengths)] = -1

    run_offsets = find_run_offsets(anchors)
    is_valid = anchors[run_offsets[:-1]] >= 0
    run_starts = run_offsets[:-1][is_valid]
    row_idx = offsets_to_segment_ids(np.searchsorted(run_starts, texts.bounds))
    keys = np.zeros(len(run_starts), np.uint64)
    for shift in range(0, anchor_bytes, 8):
        keys = mix(keys + texts.eight_bytes_at[anchors[run_starts] + shift])
    run_cols = {
        "start": (run_starts - texts.bounds[row_idx]).astype(np.int32),
        "windows": np.diff(run_offsets)[is_valid].astype(np.uint8),
    }
    return {"key": keys, "doc_id": column_to_numpy(rows, "doc_id")[row_idx], **run_cols}


def _assign_anchor_groups(groups: KeyGroups) -> dict[str, np.ndarray]:
    """Return the runs whose anchor is hot or in multiple documents, with a group id. Each hot anchor is its own group."""
    doc_ids = groups.postings["doc_id"]
    starts = groups.postings["start"]
    first_doc = groups.reduce(np.minimum, doc_ids)
    first_start = groups.reduce(
        np.minimum,
        np.where(doc_ids == groups.repeat(first_doc), starts, np.iinfo(np.int32).max),
    )
    group_ids = np.where(
        groups.crowded,
        groups.keys,
        mix(first_doc) + (first_start // PAGE_BYTES).astype(np.uint64),
    )
    shared_idx = np.flatnonzero(
        groups.repeat(groups.crowded | (groups.reduce(np.maximum, doc_ids) > first_doc))
    )
    shared_idx = shared_idx[np.argsort(doc_ids[shared_idx])]
    run_cols = {
        "start": starts[shared_idx],
        "windows": groups.postings["windows"][shared_idx].astype(np.int16),
    }
    return {
        "doc_id": doc_ids[shared_idx],
        **run_cols,
        "home": groups.repeat(group_ids)[shared_idx].view(np.int64),
    }


def _slice_pieces(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for rows in iter_slices(batches):
        data, offsets = unpack_column(rows["text"], np.uint8)
        row_idx = offsets_to_segment_ids(
            lengths_to_offsets(pc.list_value_length(rows["runs"]).to_numpy())
        )
        starts, window_counts, group_ids = (
            field.to_numpy() for field in rows["runs"].flatten().flatten()
        )
        order = np.argsort(offsets[row_idx] + starts)
        run_starts = (offsets[row_idx] + starts)[order]
        window_counts = window_counts[order]
        group_ids = group_ids[order]
        is_boundary = np.append(
            True,
            (run_starts[1:] != (run_starts + window_counts)[:-1])
            | (group_ids[1:] != group_ids[:-1]),
        )
        # Repetitive text can stay in one group over a long span, so also split by page to bound piece length.
        page_idx = (
            run_starts - run_starts[is_boundary][np.cumsum(is_boundary) - 1]
        ) // PAGE_BYTES
        first_runs = np.flatnonzero(is_boundary | (page_idx != np.roll(page_idx, 1)))
        lengths = np.add.reduceat(window_counts, first_runs) + min_bytes - 1
        yield pa.record_batch(
            {
                "doc_id": column_to_numpy(rows, "doc_id")[row_idx[first_runs]],
                "start": run_starts[first_runs] - offsets[row_idx[first_runs]],
                "home": group_ids[first_runs],
                "bytes": packed(
                    data[concat_ranges(run_starts[first_runs], lengths)],
                    lengths_to_offsets(lengths),
                ),
            }
        )


@keeps_only_result
def _extract_pieces(corpus: Corpus, min_bytes: int) -> DataFrame:
    """Return each piece occurrence: ``doc_id``, ``start``, ``home``, ``bytes`` and ``piece`` (its id within the group)."""
    run_schema = "doc_id long, start int, windows short, home long"
    extra_dtypes = {"start": np.int32, "windows": np.uint8}
    mapper = partial(_build_anchor_postings, min_bytes=min_bytes)
    runs = store(
        map_reduce_postings(
            corpus,
            mapper,
            _assign_anchor_groups,
            run_schema,
            HOT_ANCHOR_OCCURRENCES,
            extra_dtypes,
        )
    )
    by_document = runs.repartition("doc_id").groupBy("doc_id")
    doc_runs = by_document.agg(
        collect_list(struct("start", "windows", "home")).alias("runs")
    )
    docs_with_runs = corpus.rows.join(doc_runs.hint("shuffle_merge"), "doc_id")
    piece_schema = "doc_id long, start long, home long, bytes binary"
    slice_partition = taking_turns(partial(_slice_pieces, min_bytes=min_bytes))
    return docs_with_runs.mapInArrow(slice_partition, piece_schema).withColumn(
        "piece", xxhash64("bytes")
    )


def _assign_collections(
    pieces: DataFrame, min_bytes: int, crowded_pieces: int
) -> DataFrame:
    """Deduplicate pieces, keeping the earliest ``doc_id``, and assign each to a numbered ``collection``.

    A group with more than ``crowded_pieces`` distinct pieces, such as the edge of a widely quoted passage, would cause
    skew. Its pieces are exploded into single windows, which are partitioned by their own bytes instead.
    """
    piece_lengths = pieces.groupBy("home", "piece").agg(
        F.max(length("bytes")).alias("length")
    )
    is_hot = count("*") > crowded_pieces
    group_size = when(
        is_hot, F.sum((col("length") - min_bytes + 1) * min_bytes)
    ).otherwise(F.sum("length"))
    group_stats = store(
        piece_lengths.groupBy("home").agg(
            is_hot.alias("crowded"), group_size.alias("size")
        )
    )
    num_collections = (
        1 + (group_stats.select(F.sum("size")).first()[0] or 0) // COLLECTION_BYTES
    )

    distinct_pieces = pieces.groupBy("home", "piece", "bytes").agg(
        F.min("doc_id").alias("doc_id")
    )
    flagged = null_safe_join(
        distinct_pieces,
        measure_and_hint(group_stats.filter("crowded").drop("size")),
        ["home"],
    )
    exploded = flagged.withColumn(
        "offset",
        expr(f"explode(sequence(0, IF(crowded, length(bytes) - {min_bytes}, 0)))"),
    )
    strings = exploded.withColumn(
        "bytes", expr(f"IF(crowded, substring(bytes, offset + 1, {min_bytes}), bytes)")
    )
    collection_id = expr(
        f"pmod(IF(crowded, xxhash64(bytes), xxhash64(home)), {num_collections})"
    )
    return strings.withColumn("collection", collection_id)


def _earliest_by_window(
    data: np.ndarray,
    offsets: np.ndarray,
    doc_ids: np.ndarray,
    min_bytes: int,
    scratch_uri: str,
) -> np.ndarray:
    """Return, for each window of each string, the smallest document id in its run of suffixes with LCP >= ``min_bytes``."""
    suffixes = sort_suffixes(data, offsets, scratch_uri)
    suffix_doc_ids = np.full(len(suffixes.prefixes), np.iinfo(np.int64).max)
    suffix_doc_ids[suffixes.rows] = np.repeat(doc_ids, np.diff(offsets))
    is_run_start = suffixes.prefixes < min_bytes
    min_doc_ids = np.minimum.reduceat(suffix_doc_ids, np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]
    return min_doc_ids[
        suffixes.rows[concat_ranges(offsets[:-1], np.diff(offsets) - min_bytes + 1)]
    ]


def _flag_candidate_repeats(
    data: np.ndarray, starts: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Flag the windows at ``starts`` whose hash is not unique. False positives are possible, false negatives are not."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    block_hashes = mix(uint64_view)
    hashes = np.zeros(len(data) - min_bytes + 1, np.uint64)
    for shift in (*range(0, min_bytes - 8, 8), min_bytes - 8):
        hashes *= GOLDEN_RATIO_64
        hashes += block_hashes[shift : shift + len(hashes)]
    _, inverse, counts = np.unique(
        hashes[starts], return_inverse=True, return_counts=True
    )
    return counts[inverse] > 1


def _find_first_occurrences(
    strings: pa.Table, min_bytes: int, scratch_uri: str
) -> pa.Table:
    """Split each string in a collection into runs of windows that first occur in the same document.

    As the corpus grows, more strings share an anchor by chance without a longer match. Each string is therefore trimmed
    to the span from its first to its last candidate duplicate window before sorting.
    """
    (data, byte_offsets), doc_ids = unpack_column(
        strings["bytes"], np.uint8
    ), column_to_numpy(strings, "doc_id")
    window_offsets = lengths_to_offsets(np.diff(byte_offsets) - min_bytes + 1)
    string_idx = offsets_to_segment_ids(window_offsets)
    starts = concat_ranges(byte_offsets[:-1], np.diff(window_offsets))
    min_doc_ids = doc_ids[string_idx]
    if len(
        candidates := np.flatnonzero(_flag_candidate_repeats(data, starts, min_bytes))
    ):
        span_offsets = find_run_offsets(string_idx[candidates])
        first_windows = candidates[span_offsets[:-1]]
        window_counts = candidates[span_offsets[1:] - 1] + 1 - first_windows
        lengths = window_counts + min_bytes - 1
        trimmed = (
            data[concat_ranges(starts[first_windows], lengths)],
            lengths_to_offsets(lengths),
            doc_ids[string_idx[first_windows]],
        )
        min_doc_ids[concat_ranges(first_windows, window_counts)] = _earliest_by_window(
            *trimmed, min_bytes, scratch_uri
        )
    run_offsets = np.union1d(
        find_run_offsets(string_idx), find_run_offsets(min_doc_ids)
    )
    run_starts = run_offsets[:-1]
    key_cols = {
        name: column_to_numpy(strings, name)[string_idx[run_starts]]
        for name in ("home", "string")
    }
    run_cols = {
        "first": run_starts - window_offsets[string_idx[run_starts]],
        "windows": np.diff(run_offsets),
    }
    return pa.table({**key_cols, **run_cols, "earliest": min_doc_ids[run_starts]})


@keeps_only_result
def _find_repeated_ranges(
    corpus: Corpus, min_bytes: int, crowded_pieces: int
) -> DataFrame:
    """Return the byte ranges (``doc_id``, ``start``, ``end``) that occur in an earlier document. Ranges may overlap."""
    spark = corpus.sparkSession
    pieces = _extract_pieces(corpus, min_bytes)
    scratch_uri = qualify_path(spark, scratch_folder(spark))
    assigned = store(
        _assign_collections(pieces, min_bytes, crowded_pieces).withColumn(
            "string", xxhash64("bytes")
        )
    )
    # Many pieces can produce the same window, so deduplicate windows before sorting.
    by_window = assigned.filter("crowded").groupBy(
        "collection", "home", "string", "bytes"
    )
    distinct_windows = by_window.agg(F.min("doc_id").alias("doc_id"))
    strings = (
        assigned.filter("crowded IS NULL")
        .select(*distinct_windows.columns)
        .union(distinct_windows)
    )
    first_occurrences = map_groups(
        strings,
        "collection",
        lambda batches: _find_first_occurrences(
            pa.Table.from_batches(batches), min_bytes, scratch_uri
        ).to_batches(),
        "home long, string long, first long, windows long, earliest long",
    )
    piece_runs = null_safe_join(
        assigned.select("home", "string", "piece", "offset"),
        store(first_occurrences),
        ["home", "string"],
        "inner",
    )
    duplicates = null_safe_join(
        pieces.drop("bytes"), piece_runs, ["home", "piece"], "inner"
    ).filter("earliest < doc_id")
    start = col("start") + col("offset") + col("first")
    return duplicates.select(
        "doc_id",
        start.alias("start"),
        (start + col("windows") + min_bytes - 1).alias("end"),
    )


def _remove_byte_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in iter_slices(batches):
        texts, repeats = Texts(rows["text"]), rows["repeats"]
        doc_starts = np.repeat(
            texts.bounds[:-1], pc.list_value_length(repeats).fill_null(0).to_numpy()
        )
        starts, ends = (
            np.sort(doc_starts + field.to_numpy())
            for field in repeats.flatten().flatten()
        )
        merge_idx = np.flatnonzero(starts[1:] <= ends[:-1])
        starts = np.delete(starts, merge_idx + 1)
        ends = np.delete(ends, merge_idx)

        keep_mask = np.ones(len(texts.data), bool)
        keep_mask[concat_ranges(starts, ends - starts)] = keep_mask[
            texts.bounds[1:] - 1
        ] = False
        span_offsets = np.searchsorted(starts, texts.bounds)
        n_bytes = np.diff(texts.bounds) - 1
        n_removed, doc_starts = (
            np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
            texts.bounds[offsets_to_segment_ids(span_offsets)],
        )
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "n_bytes": n_bytes,
                "n_removed": n_removed,
                "spans": pa.ListArray.from_arrays(
                    pa.array(span_offsets, pa.int32()), spans
                ),
                "kept": packed(
                    texts.data[keep_mask], lengths_to_offsets(n_bytes - n_removed)
                ),
            }
        )


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 50, crowded_pieces: int = HOT_GROUP_PIECES
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, ``n_removed``, maximal removed ``spans`` and ``kept`` bytes.

    Texts are processed as UTF-8 bytes. A byte is removed if it is in a substring of ``min_bytes`` that also occurs in a
    document with a smaller id, matched against the original input rather than the deduplicated output. Repeats within
    one document and texts shorter than ``min_bytes`` are kept. Each span has a ``start`` and an exclusive ``end``, and
    may split a multi-byte character.
    """
    if not 8 <= min_bytes <= MAX_LCP:
        raise ValueError(f"min_bytes must be from 8 to {MAX_LCP}")
    corpus = Corpus.of(docs)
    by_document = (
        _find_repeated_ranges(corpus, min_bytes, crowded_pieces)
        .repartition("doc_id")
        .groupBy("doc_id")
    )
    repeats = by_document.agg(collect_list(struct("start", "end")).alias("repeats"))
    schema = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
    return corpus.rows.join(repeats.hint("shuffle_merge"), "doc_id", "left").mapInArrow(
        taking_turns(_remove_byte_ranges), schema
    )
