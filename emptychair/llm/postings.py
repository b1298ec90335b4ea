"""Group all occurrences of each hashed key in a corpus, where key cardinality is close to the word count.

A *posting* is one occurrence: a key, a document and optional extra fields. Postings are shuffled as packed arrays, one
row per input chunk and key bucket, which is far cheaper than one row per posting. With very many buckets these rows
would be nearly empty, so the shuffle then runs in multiple stages, first by bucket range and then within each range.

A key with at least ``crowd`` postings is a *hot key*. Its postings are only flagged as ``crowded`` and need not be
co-located. If a key is hot within a single chunk, one posting goes to the key's bucket as a marker and the rest are
partitioned by document. A full bucket flushes its hot postings early. This bounds the postings a task buffers per key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import count, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from emptychair.llm.arrays import (
    assign_buckets,
    mix,
    packed,
    find_run_offsets,
    unpack_column,
)
from emptychair.llm.corpus import Corpus
from emptychair.llm.memory import returning_memory
from emptychair.llm.texts import chunks
from emptychair.llm.turns import map_groups, taking_turns

CHUNK_BYTES = 6 << 20
HELD_POSTINGS = 1 << 21
FAN_OUT = 1 << 12

# Values of a posting's ``crowded`` flag: not known to be hot, hot-key marker, hot and partitioned by document.
_NOT_KNOWN, _TELLS_BUCKET, _DEALT = range(3)

Postings = dict[str, np.ndarray]


def _joined(parts: list[Postings]) -> Postings:
    return {
        name: np.concatenate([part.pop(name) for part in parts])
        for name in list(parts[0])
    }


def _select_postings(postings: Postings, selector: np.ndarray) -> Postings:
    return {name: values[selector] for name, values in postings.items()}


class KeyGroups:
    """Postings sorted by key. ``sizes`` and the hot-key mask ``crowded`` have one entry per key."""

    def __init__(self, postings: Postings, crowd: int) -> None:
        self.postings = _select_postings(postings, np.argsort(postings["key"]))
        offsets = find_run_offsets(self.postings["key"])
        self.firsts = offsets[:-1]
        self.sizes = np.diff(offsets)
        self.crowded = (self.sizes >= crowd) | self.reduce(
            np.logical_or, self.postings["crowded"] != _NOT_KNOWN
        )

    @property
    def keys(self) -> np.ndarray:
        """The distinct keys."""
        return self.postings["key"][self.firsts]

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-posting values into one value per key."""
        return operation.reduceat(values, self.firsts)

    def repeat(self, values: np.ndarray) -> np.ndarray:
        """Repeat one value per key for each of the key's postings."""
        return np.repeat(values, self.sizes)


def _flag_hot_keys(postings: Postings, crowd: int) -> Postings:
    """Add the ``crowded`` flag, based only on key counts within this chunk."""
    keys = postings["key"]
    hot_flags = np.full(len(postings["key"]), _NOT_KNOWN, np.uint8)
    sorted_keys = np.sort(keys)
    shifted_keys = sorted_keys[crowd - 1 :]
    if len(
        hot_keys := np.unique(
            shifted_keys[shifted_keys == sorted_keys[: len(shifted_keys)]]
        )
    ):
        hot_idx = np.flatnonzero(
            hot_keys.take(np.searchsorted(hot_keys, keys), mode="clip") == keys
        )
        hot_flags[hot_idx] = _DEALT
        hot_flags[hot_idx[np.unique(keys[hot_idx], return_index=True)[1]]] = (
            _TELLS_BUCKET
        )
    return {**postings, "crowded": hot_flags}


def _pack_postings(postings: Postings, buckets: int, stride: int) -> pa.RecordBatch:
    """Pack postings into one row per range of ``stride`` buckets."""
    bucket_ids = assign_buckets(postings["key"], buckets)
    route_by_doc = postings["crowded"] == _DEALT
    bucket_ids[route_by_doc] = assign_buckets(
        mix(postings["doc_id"][route_by_doc]), buckets
    )
    bucket_ids //= stride
    order = np.argsort(bucket_ids, kind="stable")
    offsets = find_run_offsets(bucket_ids[order])
    columns = {
        name: packed(postings[name][order], offsets) for name in sorted(postings)
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[offsets[:-1]]].astype(np.int64), **columns}
    )


def _iter_bucket_postings(
    batches: Iterator[pa.RecordBatch],
    dtypes: Mapping[str, type],
    crowd: int,
    flush_threshold: int,
) -> Iterator[Postings]:
    """Yield a bucket's postings, flushing hot ones whenever new postings exceed ``flush_threshold`` and the rest last."""
    buffer, num_unsorted = [], 0
    for batch in batches:
        buffer.append(
            {
                name: unpack_column(batch[name], dtype)[0]
                for name, dtype in dtypes.items()
            }
        )
        num_unsorted += len(buffer[-1]["key"])
        if num_unsorted > flush_threshold:
            groups = KeyGroups(_joined(buffer), crowd)
            flush_mask = groups.repeat(groups.crowded)
            groups.postings["crowded"][flush_mask] = _TELLS_BUCKET
            flush_mask[groups.firsts] = False
            yield _select_postings(groups.postings, flush_mask)
            buffer = [_select_postings(groups.postings, ~flush_mask)]
            num_unsorted = 0
    yield _joined(buffer)


def map_reduce_postings(
    corpus: Corpus,
    mapper: Callable[[pa.RecordBatch], Postings],
    reducer: Callable[[KeyGroups], Mapping[str, np.ndarray]],
    schema: str,
    crowd: int,
    details: Mapping[str, type] | None = None,
) -> DataFrame:
    """Map documents to postings, group the postings by key and reduce them to rows of ``schema``.

    ``mapper`` takes a batch of documents in ascending id order and returns the arrays ``key``, ``doc_id`` and one per
    field in ``details``. Each posting is passed to ``reducer`` exactly once.
    """
    dtypes = {
        "key": np.uint64,
        "doc_id": np.int64,
        **(details or {}),
        "crowded": np.uint8,
    }
    buckets = corpus.buckets(CHUNK_BYTES)
    flush_threshold = HELD_POSTINGS
    *later_strides, first_stride = takewhile(
        lambda stride: stride < max(buckets, 2), (FAN_OUT**stage for stage in count())
    )

    @taking_turns
    @returning_memory
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, CHUNK_BYTES):
            yield _pack_postings(
                _flag_hot_keys(_joined([mapper(rows) for rows in chunk]), crowd),
                buckets,
                first_stride,
            )

    def rebucket(
        batches: Iterator[pa.RecordBatch], stride: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _pack_postings(
                {
                    name: unpack_column(batch[name], dtype)[0]
                    for name, dtype in dtypes.items()
                },
                buckets,
                stride,
            )

    @returning_memory
    def reduce_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for postings in _iter_bucket_postings(batches, dtypes, crowd, flush_threshold):
            yield pa.record_batch(dict(reducer(KeyGroups(postings, crowd))))

    # Sort so that a retried task produces the same chunks and routes each posting to the same bucket.
    packed_schema = ", ".join(
        ["bucket long", *[f"{name} binary" for name in sorted(dtypes)]]
    )
    packed_df = (
        corpus.rows.select("doc_id", "text")
        .sortWithinPartitions("doc_id")
        .mapInArrow(map_partition, packed_schema)
    )
    for stride in reversed(later_strides):
        # Salt by source partition to spread each range over about as many tasks as it has buckets.
        salted_df = packed_df.withColumn(
            "lane", spark_partition_id() % (stride * FAN_OUT)
        ).repartition("bucket", "lane")
        packed_df = salted_df.sortWithinPartitions("bucket").mapInArrow(
            taking_turns(partial(rebucket, stride=stride)), packed_schema
        )
    return map_groups(packed_df, "bucket", reduce_bucket, schema)
