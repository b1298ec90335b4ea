"""Aggregate counts of hashed keys across a corpus and return the totals to each *requester* (the ``asker`` column).

A requester sends its sorted distinct keys and their counts as one row per key bucket. If all requesters shared the same
buckets, those rows would be nearly empty on a large corpus, and a frequent word's bucket would receive a row from every
requester. Requesters are therefore hash-partitioned into *lanes* of bounded size, each with its own buckets, and
combined by tree aggregation. Each bucket sums its input and sends a request to the parent level, which has fewer lanes
and finer buckets, until one lane remains. Totals propagate back along the same path. At every level a bucket holds
roughly the same number of keys, from a bounded number of requesters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emptychair.llm.arrays import (
    lengths_to_offsets,
    assign_buckets,
    mix,
    column_to_numpy,
    packed,
    find_run_offsets,
    segment_sums,
    unpack_column,
)
from emptychair.workspace import store

REQUEST_SCHEMA = "asker long, bucket long, keys binary, counts binary"
_RESPONSE_SCHEMA = "asker long, bucket long, small binary, large binary, n_marked long"
_OVERFLOW_MARKER = 255


@dataclass(frozen=True)
class AggregationLevel:
    """A tree level with ``lanes`` lanes of ``buckets`` buckets each. At most ``fan_out`` lanes share a parent lane."""

    lanes: int
    buckets: int
    fan_out: int
    count_type: type = np.uint32

    @property
    def merged(self) -> int:
        """The number of lanes merged into each parent lane."""
        return min(self.lanes, self.fan_out)

    def above(self) -> AggregationLevel:
        """Return the parent level, which receives requests from this level's buckets."""
        return AggregationLevel(
            -(-self.lanes // self.merged),
            self.buckets * self.merged,
            self.fan_out,
            np.int64,
        )

    def lane_of(self, requester_id: int) -> int:
        """Return the lane assigned to a first-level requester."""
        return int(assign_buckets(mix(np.array([requester_id])), self.lanes)[0])

    def requests(
        self, requester_id: int, lane: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Build :data:`REQUEST_SCHEMA` rows for one requester's sorted distinct ``keys``."""
        offsets = find_run_offsets(bucket_ids := assign_buckets(keys, self.buckets))
        return pa.record_batch(
            {
                "asker": np.full(len(offsets) - 1, requester_id),
                "bucket": lane * self.buckets
                + bucket_ids[offsets[:-1]].astype(np.int64),
                "keys": packed(keys, offsets),
                "counts": packed(counts.astype(self.count_type), offsets),
            }
        )


class _Bucket:
    """One bucket's requests, aggregated into distinct ``keys`` and the ``sums`` of their counts."""

    def __init__(self, requests: pa.Table, level: AggregationLevel) -> None:
        self._askers = requests.select(["asker", "bucket"])
        requested_keys, self._bounds = unpack_column(requests["keys"], np.uint64)
        self.keys, self._which = np.unique(requested_keys, return_inverse=True)
        self.sums = np.bincount(
            self._which, unpack_column(requests["counts"], level.count_type)[0]
        ).astype(np.int64)

    def answers(self, totals: np.ndarray, n_marked: int) -> pa.Table:
        """Encode ``totals`` in request order as one byte each, with overflow values stored separately in ``large``."""
        requested_totals = totals[self._which]
        marked_counts = np.zeros(len(self._askers), np.int64)
        is_overflow, marked_counts[0] = requested_totals >= _OVERFLOW_MARKER, n_marked
        return pa.table(
            {
                "asker": self._askers["asker"],
                "bucket": self._askers["bucket"],
                "small": packed(
                    np.minimum(requested_totals, _OVERFLOW_MARKER).astype(np.uint8),
                    self._bounds,
                ),
                "large": packed(
                    requested_totals[is_overflow],
                    lengths_to_offsets(segment_sums(is_overflow, self._bounds)),
                ),
                "n_marked": marked_counts,
            }
        )


def decode_totals(responses: pa.Table) -> np.ndarray:
    """Decode all responses to one requester into per-key totals, in sorted key order."""
    sorted_responses = responses.sort_by("bucket")
    totals = unpack_column(sorted_responses["small"], np.uint8)[0].astype(np.int64)
    totals[totals == _OVERFLOW_MARKER] = unpack_column(
        sorted_responses["large"], np.int64
    )[0]
    return totals


def answer_count_requests(
    requests: DataFrame, level: AggregationLevel, marker_bit: np.uint64
) -> DataFrame:
    """Return one response row per request to ``level``, to be grouped by ``asker`` and read by :func:`decode_totals`.

    The ``n_marked`` column sums to the number of distinct keys with ``marker_bit`` set and a positive total.
    """

    def aggregate_root(bucket_requests: pa.Table) -> pa.Table:
        bucket = _Bucket(bucket_requests, level)
        return bucket.answers(
            bucket.sums, np.count_nonzero(bucket.sums[bucket.keys & marker_bit > 0])
        )

    def build_parent_requests(bucket_requests: pa.Table) -> pa.Table:
        bucket = _Bucket(bucket_requests, level)
        bucket_id = bucket_requests["bucket"][0].as_py()
        return pa.table(
            level.above().requests(
                bucket_id,
                bucket_id // level.buckets // level.merged,
                bucket.keys,
                bucket.sums,
            )
        )

    def propagate_totals(bucket_requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _Bucket(bucket_requests, level).answers(
            decode_totals(responses), column_to_numpy(responses, "n_marked").sum()
        )

    if level.lanes == 1:
        return requests.groupBy("bucket").applyInArrow(aggregate_root, _RESPONSE_SCHEMA)
    by_bucket = store(requests).groupBy("bucket")
    parent_responses = store(
        answer_count_requests(
            by_bucket.applyInArrow(build_parent_requests, REQUEST_SCHEMA),
            level.above(),
            marker_bit,
        )
    )
    return by_bucket.cogroup(parent_responses.groupBy("asker")).applyInArrow(
        propagate_totals, _RESPONSE_SCHEMA
    )
