"""Tests for multi-level salted aggregation of per-key counts against an in-memory counter."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emptychair.llm.arrays import mix
from emptychair.llm.tally import AggregationLevel, answer_count_requests, decode_totals


def test_every_requester_receives_global_totals(spark):
    rng = np.random.default_rng(3)
    level = AggregationLevel(lanes=5, buckets=2, fan_out=3)
    keys = np.sort(mix(np.arange(60)))
    payloads, totals = {}, Counter()
    for requester in range(-5, 35):
        local_keys = keys[np.union1d(rng.choice(len(keys), 6), [30])]
        payloads[requester] = local_keys, rng.choice(
            [0, 0, 1, 254, 255, 2**32 - 1], len(local_keys)
        )
        totals.update(dict(zip(local_keys.tolist(), payloads[requester][1].tolist())))
    requests = [
        level.requests(requester, level.lane_of(requester), *payload)
        for requester, payload in payloads.items()
    ]
    responses = answer_count_requests(
        spark.createDataFrame(pa.Table.from_batches(requests)), level, np.uint64(1)
    ).toArrow()

    for requester, (local_keys, _) in payloads.items():
        assert decode_totals(
            responses.filter(pc.field("asker") == requester)
        ).tolist() == [totals[key] for key in local_keys.tolist()]
    assert sum(responses["n_marked"].to_pylist()) == sum(
        key & 1 for key, total in totals.items() if total
    )


def test_hot_key_does_not_cause_bucket_skew():
    level = AggregationLevel(lanes=50, buckets=4, fan_out=8)
    key = mix(np.array([7]))
    buckets = [
        level.requests(requester, level.lane_of(requester), key, np.ones(1))["bucket"][
            0
        ]
        for requester in range(5000)
    ]
    assert max(Counter(buckets).values()) < 150
    assert (level.above().lanes, level.above().above().lanes) == (7, 1)
