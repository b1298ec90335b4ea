"""Tests for temperature-based source mixing."""

from collections import Counter

import numpy as np
import pytest

from emptychair.llm.mixing import SourceSizes, temperature_mix
from emptychair.operators.frames import create_local_table
from tests.support import assert_rows

SOURCES = {"web": 800, "books": 150, None: 40, "rare": 10}
ROWS = [
    (1000 * source_index + doc_index, "word " * (doc_index % 10 + 4), source)
    for source_index, (source, n_docs) in enumerate(SOURCES.items())
    for doc_index in range(n_docs)
]
TOKENS = np.array(list(SOURCES.values())) * 9.5


@pytest.fixture(scope="module")
def docs(spark):
    return create_local_table(spark, ROWS, "doc_id long, text string, source string")


def test_exponent_meets_target_entropy_subject_to_epoch_limit():
    sizes = SourceSizes(np.array([10.0, 100.0, 5000.0]), np.array([2.0, 1.0, 1.0]))
    token_counts = np.array([10, 10, 100, 5000])

    def compute_weights(exponent):
        return token_counts**exponent / (token_counts**exponent).sum()

    uncapped_weights = compute_weights(sizes.exponent_for(1.5, 5120, 1000))
    assert -(uncapped_weights * np.log2(uncapped_weights)).sum() == pytest.approx(1.5)
    assert (
        5120 * compute_weights(sizes.exponent_for(1.5, 5120, 4)) / token_counts
    ).max() == pytest.approx(4)
    assert (sizes.exponent_for(0.01, 5120, 4), sizes.exponent_for(9, 5120, 1000)) == (
        1,
        0,
    )
    with pytest.raises(ValueError, match="epochs"):
        sizes.exponent_for(1.5, 5120 * 5, 4)


def test_sources_meet_token_quotas_and_documents_are_sampled_evenly(docs):
    samples = temperature_mix(docs, block_tokens=100).collect()
    weights = TOKENS ** samples[0].exponent / (TOKENS ** samples[0].exponent).sum()
    sample_counts = Counter(row.doc_id for row in samples)
    assert max(sample_counts.values()) == 4
    for source, weight in zip(SOURCES, weights):
        source_samples = [row for row in samples if row.source == source]
        assert sum(row.n_tokens for row in source_samples) == pytest.approx(
            weight * TOKENS.sum(), abs=7.5
        )
        assert sum(
            row.n_tokens for row in source_samples if row.progress < 0.5
        ) == pytest.approx(weight * TOKENS.sum() / 2, abs=15)
        assert (
            np.ptp(
                [
                    sample_counts[doc_id]
                    for doc_id, _, doc_source in ROWS
                    if doc_source == source
                ]
            )
            <= 1
        )

    def get_block_order(epoch):
        ordered_blocks = sorted(
            (row.progress, row.block)
            for row in samples
            if (row.source, row.epoch) == ("books", epoch)
        )
        return list(dict.fromkeys(block for _, block in ordered_blocks))

    assert get_block_order(0)[:5] != get_block_order(1)[:5]
    assert_rows(temperature_mix(docs.repartition(5), block_tokens=100), samples)


def test_proportional_mixture_samples_every_document_once(docs):
    assert_rows(
        temperature_mix(docs, evenness=0).select("doc_id", "epoch"),
        [(row[0], 0) for row in ROWS],
    )
