"""Tests for language model scores against a recursive reference implementation over raw n-gram counts."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from emptychair.llm import jobs
from emptychair.llm.backoff_automaton import Smoothing
from emptychair.llm.language_model import score_with_ngrams
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    lower_ascii,
    load_sample_mapping,
    split_words,
)
from tests.support import assert_rows, data_folder


class ReferenceModel:
    def __init__(self, texts, smoothing):
        self.smoothing = smoothing
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        )
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.total = sum(self.counts[word,] for word in self.words)

    def grams(self, text):
        tokens = (None, *split_words(lower_ascii(text)), None)
        return [
            tokens[max(0, stop - self.smoothing.order) : stop]
            for stop in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.total + len(self.words) + 1)
        context_count = self.counts[ngram[:-1]]
        backoff_prob = self.probability(ngram[1:])
        prior_mass = self.smoothing.strength * context_count**self.smoothing.growth
        return (
            (self.counts[ngram] + prior_mass * backoff_prob)
            / (context_count + prior_mass)
            if context_count
            else backoff_prob
        )


def reference_scores(texts, is_held_out, smoothing):
    model = ReferenceModel(
        [text for doc_id, text in texts.items() if not is_held_out(doc_id)], smoothing
    )
    for doc_id, text in texts.items():
        ngrams = model.grams(text)
        n_known = sum(ngram[-1:] in model.counts for ngram in ngrams)
        base_score, score = (
            sum(math.log10(model.probability(ngram[start:])) for ngram in ngrams)
            for start in (-1, 0)
        )
        yield doc_id, is_held_out(doc_id), len(
            ngrams
        ), n_known, model.total, base_score, score, 10 ** (-score / len(ngrams))


@pytest.fixture(scope="module")
def texts():
    generator = TextGenerator(6)
    return dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS * 3,
                "la " * 700,
                *[generator.prose(60) for _ in range(10)] * 2,
            ]
        )
    )


@pytest.mark.parametrize("order", [2, 4])
def test_scores_match_reference_across_many_blocks(spark, texts, order):
    smoothing = Smoothing(order, 2.0, 0.5)
    scored_df = score_with_ngrams(
        documents(spark, texts), col("doc_id") % 4 == 0, smoothing, block_bytes=1500
    )
    assert_rows(
        scored_df, reference_scores(texts, lambda doc_id: doc_id % 4 == 0, smoothing)
    )


def test_scores_match_reference_when_partial_counts_are_merged(spark, texts):
    smoothing = Smoothing(2, 2.0, 0.5)
    scored_df = score_with_ngrams(
        documents(spark, texts),
        col("doc_id") % 4 == 0,
        smoothing,
        block_bytes=600,
        fan_out=3,
    )
    assert_rows(
        scored_df, reference_scores(texts, lambda doc_id: doc_id % 4 == 0, smoothing)
    )


def test_reference_probabilities_sum_to_one_in_every_context(texts):
    model = ReferenceModel(texts.values(), Smoothing())
    for context in [
        (None,),
        (None, "one"),
        ("la", "la"),
        ("never", "the"),
        ("never", "seen"),
    ]:
        assert sum(
            model.probability((*context, word)) for word in [*model.words, "unknown"]
        ) == pytest.approx(1)


def test_scores_are_zero_without_training_documents(spark):
    scored_df = score_with_ngrams(documents(spark, {1: "a b", 2: None}), lit(True))
    assert_rows(
        scored_df,
        [(1, True, 3, 0, 0, 0.0, 0.0, 1.0), (2, True, 1, 0, 0, 0.0, 0.0, 1.0)],
    )


def test_job_matches_reference_and_beats_unigram_baseline_on_held_out_documents(spark):
    scored_rows = collect_by_doc_id(
        jobs.language_model_scores(spark, data_folder("sf0.001"))
    ).values()
    texts = load_sample_mapping("documents", "doc_id", "text")
    assert_rows(
        scored_rows,
        reference_scores(
            texts, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2, Smoothing()
        ),
    )
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0
