"""Tests for document statistics, boosted trees, the quality classifier and the quality rules."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emptychair.llm import jobs, quality_classifier
from emptychair.llm.boosted_trees import BoostingParams, fit_forest
from emptychair.llm.document_statistics import (
    COUNT_COLUMNS,
    FEATURES,
    compute_text_statistics,
)
from emptychair.llm.quality_classifier import (
    QualityModel,
    score_quality,
    train_quality_model,
)
from emptychair.llm.quality_rules import MONOTONE_CONSTRAINTS, learn_rules
from emptychair.operators.frames import create_local_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    load_sample_mapping,
    split_words,
)
from tests.support import assert_rows, data_folder, pairwise_auc, write_table


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


_TEXT_FRAGMENTS = [
    "a ",
    "A ",
    "é🙂",
    "#|",
    "\n",
    "\r\n",
    " ",
    "\x00",
    "a b c d ",
    "a-word-of-more-than-sixteen-bytes ",
]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_text_statistics_match_reference_counts(texts):
    counts, features = compute_text_statistics(pa.array(texts * 2))
    assert list(zip(*(counts[name] for name in COUNT_COLUMNS))) == list(
        map(plain_counts, texts * 2)
    )
    assert np.isfinite(features).all()
    assert np.allclose(features[:1], compute_text_statistics(pa.array(texts[:1]))[1])


@pytest.fixture(scope="module")
def wavy():
    samples = np.random.default_rng(5).normal(size=(3000, 3))
    return (
        samples,
        (
            np.sin(3 * samples[:, 0])
            + samples[:, 0]
            + samples[:, 2] ** 2
            - np.abs(samples[:, 1] + 1)
            > 0
        )
        * 1.0,
    )


def test_vectorised_scoring_matches_tree_traversal(wavy):
    samples, labels = wavy
    forest = fit_forest(samples[:2000], labels[:2000])
    assert ((forest.probabilities(samples[2000:]) > 0.5) == labels[2000:]).mean() > 0.93
    for sample in samples[:20]:
        margin = forest.bias
        for features, thresholds, leaves in zip(
            forest.feature, forest.threshold, forest.leaf_value
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(features)]
        assert forest.probabilities(sample[None])[0] == pytest.approx(
            1 / (1 + np.exp(-margin))
        )


def test_monotone_constraints_hold_on_non_monotonic_labels(wavy):
    samples, labels = wavy

    def min_signed_delta(forest, feature, direction):
        grid = np.repeat(samples[:60, None], 80, axis=1)
        grid[:, :, feature] = np.linspace(-4, 4, 80)
        return (
            direction
            * np.diff(forest.probabilities(grid.reshape(-1, 3)).reshape(60, 80))
        ).min()

    unconstrained, constrained = (
        fit_forest(samples, labels, signs, BoostingParams(trees=30))
        for signs in (None, [1, -1, 0])
    )
    assert (
        max(
            min_signed_delta(unconstrained, 0, 1),
            min_signed_delta(unconstrained, 1, -1),
        )
        < -0.01
    )
    assert (
        min(min_signed_delta(constrained, 0, 1), min_signed_delta(constrained, 1, -1))
        >= -1e-12
    )
    assert pairwise_auc(labels, constrained.probabilities(samples)) > 0.9


def test_classifier_is_accurate_on_held_out_documents(spark):
    scores = collect_by_doc_id(jobs.quality_scores(spark, data_folder("sf0.01")))
    assert all(row.held_out == is_held_out(row.doc_id) for row in scores.values())
    assert all(row.predicted == (row.score >= 0.3) for row in scores.values())
    labels = load_sample_mapping("labels", "doc_id", "quality", "sf0.01")
    test_labels = {
        doc_id: label for doc_id, label in labels.items() if is_held_out(doc_id)
    }
    assert (
        np.mean(
            [scores[doc_id].predicted == label for doc_id, label in test_labels.items()]
        )
        > 0.95
    )
    assert (
        pairwise_auc(
            list(test_labels.values()), [scores[doc_id].score for doc_id in test_labels]
        )
        > 0.97
    )


def test_held_out_labels_and_extra_columns_do_not_affect_scores(spark, tmp_path):
    texts = load_sample_mapping("documents", "doc_id", "text")
    labels = load_sample_mapping("labels", "doc_id", "quality")
    write_table(
        tmp_path,
        "documents",
        [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()],
    )
    flipped = [
        {"doc_id": doc_id, "quality": label ^ is_held_out(doc_id)}
        for doc_id, label in labels.items()
    ]
    write_table(tmp_path, "labels", flipped)
    assert_rows(
        jobs.quality_scores(spark, str(tmp_path)),
        jobs.quality_scores(spark, data_folder("sf0.001")).collect(),
    )


def test_training_respects_row_limit_and_handles_dirty_labels(
    spark, tmp_path, monkeypatch
):
    fit_labels = []
    monkeypatch.setattr(
        quality_classifier,
        "fit_forest",
        lambda *args: fit_labels.append(args[1]) or fit_forest(*args),
    )
    docs = documents(spark, dict(enumerate(EDGE_CASE_TEXTS)))
    rows = [(0, 0), (1, 1), (1, 0), (2, None), (None, 1), (99, 1), (3, 1), (3, 1)]
    labels = create_local_table(spark, rows, "doc_id long, quality int")
    model = train_quality_model(docs.union(docs), labels)
    train_quality_model(docs, labels, training_rows=2)
    assert fit_labels[0].tolist() == [0, 0.5, 1] and len(fit_labels[1]) == 2
    model.save(spark, f"{tmp_path}/model.json")
    loaded = QualityModel.load(spark, f"{tmp_path}/model.json")
    assert_rows(score_quality(docs, loaded), score_quality(docs, model).collect())
    assert {
        row.score
        for row in score_quality(
            docs, train_quality_model(docs, labels.limit(0))
        ).collect()
    } == {0.5}


def test_rules_match_reference_counts_and_keep_clean_documents(spark):
    verdicts = collect_by_doc_id(jobs.quality_verdicts(spark, data_folder("sf0.01")))
    is_correct = []
    labels = load_sample_mapping("labels", "doc_id", "quality", "sf0.01")
    for doc_id, text in load_sample_mapping(
        "documents", "doc_id", "text", "sf0.01"
    ).items():
        row, counts = verdicts[doc_id], plain_counts(text)
        assert row[1:7] == (*counts, counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (row.base_failed and row.kept)
        if doc_id in labels and is_held_out(doc_id) and not row.base_failed:
            is_correct.append(row.kept == labels[doc_id])
    assert np.mean(is_correct) > 0.95


def test_worsening_a_constrained_feature_never_increases_score(spark):
    folder = data_folder("sf0.001")
    forest = learn_rules(
        jobs.read_documents(spark, folder), jobs.read_training_labels(spark, folder)
    ).forest
    features = compute_text_statistics(
        pa.array(load_sample_mapping("documents", "doc_id", "text").values())
    )[1]
    for name, direction in MONOTONE_CONSTRAINTS.items():
        degraded_features = features - 0.1 * direction * (np.array(FEATURES) == name)
        assert (
            forest.probabilities(degraded_features)
            <= forest.probabilities(features) + 1e-12
        ).all()
