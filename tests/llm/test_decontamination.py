"""Tests for decontamination: injected leaks, recall against exhaustive alignment, and randomised versus dense SVD."""

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from emptychair.llm import decontamination, jobs
from emptychair.llm.decontamination import (
    RetrievalConfig,
    align,
    drop_contaminated,
    flag_contaminated,
)
from emptychair.llm.latent_space import (
    PASSAGE_WORDS,
    Vocabulary,
    compute_idf,
    randomised_svd,
    extract_terms,
)
from emptychair.operators.frames import create_local_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    load_sample_mapping,
)
from tests.support import assert_rows, data_folder

ITEMS_SCHEMA = "item_id long, text string"


def leaked_pairs(flagged_df):
    return {
        (row.doc_id, leak.item_id) for row in flagged_df.collect() for leak in row.leaks
    }


@pytest.mark.parametrize(
    "retrieval", [RetrievalConfig(), RetrievalConfig(rank=48, block_bytes=40_000)]
)
def test_flags_copies_and_paraphrases_but_not_clean_documents(spark, retrieval):
    generator = TextGenerator(7)
    items = [generator.words(generator.randint(14, 70)) for _ in range(300)]

    def substitute_words(words):
        return [
            generator.word() if i % 7 == 3 else word for i, word in enumerate(words)
        ]

    def reorder_chunks(words):
        return [
            word
            for start in range(len(words) - 8, -4, -4)
            for word in words[max(start, 0) : start + 4]
        ] + words[-4:]

    def uppercase_and_punctuate(words):
        return [f"“{word.upper()}”," for word in words]

    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *(generator.prose(300) for _ in range(100))], 1000)
    )
    expected = set()
    for doc_id, transform in enumerate(
        [list, substitute_words, reorder_chunks, uppercase_and_punctuate] * 25
    ):
        padding = [generator.prose(generator.choice([0, 5, 400])) for _ in range(2)]
        texts[doc_id] = " ".join(
            [padding[0], *transform(items[3 * doc_id]), padding[1]]
        )
        expected.add((doc_id, 3 * doc_id))
    benchmark_df = create_local_table(
        spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA
    )
    assert (
        leaked_pairs(
            flag_contaminated(documents(spark, texts), benchmark_df, retrieval)
        )
        == expected
    )


def test_recall_against_exhaustive_search(spark):
    generator = TextGenerator(14)
    items = [generator.prose(generator.randint(8, 60)) for _ in range(250)]
    edited = [
        generator.edited(item, len(item) // generator.randint(25, 60)) for item in items
    ]
    docs_df = documents(
        spark,
        {
            doc_id: generator.prose(20) + item + generator.prose(20)
            for doc_id, item in enumerate(edited)
        },
    )
    benchmark_df = create_local_table(spark, enumerate(items), ITEMS_SCHEMA)
    exhaustive_pairs = leaked_pairs(
        flag_contaminated(docs_df, benchmark_df, RetrievalConfig(min_cosine=-np.inf))
    )
    actual = leaked_pairs(flag_contaminated(docs_df, benchmark_df))
    assert (
        actual <= exhaustive_pairs and len(actual) >= 0.99 * len(exhaustive_pairs) > 200
    )


def test_blocks_are_batched_per_scan_up_to_scan_bytes(spark, monkeypatch):
    generator = TextGenerator(15)
    original_search = decontamination._search
    blocks_per_scan = []
    items = [generator.prose(30) for _ in range(12)]
    docs_df = documents(
        spark, {doc_id: generator.prose(20) + item for doc_id, item in enumerate(items)}
    )
    benchmark_df = create_local_table(spark, enumerate(items), ITEMS_SCHEMA)

    def search_spy(texts, indexes, *limits):
        blocks_per_scan.append(len(indexes))
        return original_search(texts, indexes, *limits)

    monkeypatch.setattr(decontamination, "_search", search_spy)
    for scan_bytes in (1 << 20, 1):
        flagged_df = flag_contaminated(
            docs_df,
            benchmark_df,
            RetrievalConfig(block_bytes=2_000, scan_bytes=scan_bytes),
        )
        assert leaked_pairs(flagged_df) == {(i, i) for i in range(len(items))}
    assert blocks_per_scan == [2, 1, 1]


def test_reordered_question_is_flagged_only_with_its_answer(spark):
    question = "which river runs through the old harbour town before it reaches the northern sea"
    reversed_question = " ".join(reversed(question.split()))
    docs_df = documents(
        spark,
        {
            1: f"{reversed_question}? The Made Up.",
            2: f"{reversed_question}? Nobody knows.",
            3: "the made up",
        },
    )
    rows = [(1, question, "the Made-Up")] * 2 + [
        (2, None, None),
        (3, "...", ""),
        (None, "the made up", None),
    ]
    benchmark_df = create_local_table(spark, rows, f"{ITEMS_SCHEMA}, answer string")
    assert_rows(drop_contaminated(docs_df, benchmark_df).select("doc_id"), [(2,), (3,)])
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 3


def test_flags_full_and_partial_copies_of_very_long_item(spark):
    generator = TextGenerator(12)
    long_item = generator.words(5_000)
    docs_df = documents(
        spark,
        {
            1: " ".join(long_item),
            2: " ".join(long_item[4_000:4_040]),
            3: generator.prose(500),
            4: "the " * 900,
        },
    )
    assert leaked_pairs(
        flag_contaminated(
            docs_df, create_local_table(spark, [(7, " ".join(long_item))], ITEMS_SCHEMA)
        )
    ) == {(1, 7), (2, 7)}


def test_flags_every_occurrence_of_frequent_short_item(spark):
    generator = TextGenerator(13)
    item = generator.prose(15)
    texts = {
        doc_id: generator.prose(50) + item * (doc_id % 3 == 0) + generator.prose(50)
        for doc_id in range(900)
    }
    flagged_df = flag_contaminated(
        documents(spark, texts), create_local_table(spark, [(1, item)], ITEMS_SCHEMA)
    )
    assert leaked_pairs(flagged_df) == {(doc_id, 1) for doc_id in range(0, 900, 3)}


@pytest.mark.parametrize("holders", [1, 300])
def test_flags_excerpts_regardless_of_document_frequency(spark, holders):
    generator = TextGenerator(16)
    items = [generator.words(64) for _ in range(14)]
    excerpts = [item[20 : 32 + item_id] for item_id, item in enumerate(items)]
    texts = {doc_id: generator.prose(60) for doc_id in range(900)}
    for doc_id in range(holders):
        texts[doc_id] += "".join(
            f"quote {' '.join(excerpt)} unquote {generator.prose(40)}"
            for excerpt in excerpts
        )
    flagged_df = flag_contaminated(
        documents(spark, texts),
        create_local_table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA),
    )
    expected = {
        (doc_id, item_id)
        for doc_id in range(holders)
        for item_id in range(14)
        if len(excerpts[item_id]) >= 13
    }
    actual = leaked_pairs(flagged_df)
    assert len(actual) == len(expected) and actual == expected


def test_flags_every_ngram_of_long_item_but_not_across_documents(spark):
    long_item = TextGenerator(17).words(300)
    texts = {start: " ".join(long_item[start : start + 13]) for start in range(288)}
    split_texts = {1000: " ".join(long_item[:7]), 1001: " ".join(long_item[7:14])}
    docs_df = documents(spark, texts | split_texts, 1).sortWithinPartitions("doc_id")
    actual = leaked_pairs(
        flag_contaminated(
            docs_df,
            create_local_table(
                spark, enumerate([" ".join(long_item)] * 2), ITEMS_SCHEMA
            ),
        )
    )
    assert (
        len(actual) == 2 * len(texts)
        and {doc_id for doc_id, _ in actual} == texts.keys()
    )


@pytest.mark.parametrize("holders", [1, 300])
@pytest.mark.parametrize("in_order", [True, False])
def test_flags_paraphrased_item_regardless_of_document_frequency(
    spark, holders, in_order
):
    generator = TextGenerator(18)
    items = [generator.words(22) for _ in range(20)]
    words = [
        generator.word() if i % 7 == 3 else word for i, word in enumerate(items[0])
    ]
    leak = " ".join(words if in_order else words[-5::-1] + words[-4:])
    texts = {
        doc_id: f"{generator.prose(50)}{leak * (doc_id < holders)} {generator.prose(50)}"
        for doc_id in range(900)
    }
    benchmark_df = create_local_table(
        spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA
    )
    actual = leaked_pairs(flag_contaminated(documents(spark, texts), benchmark_df))
    assert len(actual) == holders and actual == {
        (doc_id, 0) for doc_id in range(holders)
    }


def test_min_cosine_does_not_affect_detected_leaks(spark):
    generator = TextGenerator(19)
    items = [generator.prose(generator.randint(6, 90)) for _ in range(80)]
    edited = [
        generator.edited(item, len(item.split()) // generator.randint(3, 6))
        for item in items
    ]
    docs_df = documents(
        spark,
        {
            i: generator.prose(i) + item + generator.prose(70)
            for i, item in enumerate(edited)
        },
    )
    benchmark_df = create_local_table(spark, enumerate(items), ITEMS_SCHEMA)
    exhaustive_pairs, lookup_pairs = (
        leaked_pairs(
            flag_contaminated(
                docs_df, benchmark_df, RetrievalConfig(min_cosine=threshold)
            )
        )
        for threshold in (-np.inf, np.inf)
    )
    assert len(lookup_pairs) > 40 and lookup_pairs == exhaustive_pairs


def test_alignment_matches_weighted_lcs_recurrence():
    rng = np.random.default_rng(8)
    for _ in range(30):
        item = rng.integers(0, 5, 9)
        window = rng.integers(0, 5, 14)
        scores = np.zeros((10, 15))
        for row, item_word in enumerate(item):
            for column, window_word in enumerate(window):
                match_score = scores[row, column] + (item_word + 1) * (
                    item_word == window_word
                )
                scores[row + 1, column + 1] = max(
                    match_score, scores[row, column + 1], scores[row + 1, column]
                )
        assert align(item, item + 1.0, 2, window)[0] == pytest.approx(
            scores[-1, -1] / (item + 1).sum()
        )


def test_randomised_svd_approximates_dense_svd(spark):
    generator = TextGenerator(9)
    topics = [generator.words(12) for _ in range(5)]
    texts = [
        " ".join(generator.choices(generator.choice(topics), k=50)) for _ in range(80)
    ]
    docs_df = documents(spark, dict(enumerate(texts))).withColumn("weight", lit(1.0))
    terms = extract_terms(pa.array(texts))
    vocabulary = Vocabulary(
        pd.Index(np.unique(terms.hashes)), compute_idf(docs_df, len(texts))
    )
    doc_frequency = sum(texts[0].split()[0] in text.split() for text in texts)
    assert vocabulary.weights(terms.hashes[:1]) == pytest.approx(
        1 + np.log(81 / (1 + doc_frequency))
    )

    passages = vocabulary.passages(terms, PASSAGE_WORDS)
    dense = (
        passages.times(np.eye(vocabulary.width, dtype=np.float32))
        / np.sqrt(passages.squared_norms())[:, None]
    )
    assert np.linalg.norm(dense, axis=1) == pytest.approx(1, abs=1e-5)
    basis = randomised_svd(docs_df, vocabulary, rank=5, seed=1)
    assert np.allclose(basis.T @ basis, np.eye(5), atol=1e-5)
    assert np.linalg.norm(dense @ basis, axis=0) == pytest.approx(
        np.linalg.svdvals(dense)[:5], rel=0.03
    )


def test_contamination_report_matches_items_quoted_in_sample_documents(spark):
    def normalise(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = {
        item_id: normalise(text)
        for item_id, text in load_sample_mapping(
            "benchmark", "item_id", "text", "sf0.01"
        ).items()
    }
    texts = {
        doc_id: normalise(text)
        for doc_id, text in load_sample_mapping(
            "documents", "doc_id", "text", "sf0.01"
        ).items()
    }
    expected = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    report = jobs.contamination_report(spark, data_folder("sf0.01")).collect()
    assert len(report) == len(texts) and len(expected) > 10
    assert {
        (row.doc_id, int(item))
        for row in report
        if row.contaminated
        for item in row["items"].split(",")
    } == expected
