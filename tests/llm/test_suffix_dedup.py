"""Tests for column-wise suffix sorting and duplicate span removal against brute-force reference implementations."""

import hashlib
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emptychair.llm import jobs, suffix_dedup
from emptychair.llm.arrays import lengths_to_offsets
from emptychair.llm.collection_bwt import sort_suffixes
from emptychair.llm.suffix_dedup import remove_repeated_spans
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    load_sample_mapping,
)
from tests.support import assert_rows, data_folder


def test_sort_suffixes_matches_naive_sort(tmp_path):
    short_strings = st.lists(st.sampled_from([0, 1, 255]), max_size=9).map(bytes)

    @settings(deadline=None, max_examples=120)
    @given(st.lists(short_strings, min_size=1, max_size=7), st.integers(1, 30))
    def check(strings, step):
        data = np.frombuffer(b"".join(strings), np.uint8)
        offsets = lengths_to_offsets(np.array(list(map(len, strings))))
        result = sort_suffixes(data, offsets, tmp_path.as_uri(), step)
        positions = [
            (i, start)
            for i, string in enumerate(strings)
            for start in range(len(string) + 1)
        ]
        suffix_array = sorted(
            positions,
            key=lambda pos: (strings[pos[0]][pos[1] :], -len(strings[pos[0]])),
        )
        suffixes = [strings[i][start:] for i, start in suffix_array]
        assert result.transform.tolist() == [
            strings[i][start - 1] if start else -1 for i, start in suffix_array
        ]
        assert result.prefixes.tolist() == [
            0,
            *(len(commonprefix(pair)) for pair in pairwise(suffixes)),
        ]
        assert [suffix_array[row] for row in result.rows] == [
            (i, start) for i, start in positions if strings[i][start:]
        ]

    check()
    assert not list(tmp_path.iterdir())


def reference_dedup(texts, width):
    seen = set()
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + width] for start in range(len(data) - width + 1)
        ]
        is_duplicate = np.zeros(len(data), bool)
        for start, window in enumerate(windows):
            is_duplicate[start : start + width] |= window in seen
        seen.update(windows)
        runs = [
            list(run)
            for removed, run in groupby(range(len(data)), is_duplicate.__getitem__)
            if removed
        ]
        deduped = np.frombuffer(data, np.uint8)[~is_duplicate].tobytes()
        yield doc_id, len(data), int(is_duplicate.sum()), [
            (run[0], run[-1] + 1) for run in runs
        ], deduped


@pytest.mark.parametrize(("width", "crowded_pieces"), [(50, 2000), (50, 3), (9, 40)])
def test_span_removal_matches_reference(spark, width, crowded_pieces):
    generator = TextGenerator(10)
    shared_passage = generator.prose(25)
    phrase = generator.prose(20)
    story = generator.prose(300)
    texts = [
        *EDGE_CASE_TEXTS,
        phrase + phrase,
        "a" * 700,
        "a" * 49,
        "ab" * 200,
        "ba" * 30,
        story[:40],
        story[40:80],
        story,
        story,
    ]
    texts += [generator.edited(story, 12) for _ in range(5)]
    texts += [
        f"<{story.encode()[300 : 300 + length].decode(errors='ignore')}>"
        for length in (49, 50, 51)
    ]
    texts += [
        generator.prose(3) + shared_passage + generator.prose(3) for _ in range(150)
    ]
    texts += ["".join(generator.choices(["x" * 13, "y"], k=30)) for _ in range(20)]
    texts = dict(zip(generator.sample(range(-9, 999), len(texts)), texts))
    assert_rows(
        remove_repeated_spans(documents(spark, texts), width, crowded_pieces),
        reference_dedup(texts, width),
    )


def test_repeated_span_report_matches_reference_on_sample_documents(spark):
    reference = reference_dedup(load_sample_mapping("documents", "doc_id", "text"), 50)
    expected = [
        (*counts, len(spans), hashlib.sha256(deduped).hexdigest())
        for *counts, spans, deduped in reference
    ]
    assert_rows(jobs.repeated_span_report(spark, data_folder("sf0.001")), expected)


def test_strings_that_share_only_an_anchor_are_not_sorted(tmp_path, monkeypatch):
    rng = np.random.default_rng(3)
    anchor = bytes(range(32))
    passage = bytes(range(60))
    sort_input_sizes = []
    segments = [rng.bytes(20) + anchor + rng.bytes(20) for _ in range(50)] + [
        b"<" + passage,
        passage + b">",
    ]
    ids = np.arange(len(segments))
    strings = pa.table(
        {"home": 0 * ids, "string": ids, "doc_id": ids, "bytes": segments}
    )

    def spy_sort_suffixes(data, *args):
        sort_input_sizes.append(len(data))
        return sort_suffixes(data, *args)

    monkeypatch.setattr(suffix_dedup, "sort_suffixes", spy_sort_suffixes)
    occurrences = suffix_dedup._find_first_occurrences(strings, 50, tmp_path.as_uri())
    duplicates = [
        row for row in occurrences.to_pylist() if row["earliest"] != row["string"]
    ]
    assert duplicates == [
        {"home": 0, "string": 51, "first": 0, "windows": 11, "earliest": 50}
    ]
    assert sort_input_sizes == [2 * len(passage)]

    monkeypatch.setattr(suffix_dedup, "mix", np.zeros_like)
    assert (
        suffix_dedup._find_first_occurrences(strings, 50, tmp_path.as_uri())
        == occurrences
    )
