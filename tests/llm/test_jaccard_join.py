"""Tests for the similarity join, its prefix tree and connected components against brute-force references."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emptychair.llm import jaccard_join, jobs, postings, shingles
from emptychair.llm.components import connected_components
from emptychair.llm.corpus import Corpus
from emptychair.llm.jaccard_join import jaccard_classes
from emptychair.llm.prefix_tree import PrefixTree
from emptychair.operators.frames import create_local_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    lower_ascii,
    load_sample_mapping,
    split_words,
)
from tests.support import assert_rows, data_folder


def components_of(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def brute_force_jaccard_classes(texts, width=5, threshold_pct=75):
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = split_words(lower_ascii(text))
        shingle_sets[doc_id] = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
    edges = [
        (a, b)
        for a, left in shingle_sets.items()
        for b, right in shingle_sets.items()
        if a != b
        and left
        and (100 + threshold_pct) * len(left & right)
        >= threshold_pct * (len(left) + len(right))
    ]
    roots = components_of(shingle_sets, edges)
    degrees = Counter(a for a, _ in edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], degrees[doc_id])
        for doc_id in shingle_sets
    ]


@pytest.fixture(scope="module")
def tangled():
    """Return texts with edit chains, near-threshold clusters, many near and exact duplicates, and a shared passage."""
    generator = TextGenerator(1)
    texts = EDGE_CASE_TEXTS * 2
    shared_passage = generator.prose(60)
    base_text = generator.prose(120)
    for _ in range(6):
        text = generator.prose(generator.randint(30, 200))
        texts += [text := generator.edited(text, 2) for _ in range(8)]
        texts += [generator.edited(text, generator.randint(0, 4)) for _ in range(10)]
    texts += [
        generator.edited(base_text, generator.choice([1, 1, 2, 4])) for _ in range(170)
    ] + [base_text] * 20
    texts += [
        shared_passage + generator.prose(generator.randint(1, 30)) for _ in range(40)
    ]
    return dict(zip(generator.sample(range(-50, 5000), len(texts)), texts))


@pytest.mark.parametrize("tile_sets", [4, 256])
def test_classes_match_brute_force(spark, tangled, tile_sets):
    expected = [row[:3] for row in brute_force_jaccard_classes(tangled)]
    assert_rows(
        jaccard_classes(documents(spark, tangled), tile_sets=tile_sets), expected
    )


def test_every_link_is_counted_once(spark, tangled):
    classes_df = jaccard_classes(
        documents(spark, tangled), 3, 80, count_links=True, tile_sets=32
    )
    assert_rows(classes_df, brute_force_jaccard_classes(tangled, 3, 80))


def test_similarity_threshold_is_inclusive(spark):
    texts = {
        1: "a b c d e f g h",
        2: "A B C D E F G",
        3: "p q r s t u v",
        4: "p q r s t u",
    }
    assert_rows(
        jaccard_classes(documents(spark, texts)),
        [(1, 4, 1), (2, 3, 1), (3, 3, 3), (4, 2, 4)],
    )


def test_job_matches_brute_force_on_sample_documents(spark):
    expected = brute_force_jaccard_classes(
        load_sample_mapping("documents", "doc_id", "text")
    )
    assert any(n_links for *_, n_links in expected)
    assert_rows(jobs.near_duplicate_classes(spark, data_folder("sf0.001")), expected)


_SETS = st.lists(
    st.tuples(st.frozensets(st.integers(0, 9), min_size=1), st.integers(0, 2)),
    min_size=1,
    max_size=12,
)


@settings(deadline=None, max_examples=150)
@given(_SETS, _SETS, st.integers(30, 100))
def test_prefix_tree_join_matches_brute_force(members, probes, threshold_pct):
    def total_weight(tokens):
        return sum(1 + token % 4 for token in tokens)

    def to_arrow_table(sets):
        token_lists = [
            [
                {"rarity": t // 3, "token": -t, "weight": total_weight([t])}
                for t in tokens
            ]
            for tokens, _ in sets
        ]
        sorted_lists = [
            sorted(tokens, key=lambda entry: (entry["rarity"], entry["token"]))
            for tokens in token_lists
        ]
        return pa.table(
            {
                "size": [
                    total_weight(tokens) + n_unshared for tokens, n_unshared in sets
                ],
                "tokens": sorted_lists,
            }
        )

    expected = [
        (p, m)
        for p, (probe, probe_unshared) in enumerate(probes)
        for m, (member, member_unshared) in enumerate(members)
        if 100 * total_weight(probe & member)
        >= threshold_pct
        * (total_weight(probe | member) + probe_unshared + member_unshared)
    ]
    assert (
        sorted(
            zip(
                *PrefixTree(to_arrow_table(members)).join(
                    to_arrow_table(probes), threshold_pct
                )
            )
        )
        == expected
    )


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path = TextGenerator(2).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *[(999, leaf) for leaf in range(200, 260)],
        (301, 302),
        (302, 303),
        (303, 301),
    ]
    roots = components_of({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_local_table(spark, [*edges, (7, 7), edges[0]], "a long, b long")
    )
    assert_rows(
        components_df, [(node, root) for node, root in roots.items() if root < node]
    )


def test_bucket_overflow_and_multi_stage_shuffle_preserve_postings(
    spark, tangled, monkeypatch
):
    monkeypatch.setattr(shingles, "COMMON_DOCUMENTS", 20)
    distinct_texts = {doc_id: f"{text} {doc_id}" for doc_id, text in tangled.items()}
    corpus = Corpus.of(documents(spark, distinct_texts, 12))

    def collect_shared_tokens():
        return (
            shingles.find_shared_tokens(corpus, 5)
            .groupBy("doc_id", "rarity", "token")
            .sum("weight")
            .collect()
        )

    baseline = collect_shared_tokens()
    monkeypatch.setattr(postings, "HELD_POSTINGS", 10)
    assert_rows(collect_shared_tokens(), baseline)
    monkeypatch.setattr(postings, "CHUNK_BYTES", 10_000)
    monkeypatch.setattr(postings, "FAN_OUT", 4)
    assert_rows(collect_shared_tokens(), baseline)


def test_hot_key_is_distributed_across_all_buckets():
    doc_ids = np.arange(8000)
    flagged = postings._flag_hot_keys(
        {"key": np.full(len(doc_ids), 7, np.uint64), "doc_id": doc_ids}, crowd=100
    )
    packed = postings._pack_postings(flagged, buckets=8, stride=1)
    assert max(len(row) for row in packed["doc_id"].to_pylist()) / 8 < 1200


def test_forward_probes_are_grouped_for_large_cluster(spark, monkeypatch):
    cluster_df = spark.range(600).selectExpr(
        "id AS doc_id",
        "50L AS size",
        "id div 100 AS tile",
        "0L AS leader",
        "60L AS affords",
    )
    prefixes_df = cluster_df.selectExpr("*", "explode(sequence(1L, 20L)) AS prefix")
    original_join = jaccard_join._meetings
    join_results = []
    monkeypatch.setattr(
        jaccard_join,
        "_meetings",
        lambda *args: join_results.append(original_join(*args)) or join_results[-1],
    )
    expected = [
        (doc_id, tile) for doc_id in range(600) for tile in range(doc_id // 100 + 1, 6)
    ]
    assert_rows(jaccard_join._build_forward_probes(prefixes_df), expected)
    assert join_results[0].count() < len(expected)
