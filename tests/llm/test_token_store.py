"""Round-trip tests for token stores, using the tokenizer's own output as the reference."""

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from emptychair.llm import jobs, token_store, tokenising
from emptychair.llm.planes import compress_planes, decompress_planes
from emptychair.llm.token_store import TokenFormat, TokenStore, write_tokens
from emptychair.llm.tokenising import Encoder
from emptychair.operators.frames import create_local_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    load_sample_mapping,
)
from tests.support import assert_rows, data_folder

_EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'s1aZé🙂\x85\xa0\x1c \u3000\u180e\ufeff",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]


def read_tokenizer_definition(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_segmented_encoding_matches_tokenizer(name):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    encoder = Encoder(read_tokenizer_definition(name))

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    def check(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        _, (ids, counts) = encoder.encode([pa.array([""]), pa.array(texts)])
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    check()


@given(st.lists(st.integers(0, 2**32 - 1), max_size=40), st.sampled_from([1, 8]))
def test_plane_compression_round_trips(ids, plane_bits):
    frames = compress_planes(np.array(ids, np.uint32), plane_bits)
    assert decompress_planes(frames, len(ids), plane_bits).tolist() == ids


def test_corrupt_plane_raises_error():
    frame, *other_frames = compress_planes(np.arange(500, dtype=np.uint32))
    with pytest.raises(zstandard.ZstdError):
        decompress_planes([frame[:30] + b"?" + frame[31:], *other_frames], 500)


@pytest.mark.parametrize("layout", [TokenFormat(100, 1), TokenFormat(257, 8)])
def test_documents_round_trip_across_chunks_and_shards(
    spark, encode, tmp_path, monkeypatch, layout
):
    monkeypatch.setattr(token_store, "SHARD_TEXT_BYTES", 4000)
    generator = TextGenerator(4)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generator.prose(generator.choice([1, 20, 300])) for _ in range(30)),
    ]
    texts = dict(sorted(zip(generator.sample(range(-20, 500), len(texts)), texts)))
    write_tokens(documents(spark, texts), str(tmp_path), layout=layout)

    store = TokenStore.open(spark, str(tmp_path))
    ids = list(map(encode, texts.values()))
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(bytes, ids)
    )
    assert_rows(store.documents(), expected)
    stream = np.concatenate(ids)
    index = store.index().orderBy("start").collect()
    assert [row.start for row in index] + [len(stream)] == list(
        accumulate((row.n_ids for row in index), initial=0)
    )
    assert (
        3
        < len({row.shard for row in index})
        >= sum(row.n_ids != layout.chunk_ids for row in index)
    )
    assert store.read(990, 3000).tolist() == stream[990:3990].tolist()
    assert len(store.read(len(stream), 5)) == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(documents(spark, texts), str(tmp_path))


def test_write_tokens_preserves_duplicate_rows_and_null_ids(spark, tmp_path):
    docs = create_local_table(
        spark,
        [(2, "b"), (None, "a a"), (2, "b"), (1, None)],
        "doc_id long, text string",
    )
    written_df = write_tokens(docs, str(tmp_path)).documents().drop("ids")
    assert_rows(written_df, [(None, 0, 3), (1, 3, 1), (2, 4, 2), (2, 6, 2)])


def test_token_export_matches_tokenizer_on_sample_documents(spark, encode):
    texts = dict(sorted(load_sample_mapping("documents", "doc_id", "text").items()))
    ids = list(map(encode, texts.values()))
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(zlib.crc32, ids)
    )
    assert_rows(jobs.token_export(spark, data_folder("sf0.001")), expected)


@pytest.mark.parametrize("room", [200, 1 << 20])
def test_encoder_caches_words_across_shards(encode, monkeypatch, room):
    monkeypatch.setattr(tokenising, "REMEMBERED_BYTES", room)
    encoder = Encoder(read_tokenizer_definition())
    generator = TextGenerator(5)
    cache_misses = []
    encode_each = encoder._encode_each
    monkeypatch.setattr(
        encoder,
        "_encode_each",
        lambda words: cache_misses.append(words.to_pylist()) or encode_each(words),
    )
    for text in [generator.prose(200) + " often" * 300 for _ in range(3)]:
        ids, _ = next(encoder.encode([pa.array([text])]))
        assert ids.tolist() == encode(text)[:-1].tolist()
        assert encoder._known.nbytes <= room
    assert [b" often" in words for words in cache_misses] == [True, False, False]
    assert tokenising.shared_encoder(
        read_tokenizer_definition()
    ) is tokenising.shared_encoder(read_tokenizer_definition())
