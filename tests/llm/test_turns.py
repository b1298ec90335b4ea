"""Tests for tasks that buffer their output until all input has been consumed."""

import pyarrow as pa
import pytest

from emptychair.llm import turns
from emptychair.llm.token_store import TokenFormat, write_tokens
from tests.llm.samples import documents


@pytest.mark.parametrize("room", [100, 1 << 20])
def test_output_is_unchanged_when_buffered_in_memory_or_spilled_to_disk(
    monkeypatch, room
):
    monkeypatch.setattr(turns, "HELD_BYTES", room)
    batches = [pa.record_batch({"text": ["x" * size, None]}) for size in range(50)]
    assert list(turns.taking_turns(iter)(batches)) == batches
    assert not list(turns.taking_turns(iter)([]))


def test_token_store_decoding_consumes_all_input_before_yielding(
    spark, tmp_path, monkeypatch
):
    store = write_tokens(
        documents(spark, {1: "one two three " * 20}),
        str(tmp_path),
        layout=TokenFormat(8),
    )
    chunks_df = store._chunks(store.index())
    monkeypatch.setattr(type(chunks_df), "mapInArrow", lambda _, func, schema: func)
    input_batches = iter(chunks_df.toArrow().to_batches(1))
    next(store._fragments(chunks_df)(input_batches))
    assert not list(input_batches)
