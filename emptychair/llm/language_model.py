"""Document scoring with an n-gram language model trained on the corpus itself.

The model contains every training n-gram, so it is as large as the corpus and is never collected on one node:

1. Documents are packed into *blocks* of tokens.
2. Each block sends its distinct n-grams and local counts to :mod:`~emptychair.llm.tally`, and receives the global
   counts. Keys are processed in several passes (*waves*) to limit the shuffle files on disk at any one time.
3. Each block builds the part of the backoff automaton that it can reach, and traverses it once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from emptychair.llm.arrays import (
    assign_buckets,
    column_to_numpy,
    find_run_offsets,
    segment_sums,
)
from emptychair.llm.backoff_automaton import (
    END_TOKEN,
    FREE_BIT,
    WORD_BIT,
    BackoffAutomaton,
    Smoothing,
    extract_ngrams,
)
from emptychair.llm.corpus import Corpus
from emptychair.llm.planes import compress_planes, decompress_planes
from emptychair.llm.tally import (
    REQUEST_SCHEMA,
    AggregationLevel,
    answer_count_requests,
    decode_totals,
)
from emptychair.llm.texts import Texts, chunks
from emptychair.operators.frames import union_by_name
from emptychair.workspace import keeps_only_result, store

BLOCK_BYTES = 2 << 20
# Maximum buckets a block sends to per wave. At this limit, each row still holds a few dozen n-grams.
FAN_OUT = 1 << 13
_END_HASH = np.uint64(0x2545F4914F6CDD1D)
_BLOCK_SCHEMA = (
    "block long, doc_ids array<long>, held_out array<boolean>, n_tokens array<long>, train_tokens long, "
    "words binary, planes array<binary>"
)
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _pack_block(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Pack a block into one row. Tokens index a block-local dictionary of word hashes, with the end token first."""
    hash_arrays, lengths = [np.array([_END_HASH])], []
    for batch in chunk:
        words = Texts(batch["text"], lower_ascii=True).words()
        hash_arrays.append(np.insert(words.hashes, words.bounds[1:], _END_HASH))
        lengths.append(words.counts + 1)
    encoded = pa.array(np.concatenate(hash_arrays)).dictionary_encode()
    n_tokens = np.concatenate(lengths)
    doc_ids, held_out = (
        column_to_numpy(pa.Table.from_batches(chunk), name)
        for name in ("doc_id", "held_out")
    )
    block = {
        "block": doc_ids[0],
        "doc_ids": doc_ids,
        "held_out": held_out,
        "n_tokens": n_tokens,
        "train_tokens": n_tokens[~held_out].sum(),
        "words": encoded.dictionary.to_numpy().tobytes(),
    }
    planes = pa.array(
        [compress_planes(encoded.indices.to_numpy())], pa.list_(pa.binary())
    )
    return pa.record_batch(
        {**{name: [value] for name, value in block.items()}, "planes": planes}
    )


class _Block:
    """A row from :func:`_pack_block`, decoded into NumPy arrays."""

    def __init__(self, row: pa.StructScalar) -> None:
        self.id = row["block"].as_py()
        self.word_hashes = np.frombuffer(row["words"].as_py(), np.uint64)
        doc_arrays = (
            row[name].values.to_numpy(zero_copy_only=False)
            for name in ("doc_ids", "held_out", "n_tokens")
        )
        self.doc_ids, self.held_out, self.n_tokens = doc_arrays
        self.tokens = decompress_planes(row["planes"].as_py(), 1 + self.n_tokens.sum())

    def requests(
        self, order: int, level: AggregationLevel, wave: range
    ) -> pa.RecordBatch:
        """Return the sorted distinct keys in the buckets of ``wave``, with this block's training counts."""
        is_training = np.repeat(~self.held_out, self.n_tokens)
        flagged_keys = []
        for ends, keys in extract_ngrams(self.tokens, self.word_hashes, order):
            buckets = assign_buckets(keys, level.buckets)
            wave_idx = np.flatnonzero((buckets >= wave.start) & (buckets < wave.stop))
            flagged_keys.append(keys[wave_idx] | is_training[ends[wave_idx] - 1])
        flagged_keys = np.sort(np.concatenate(flagged_keys))
        run_offsets = find_run_offsets(flagged_keys >> 1)
        keys = flagged_keys[run_offsets[:-1]] & ~FREE_BIT
        counts = segment_sums(flagged_keys & FREE_BIT, run_offsets)
        return level.requests(self.id, level.lane_of(self.id), keys, counts)


@keeps_only_result
def _count_corpus_ngrams(
    blocks: DataFrame, order: int, level: AggregationLevel, wave: range
) -> DataFrame:
    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield _Block(row).requests(order, level, wave)

    responses = answer_count_requests(
        blocks.mapInArrow(build_requests, REQUEST_SCHEMA), level, WORD_BIT
    )
    return responses.withColumnsRenamed({"asker": "block", "n_marked": "known_words"})


@keeps_only_result
def score_with_ngrams(
    docs: DataFrame,
    held_out: Column | None = None,
    smoothing: Smoothing | None = None,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Train an n-gram model on documents where ``held_out`` is not true, and score all documents.

    Text is split on ASCII whitespace, with A-Z lowercased and an end token appended; empty text has only that token.
    Returns per document: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (corpus total), ``base_score`` (log10 probability under the add-one smoothed unigram model),
    ``score`` (log10 probability under the full model) and ``perplexity``. With no training documents both scores are 0.

    ``block_bytes`` and ``fan_out`` limit per-task memory. They do not affect the result.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    smoothing = smoothing or Smoothing()
    is_held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)
    corpus = Corpus.of(
        docs.select("doc_id", "text", is_held_out.alias("held_out")), "held_out"
    )
    blocks = store(
        corpus.rows.mapInArrow(
            lambda batches: map(_pack_block, chunks(batches, block_bytes)),
            _BLOCK_SCHEMA,
        )
    )

    required_buckets = corpus.buckets(3 * block_bytes)
    n_lanes = -(-required_buckets // fan_out)
    buckets_per_wave = -(-required_buckets // n_lanes)
    level = AggregationLevel(n_lanes, buckets_per_wave * smoothing.order, fan_out)
    waves = [
        range(start, start + buckets_per_wave)
        for start in range(0, level.buckets, buckets_per_wave)
    ]
    responses = union_by_name(
        [_count_corpus_ngrams(blocks, smoothing.order, level, wave) for wave in waves]
    )
    totals = union_by_name(
        [blocks.select("train_tokens"), responses.select("known_words")]
    )
    train_tokens, vocab_size = (
        totals.select(F.sum("train_tokens"), F.sum("known_words")).fillna(0).first()
    )

    def score_block(packed_block: pa.Table, block_responses: pa.Table) -> pa.Table:
        block = _Block(packed_block.to_struct_array()[0])
        counts = decode_totals(block_responses)
        model = BackoffAutomaton(
            block.tokens,
            block.word_hashes,
            counts,
            train_tokens + vocab_size + 1,
            smoothing,
        )
        doc_starts = np.flatnonzero(block.tokens[:-1] == END_TOKEN)
        unigram_arcs = model.word_arcs[block.tokens[1:]]
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "held_out": block.held_out,
                "n_tokens": block.n_tokens,
                "n_known": np.add.reduceat(
                    counts[unigram_arcs] > 0, doc_starts, dtype=np.int64
                ),
                "train_tokens": np.full(len(doc_starts), train_tokens),
                "base_score": np.add.reduceat(model.weight[unigram_arcs], doc_starts),
                "score": np.add.reduceat(model.traverse(block.tokens), doc_starts),
            }
        )

    scored = (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )
    return scored.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))
