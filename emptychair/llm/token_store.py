"""Store token ids as indexed, compressed binary chunks for a training data loader.

A store is a directory holding one token stream: all documents sorted by id, each followed by an end-of-document token.

- ``chunks/``: the stream as *shards*, one per file, split into chunks of ``chunk_ids`` tokens (a shard's last chunk may
  be shorter). Each row holds a chunk's zstd-compressed ``planes`` and the ``documents`` that overlap it. The container
  is uncompressed Parquet, so Spark's commit protocol protects the files on any file system.
- ``index/``: each chunk's ``shard``, ``start`` position in the stream, size, and first and last document.
- ``format.json``: the metadata needed to decode the chunks. It is written last, so a store without it is incomplete.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    length,
    make_valid_utf8,
    octet_length,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from emptychair.llm.arrays import lengths_to_offsets, packed
from emptychair.llm.corpus import document_id, text_or_empty
from emptychair.llm.memory import returning_memory, use_small_batches
from emptychair.llm.planes import (
    BIT_PLANES,
    BYTE_PLANES,
    compress_planes,
    decompress_planes,
)
from emptychair.llm.texts import chunks
from emptychair.llm.tokenising import Encoder, shared_encoder
from emptychair.llm.turns import taking_turns
from emptychair.operators.frames import (
    measure_and_hint,
    create_local_table,
    require_columns,
)
from emptychair.sources.files import read_json, write_json

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SHARD_TEXT_BYTES = 24 << 20
_MIN_SHARD_TEXT_BYTES = 1 << 20
_ENCODE_BATCH_BYTES = 32 << 20

_ENTRY_TYPE = pa.struct(
    [("doc_id", pa.int64()), ("first", pa.int64()), ("n_tokens", pa.int64())]
)
_CHUNK_SCHEMA = pa.schema(
    [
        ("offset", pa.int64()),
        ("n_ids", pa.int64()),
        ("planes", pa.list_(pa.binary())),
        ("documents", pa.list_(_ENTRY_TYPE)),
    ]
)
_FRAGMENT_SCHEMA = (
    "doc_id long, start long, n_tokens long, chunk_start long, ids binary"
)


@dataclass(frozen=True)
class TokenFormat:
    """The layout of a store. ``plane_bits`` is 8 for byte planes or 1 for bit planes."""

    chunk_ids: int = 1 << 16
    plane_bits: int = BYTE_PLANES
    zstd_level: int = 1
    end_id: int = 0

    def __post_init__(self) -> None:
        if self.chunk_ids < 1 or self.plane_bits not in (BIT_PLANES, BYTE_PLANES):
            raise ValueError("chunk_ids must be positive, and plane_bits 1 or 8")


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple[np.ndarray, list]]:
    """Yield consecutive parts of a shard's token stream, each with one metadata entry per document."""
    offset = 0
    for chunk in chunks(batches, _ENCODE_BATCH_BYTES):
        for batch, (ids, counts) in zip(
            chunk, encoder.encode([batch["text"] for batch in chunk])
        ):
            doc_offsets = offset + lengths_to_offsets(counts + 1)
            entries = list(
                zip(
                    batch["doc_id"].to_pylist(),
                    doc_offsets.tolist(),
                    (counts + 1).tolist(),
                )
            )
            yield np.insert(ids, np.cumsum(counts), end_id), entries
            offset = doc_offsets[-1]


def _split_into_chunks(
    parts: Iterable[tuple[np.ndarray, list]], layout: TokenFormat
) -> Iterator[pa.RecordBatch]:
    def build_chunk(ids: np.ndarray) -> pa.RecordBatch:
        chunk_entries = [entry for entry in entries if entry[1] < offset + len(ids)]
        planes = compress_planes(ids, layout.plane_bits, layout.zstd_level)
        return pa.record_batch(
            [[offset], [len(ids)], [planes], [chunk_entries]], _CHUNK_SCHEMA
        )

    buffer, entries, offset = np.empty(0, "<u4"), [], 0
    for new_ids, new_entries in parts:
        buffer, entries = np.concatenate([buffer, new_ids]), entries + new_entries
        while len(buffer) >= layout.chunk_ids:
            yield build_chunk(buffer[: layout.chunk_ids])
            buffer, offset = buffer[layout.chunk_ids :], offset + layout.chunk_ids
            entries = [
                (doc_id, start, count)
                for doc_id, start, count in entries
                if start + count > offset
            ]
    if len(buffer):
        yield build_chunk(buffer)


@dataclass(frozen=True)
class TokenStore:
    """Reader for a fully written token store."""

    spark: SparkSession
    path: str
    layout: TokenFormat

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TokenStore:
        """Open the store that :func:`write_tokens` wrote to ``path``."""
        return cls(
            spark,
            path,
            TokenFormat(**read_json(spark, f"{path}/format.json")["layout"]),
        )

    def index(self) -> DataFrame:
        """Return each chunk's ``shard``, in-shard ``offset``, ``start``, ``n_ids``, ``n_bytes`` and document id range."""
        return self.spark.read.parquet(f"{self.path}/index")

    def documents(self) -> DataFrame:
        """Return each written row's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers).

        Only documents that span a chunk boundary are shuffled.
        """
        fragments_df = self._fragments(self._chunks(self.index()))
        is_complete = length("ids") == 4 * col("n_tokens")
        grouped_fragments = fragments_df.where(~is_complete).groupBy(
            "doc_id", "start", "n_tokens"
        )
        reassembled_df = grouped_fragments.agg(
            expr("listagg(ids) WITHIN GROUP (ORDER BY chunk_start) AS ids")
        )
        return (
            fragments_df.where(is_complete)
            .drop("chunk_start")
            .unionByName(reassembled_df)
        )

    def read(self, start: int, count: int) -> np.ndarray:
        """Read up to ``count`` ids from position ``start``, e.g. a training batch, decoding only the chunks needed."""
        overlaps_range = (col("start") < start + count) & (
            col("start") + col("n_ids") > start
        )
        index_rows = sorted(
            self.index()
            .where(overlaps_range)
            .select("start", "shard", "offset")
            .collect()
        )
        if not index_rows:
            return np.empty(0, "<u4")
        starts, shards, offsets = zip(*index_rows)
        chunks_df = self.spark.read.parquet(f"{self.path}/chunks").drop("documents")
        rows = chunks_df.where(
            col("shard").isin(*shards) & col("offset").isin(*offsets)
        ).collect()
        ids_by_chunk = {
            (row.shard, row.offset): decompress_planes(
                row.planes, row.n_ids, self.layout.plane_bits
            )
            for row in rows
        }
        return np.concatenate([ids_by_chunk[key] for key in zip(shards, offsets)])[
            start - starts[0] :
        ][:count]

    def _chunks(self, index_df: DataFrame) -> DataFrame:
        shards_df = index_df.where("offset = 0").selectExpr(
            "shard", "start AS shard_start"
        )
        return self.spark.read.parquet(f"{self.path}/chunks").join(
            measure_and_hint(shards_df), "shard"
        )

    def _fragments(self, chunks_df: DataFrame) -> DataFrame:
        plane_bits = self.layout.plane_bits

        @taking_turns
        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    offset, n_ids, shard_start = (
                        row[name].as_py() for name in ("offset", "n_ids", "shard_start")
                    )
                    doc_ids, doc_offsets, counts = row["documents"].values.flatten()
                    fragment_offsets = np.append(
                        np.maximum(doc_offsets.to_numpy() - offset, 0), n_ids
                    )
                    ids = packed(
                        decompress_planes(row["planes"].as_py(), n_ids, plane_bits),
                        fragment_offsets,
                    )
                    span_columns = {
                        "start": shard_start + doc_offsets.to_numpy(),
                        "n_tokens": counts,
                    }
                    chunk_start = np.full(len(ids), shard_start + offset)
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids,
                            **span_columns,
                            "chunk_start": chunk_start,
                            "ids": ids,
                        }
                    )

        return chunks_df.mapInArrow(decode, _FRAGMENT_SCHEMA)


def _write_index(spark: SparkSession, path: str) -> int:
    """Write the chunk index and return the total token count. Collects one row per shard (i.e. per task)."""
    chunks_df = spark.read.parquet(f"{path}/chunks")
    sizes = sorted(chunks_df.groupBy("shard").agg(F.sum("n_ids")).collect())
    starts = lengths_to_offsets(
        np.array([size for _, size in sizes], np.int64)
    ).tolist()
    shards_df = create_local_table(
        spark, zip([shard for shard, _ in sizes], starts), "shard int, shard_start long"
    )
    chunks_df.join(shards_df, "shard").selectExpr(
        "shard",
        "offset",
        "shard_start + offset AS start",
        "n_ids",
        "n_bytes",
        "array_min(documents.doc_id) AS first_doc_id",
        "array_max(documents.doc_id) AS last_doc_id",
    ).write.parquet(f"{path}/index")
    return starts[-1]


def write_tokens(
    docs_df: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    layout: TokenFormat | None = None,
) -> TokenStore:
    """Tokenize every row of ``docs_df`` into a new store at ``path``. An existing store is never overwritten.

    ``tokenizer_file`` is read on the driver, by default from the ``TOKENIZER_DIR`` directory. Empty text produces only
    the end-of-document token. Rows are not deduplicated; null ids sort first, and rows with the same id are ordered by
    a hash of their text. Invalid UTF-8 bytes are encoded as the replacement character.
    """
    require_columns(docs_df, ["doc_id", "text"], "documents")
    spark, layout = docs_df.sparkSession, layout or TokenFormat()
    definition = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    use_small_batches(spark)
    definition_bc = spark.sparkContext.broadcast(definition)

    @taking_turns
    @returning_memory
    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        yield from _split_into_chunks(
            _encode_documents(
                batches, shared_encoder(definition_bc.value), layout.end_id
            ),
            layout,
        )

    input_df = docs_df.select(document_id(), text_or_empty())
    n_bytes = input_df.select(F.sum(octet_length("text") + 1)).first()[0] or 0
    min_partitions = min(
        spark.sparkContext.defaultParallelism, 1 + n_bytes // _MIN_SHARD_TEXT_BYTES
    )
    sort_keys = ("doc_id", xxhash64("text"))
    partitioned_df = input_df.repartitionByRange(
        max(min_partitions, 1 + n_bytes // SHARD_TEXT_BYTES), *sort_keys
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).withColumn(
        "text", make_valid_utf8("text")
    )
    encoded_df = sorted_df.mapInArrow(
        encode_shard, from_arrow_schema(_CHUNK_SCHEMA)
    ).selectExpr(
        "spark_partition_id() AS shard",
        "*",
        "aggregate(planes, 0L, (sum, plane) -> sum + length(plane)) AS n_bytes",
    )
    encoded_df.write.option("parquet.enable.dictionary", "false").parquet(
        f"{path}/chunks", compression="none"
    )
    metadata = {
        "n_ids": _write_index(spark, path),
        "tokenizer_sha256": hashlib.sha256(definition.encode()).hexdigest(),
    }
    write_json(spark, f"{path}/format.json", {"layout": asdict(layout), **metadata})
    return TokenStore(spark, path, layout)
