"""Load whole files into DataFrames, listing and reading them on the executors.

Spark's built-in file source lists files on a single machine and skips empty files and names starting with ``_`` or a
dot. Delivered files must not be silently dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, element_at, split
from pyspark.sql.pandas.types import from_arrow_schema

from emptychair.operators.frames import create_local_table
from emptychair.sources.files import qualify_path
from emptychair.workspace import materialise

_BYTES_PER_TASK = 32 * 1024 * 1024
_OPENING_COST_BYTES = 16 * 1024
_ENTRIES_PER_BATCH = 10_000
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "modified_ms": pa.int64(),
    }
)


def _expand_folders(
    batches: Iterator[pa.RecordBatch], root_uri: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each directory row with its entries. A null path denotes the root."""
    file_system, root = fs.FileSystem.from_uri(root_uri)
    for batch in batches:
        is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
        yield batch.filter(~is_folder)
        for folder in batch["path"].filter(is_folder).to_pylist():
            file_infos = file_system.get_file_info(
                fs.FileSelector(folder or root, recursive=recursive)
            )
            entries = (
                (
                    info.path,
                    not info.is_file,
                    info.size,
                    (info.mtime_ns or 0) // 1_000_000,
                )
                for info in file_infos
            )
            for chunk in batched(entries, _ENTRIES_PER_BATCH):
                yield pa.record_batch(list(map(list, zip(*chunk))), _ENTRY_SCHEMA)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the files under ``root`` with their ``folder``, ``file_name``, ``modified_ms``, ``path`` and ``size``.

    Subdirectories of ``root`` are listed in parallel. Only Hadoop checksum files are excluded.
    """
    expand_folders = partial(_expand_folders, root_uri=qualify_path(spark, root))
    schema = from_arrow_schema(_ENTRY_SCHEMA)
    top_level_df = create_local_table(
        spark, [(None, True, None, None)], schema
    ).mapInArrow(partial(expand_folders, recursive=False), schema)
    repartitioned_df = top_level_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    files_df = (
        repartitioned_df.mapInArrow(partial(expand_folders, recursive=True), schema)
        .where("NOT is_folder")
        .drop("is_folder")
    )
    path_parts = split("path", "/")
    listing_df = files_df.withColumns(
        {"folder": element_at(path_parts, -2), "file_name": element_at(path_parts, -1)}
    )
    return listing_df.where(~col("file_name").rlike(r"^\..+\.crc\z"))


def with_content(listing_df: DataFrame, root: str) -> DataFrame:
    """Replace ``path`` and ``size`` in :func:`list_files` output with ``content``, scaling partitions to the total size."""
    spark = listing_df.sparkSession
    files_df = materialise(listing_df)
    root_uri = qualify_path(spark, root)

    def read_contents(paths: pa.Array) -> pa.Array:
        file_system = fs.FileSystem.from_uri(root_uri)[0]
        contents = []
        for path in paths.to_pylist():
            with file_system.open_input_stream(path, compression=None) as stream:
                contents.append(stream.read())
        return pa.array(contents, pa.binary())

    total_cost_bytes = (
        files_df.select(F.sum(col("size") + _OPENING_COST_BYTES)).first()[0] or 0
    )
    repartitioned_df = files_df.repartition(
        max(spark.sparkContext.defaultParallelism, total_cost_bytes // _BYTES_PER_TASK),
        "path",
    )
    return repartitioned_df.withColumn(
        "content", arrow_udf(read_contents, "binary")("path")
    ).drop("path", "size")


def read_whole_files(spark: SparkSession, root: str) -> DataFrame:
    """Read each file under ``root`` as a row of ``folder``, ``file_name``, ``modified_ms`` and ``content``."""
    return with_content(list_files(spark, root), root)
