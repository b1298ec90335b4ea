"""Helpers to limit executor memory overhead outside the JVM heap, since Python workers are reused across stages."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def use_small_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes unless already configured, since both the JVM and Python hold copies."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def returning_memory(task: Task) -> Task:
    """Decorate a task to release freed memory to the OS, so allocators do not hold it for the worker's lifetime."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        if platform.libc_ver()[0] == "glibc":
            ctypes.CDLL(None).malloc_trim(0)

    return wrapper
