"""Buffer a Python task's output until it has read all its input, to avoid a socket deadlock.

A Python worker and its executor share one socket. When the buffers in both directions are full, a lost packet can
cause a deadlock: the worker cannot read until its write completes, and the write waits for packets that the full side
no longer accepts. This is rare, but a large job has many tasks, and one stalled task hangs the whole job. Buffering
the output keeps one direction free.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame

from emptychair.llm.arrays import column_to_numpy, find_run_offsets
from emptychair.llm.memory import Task

HELD_BYTES = 8 << 20


def taking_turns(task: Task) -> Task:
    """Decorate a task to buffer its output until its input is consumed, spilling to disk above ``HELD_BYTES``."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = task(batches)
        if (first_batch := next(results, None)) is None:
            return
        with SpooledTemporaryFile(HELD_BYTES) as buffer:
            with pa.ipc.new_stream(
                pa.PythonFile(buffer, "w"), first_batch.schema
            ) as writer:
                for batch in chain([first_batch], results):
                    writer.write_batch(batch)
            buffer.seek(0)
            yield from pa.ipc.open_stream(pa.PythonFile(buffer, "r"))

    return wrapper


def map_groups(rows: DataFrame, key: str, task: Task, schema: str) -> DataFrame:
    """Apply ``task`` to each group of the integer ``key``, buffering output per partition with :func:`taking_turns`."""

    def apply_per_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (
            batch[start:stop]
            for batch in batches
            for start, stop in pairwise(find_run_offsets(column_to_numpy(batch, key)))
        )
        for _, group in groupby(runs, lambda run: run[key][0].as_py()):
            yield from task(group)

    return (
        rows.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(taking_turns(apply_per_group), schema)
    )
