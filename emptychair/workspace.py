"""Helpers for intermediate storage, default output folders and concurrent Spark actions."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial, wraps
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from emptychair.sources.files import remove_folder

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
CONCURRENT_ACTIONS = 4

_DROP_SHUFFLE_FILES_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if folder is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="emptychair-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def output_folder(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if provided, otherwise a unique path for this run under the shared folder."""
    folder = output_dir or f"{shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
    log.info("%s writes to %s", job_name, folder)
    return folder.rstrip("/")


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables and checkpoints that this module created inside the block."""
    created_folders: list[str] = []
    token = _scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in created_folders:
            remove_folder(spark, folder)


def _register_scratch_folder(folder: str) -> str:
    if (created_folders := _scratch_folders.get()) is not None:
        created_folders.append(folder)
    return folder


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared folder, to be deleted when the enclosing :func:`scratch_space` exits."""
    return _register_scratch_folder(
        f"{shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    )


def materialise(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared folder, where it survives executor loss and keeps its partitioning and order.

    A checkpoint is always read in full, so use :func:`store` for large tables whose layout does not matter.
    """
    shared_folder(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    if _scratch_folders.get() is not None:
        _register_scratch_folder(
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
    return checkpointed_df


def _write_and_reread(frame: DataFrame, folder: str) -> DataFrame:
    spark = frame.sparkSession
    frame.write.parquet(folder, compression="zstd")
    return spark.read.schema(frame.schema).parquet(folder)


def store(frame: DataFrame) -> DataFrame:
    """Materialise ``frame`` as compressed Parquet in the shared folder, allowing column pruning and filter pushdown."""
    return _write_and_reread(frame, scratch_folder(frame.sparkSession))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    original_value = spark.conf.get(_DROP_SHUFFLE_FILES_SETTING)
    spark.conf.set(_DROP_SHUFFLE_FILES_SETTING, "true")
    try:
        yield
    finally:
        if original_value != "true":
            spark.conf.set(_DROP_SHUFFLE_FILES_SETTING, original_value)


def keeps_only_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-pass step to write its result to Parquet and clean up its intermediate data.

    The step's first argument must have a ``sparkSession`` attribute. Shuffle files are deleted after each pass, and
    all other scratch data when the step finishes.
    """

    @wraps(step)
    def wrapper(source: Any, *args: Any, **kwargs: Any) -> DataFrame:
        spark = source.sparkSession
        result_folder = scratch_folder(spark)
        with scratch_space(spark), _shuffle_cleanup_enabled(spark):
            return _write_and_reread(step(source, *args, **kwargs), result_folder)

    return wrapper


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Any], Any], items: Iterable
) -> list[Any]:
    """Apply ``action`` to each of ``items`` using :func:`run_concurrently`."""
    return run_concurrently(spark, *[partial(action, item) for item in items])
