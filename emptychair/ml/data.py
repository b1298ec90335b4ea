"""Training data cached on the executors, so that multiple fits can share each pass over it."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched, groupby, pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    expr,
    lit,
    spark_partition_id,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from emptychair.functions.vectors import VECTOR_COLUMNS, to_ml_vector
from emptychair.operators.splitting import class_counts
from emptychair.sparse import SparseRows

# Small datasets use up to FEW_TASKS tasks. Beyond that, task count and size grow at the same rate until size hits its cap.
FEW_TASKS = 8
FEWEST_CASES_PER_TASK = 2_000
MOST_CASES_PER_TASK = 250_000

# Maximum number of values a task returns per pass. Fits that need more are trained in multiple batches.
SUMS_PER_PASS = 4_000_000

# Partial sums totalling more than COLLECTED_BYTES are merged on the executors, in one stripe per MERGE_FAN_IN tasks.
COLLECTED_BYTES = 1024 * 1024
MERGE_FAN_IN = 16

# If one fit's partial sums exceed this size, they are pre-aggregated by stripe before being shuffled to a single task.
GATHERED_BYTES = 64 * 1024 * 1024

_ARRAY_FIELDS = dict.fromkeys(["keys", "labels", "slots", "amounts"], pa.binary())
_BLOCK_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "size": pa.int32(),
        "kinds": pa.string(),
        **_ARRAY_FIELDS,
        "bytes": pa.int64(),
    }
)
_INTEGER_DTYPES = (np.uint64, np.int32, np.int32)
_SUMS_SCHEMA = pa.schema(
    {"stripe": pa.int32(), "size": pa.int64(), "sums": pa.binary()}
)


class FitSpec(NamedTuple):
    """One model to train: its hyperparameters and the parts of the data (folds or specialties) it is trained on."""

    settings: Mapping[str, Any]
    parts: frozenset[int] = frozenset({0})


class Block(NamedTuple):
    """A batch of samples from one part. Each key is a hash of the sample's ID columns and seeds its random draws."""

    part: int
    keys: np.ndarray
    labels: np.ndarray
    rows: SparseRows


def _downcast(values: np.ndarray) -> np.ndarray:
    return (
        values
        if values.min(initial=0) < 0
        else values.astype(np.min_scalar_type(values.max(initial=0)))
    )


def _pack_block(block: Block) -> pa.RecordBatch:
    """Serialise a block compactly, because transferring it to Python can take as long as processing it."""
    int_arrays = (block.keys, block.labels, block.rows.slots)
    arrays = [
        _downcast(array.astype(dtype))
        for array, dtype in zip(int_arrays, _INTEGER_DTYPES)
    ]
    amounts = pa.compress(block.rows.amounts.tobytes("F"), "lz4", asbytes=True)
    row = (
        block.part,
        block.rows.size,
        "".join(array.dtype.char for array in arrays),
        *[array.tobytes("F") for array in arrays],
    )
    return pa.record_batch(
        [[value] for value in (*row, amounts, block.rows.amounts.nbytes)], _BLOCK_SCHEMA
    )


def _unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for part, size, dtypes, *buffers, amounts, raw_size in zip(
            *batch.select(_BLOCK_SCHEMA.names).columns
        ):
            int_arrays = (
                np.frombuffer(buffer.as_buffer(), dtype)
                for buffer, dtype in zip(buffers, dtypes.as_py())
            )
            keys, labels, slots = (
                array.astype(dtype, copy=False)
                for array, dtype in zip(int_arrays, _INTEGER_DTYPES)
            )
            entries = slots, np.frombuffer(
                pa.decompress(amounts.as_buffer(), raw_size.as_py(), "lz4")
            )
            yield Block(
                part.as_py(),
                keys,
                labels,
                SparseRows(*[array.reshape(-1, size.as_py()).T for array in entries]),
            )


def _pack_cases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts, starts = np.unique(batch["part"].to_numpy(), return_index=True)
        for part, (start, stop) in zip(parts, pairwise([*starts, batch.num_rows])):
            samples = batch.slice(start, stop - start)
            rows = SparseRows.of(samples["slots"], samples["amounts"])
            yield _pack_block(
                Block(
                    int(part),
                    samples["key"].to_numpy(),
                    samples["no_show"].to_numpy(),
                    rows,
                )
            )


def rewrite_with_draws(
    packed_df: DataFrame,
    random_col: Column,
    map_fn: Callable[[Block, np.ndarray], Block],
) -> DataFrame:
    """Transform each packed block with ``map_fn``, which receives the block and one ``random_col`` value per sample."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, draws in zip(_unpack_blocks([batch]), batch["draws"]):
                yield _pack_block(map_fn(block, draws.values.to_numpy()))

    with_draws_df = packed_df.withColumn(
        "draws", transform(array_repeat(lit(True), "size"), lambda _: random_col)
    )
    return with_draws_df.mapInArrow(map_partition, from_arrow_schema(_BLOCK_SCHEMA))


def _sum_by_stripe(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for stripe, size, sums in zip(
            batch["stripe"].to_pylist(), batch["size"].to_pylist(), batch["sums"]
        ):
            totals[stripe] = totals.get(stripe, 0.0) + np.frombuffer(
                pa.decompress(sums.as_buffer(), size, "zstd")
            )
    return totals


def _serialise_stripes(
    stripes: Iterable[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Serialise each stripe with compression, because histograms and Hessians are mostly zeros."""
    for stripe, sums in stripes:
        yield pa.record_batch(
            [
                [stripe],
                [sums.nbytes],
                [pa.compress(sums.tobytes(), "zstd", asbytes=True)],
            ],
            _SUMS_SCHEMA,
        )


def _accumulate_blocks(
    add: Callable[[np.ndarray, Block], None], sums: np.ndarray, blocks: Iterator[Block]
) -> None:
    for block in blocks:
        add(sums, block)


def _too_large_to_collect(num_tasks: int, shape: tuple[int, ...]) -> bool:
    return num_tasks > 1 and num_tasks * math.prod(shape) * 8 > COLLECTED_BYTES


def _compute_partial_sums(
    packed_df: DataFrame,
    shape: tuple[int, ...],
    add: Callable[[np.ndarray, Iterator[Block]], None],
    rows: int,
    stripes_per_row: int,
) -> DataFrame:
    """Compute each partition's sums, split into ``rows`` equal rows of ``stripes_per_row`` sequentially numbered stripes."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        add(sums, _unpack_blocks(batches))
        yield from _serialise_stripes(
            enumerate(
                stripe
                for row in sums.reshape(rows, -1)
                for stripe in np.array_split(row, stripes_per_row)
            )
        )

    return packed_df.mapInArrow(sum_partition, from_arrow_schema(_SUMS_SCHEMA))


def _merge_partial_sums(
    partials_df: DataFrame,
    num_tasks: int,
    group_size: int = 1,
    finalise: Callable[
        [dict[int, np.ndarray]], Iterable[tuple[int, np.ndarray]]
    ] = dict.items,
) -> DataFrame:
    """Sum by stripe and apply ``finalise`` per partition. Each run of ``group_size`` consecutive stripes is co-located."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _serialise_stripes(finalise(_sum_by_stripe(batches)))

    tagged_df = partials_df.withColumn("task", spark_partition_id())
    shuffled_df = tagged_df.repartitionById(
        num_tasks, expr(f"int(stripe div {group_size} % {num_tasks})")
    )
    return shuffled_df.sortWithinPartitions("task").mapInArrow(
        merge_partition, from_arrow_schema(_SUMS_SCHEMA)
    )


class Blocks:
    """Samples packed into cached NumPy blocks, which are transferred to Python without per-row conversion."""

    def __init__(self, packed_df: DataFrame, num_tasks: int):
        # Identical plans share a cache in Spark. A unique owner stops one learner from unpersisting another's data.
        self.packed = packed_df.withColumn("owner", lit(uuid.uuid4().hex)).persist()
        self.tasks = num_tasks

    def rewritten(self, map_fn: Callable[[Block], Block]) -> Blocks:
        """Return new cached blocks with ``map_fn`` applied to each."""
        return Blocks(
            self.emit(lambda block: [_pack_block(map_fn(block))], _BLOCK_SCHEMA),
            self.tasks,
        )

    def emit(
        self, to_batches: Callable[[Block], Iterable[pa.RecordBatch]], schema: pa.Schema
    ) -> DataFrame:
        """Flat-map ``to_batches`` over the blocks and return the result as a DataFrame."""

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _unpack_blocks(batches):
                yield from to_batches(block)

        return self.packed.mapInArrow(map_partition, from_arrow_schema(schema))

    def total(
        self, shape: tuple[int, ...], add: Callable[[np.ndarray, Block], None]
    ) -> np.ndarray:
        """Aggregate all blocks in one pass, using ``add`` to accumulate each into an array of ``shape``.

        Large arrays are sent to the driver only once, regardless of the task count. Partial sums are added in task
        order, so the result is bitwise identical whether they are merged on the driver or on the executors.
        """
        return self.total_by_task(shape, partial(_accumulate_blocks, add))

    def conclusions(
        self,
        shape: tuple[int, ...],
        add: Callable[[np.ndarray, Block], None],
        reduce_row: Callable[[int, np.ndarray], np.ndarray],
    ) -> list[np.ndarray]:
        """Reduce each row of :meth:`total` to a small float array by calling ``reduce_row(index, sums)``.

        Large sums stay on the executors, because a learner makes many passes and needs only a small result from each.
        """
        if not _too_large_to_collect(self.tasks, shape):
            return [
                reduce_row(index, sums)
                for index, sums in enumerate(self.total(shape, add))
            ]
        num_rows = shape[0]
        stripes_per_row = math.ceil(
            self.tasks * math.prod(shape[1:]) * 8 / GATHERED_BYTES
        )

        def finalise(totals: dict[int, np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
            for index, stripes in groupby(
                sorted(totals), key=lambda stripe: stripe // stripes_per_row
            ):
                yield index, reduce_row(
                    index,
                    np.concatenate(list(map(totals.get, stripes))).reshape(shape[1:]),
                )

        partials_df = _compute_partial_sums(
            self.packed,
            shape,
            partial(_accumulate_blocks, add),
            num_rows,
            stripes_per_row,
        )
        if stripes_per_row > 1:
            partials_df = _merge_partial_sums(partials_df, num_rows * stripes_per_row)
        reduced_df = _merge_partial_sums(
            partials_df,
            min(num_rows, math.ceil(self.tasks / MERGE_FAN_IN)),
            stripes_per_row,
            finalise,
        )
        return list(
            map(_sum_by_stripe(reduced_df.toArrow().to_batches()).get, range(num_rows))
        )

    def whole_total(
        self, shape: tuple[int, ...], add: Callable[[np.ndarray, Block], None]
    ) -> np.ndarray:
        """Like :meth:`total`, for integers. Summation order does not matter, so this coalesces to one task per core."""
        num_tasks = min(
            self.tasks, self.packed.sparkSession.sparkContext.defaultParallelism
        )
        return self._total(
            self.packed.coalesce(num_tasks),
            num_tasks,
            shape,
            partial(_accumulate_blocks, add),
        ).astype(int)

    def total_by_task(
        self, shape: tuple[int, ...], add: Callable[[np.ndarray, Iterator[Block]], None]
    ) -> np.ndarray:
        """Like :meth:`total`, but ``add`` receives all blocks of a partition in one call."""
        return self._total(self.packed, self.tasks, shape, add)

    @staticmethod
    def _total(
        packed_df: DataFrame,
        num_tasks: int,
        shape: tuple[int, ...],
        add: Callable[[np.ndarray, Iterator[Block]], None],
    ) -> np.ndarray:
        merge_on_executors = _too_large_to_collect(num_tasks, shape)
        num_stripes = math.ceil(num_tasks / MERGE_FAN_IN) if merge_on_executors else 1
        partials_df = _compute_partial_sums(packed_df, shape, add, 1, num_stripes)
        if merge_on_executors:
            partials_df = _merge_partial_sums(partials_df, num_stripes)
        totals = _sum_by_stripe(partials_df.toArrow().to_batches())
        return (
            np.concatenate(list(map(totals.get, range(num_stripes)))).reshape(shape)
            if totals
            else np.zeros(shape)
        )

    def release(self) -> None:
        """Unpersist the cached blocks."""
        self.packed.unpersist()


class TrainingData:
    """Labelled feature vectors in numbered parts, partitioned deterministically. Use as a context manager.

    The layout depends only on the samples, never on input order or the cluster, so seeded fits are reproducible.
    Cached partitions lost with an executor are recomputed from ``df``, which should be cheap to read.

    Args:
        width: The length of a feature vector.
        identity: Columns that together identify a sample.
        part: Each sample's part; by default all are in part 0.

    Attributes:
        laid_out: The samples, partitioned and sorted as learners read them.
        blocks: The samples for learners that aggregate NumPy arrays.
        ml_rows: The samples for ``pyspark.ml`` learners, as ``label`` and ``features``.
    """

    def __init__(
        self,
        df: DataFrame,
        width: int,
        identity: Sequence[str] = ("row_id",),
        part: Column | None = None,
    ):
        self.spark, self.width = df.sparkSession, width
        part = (lit(0) if part is None else part).cast("int").alias("part")
        self.cases = df.select(
            xxhash64(*identity).alias("key"),
            part,
            col("no_show").cast("int"),
            *VECTOR_COLUMNS,
        )
        self._sizes = {
            part: sizes
            for part, *sizes in self.cases.groupBy("part")
            .agg(*class_counts())
            .collect()
        }

        num_tasks = self.tasks_each(side_by_side=1)
        self.laid_out = partitioned_df = self.cases.repartition(
            num_tasks, "key"
        ).sortWithinPartitions("part", "key")

        # Both caches are lazy: each is materialised only when a learner first reads it.
        self.blocks = Blocks(
            partitioned_df.mapInArrow(_pack_cases, from_arrow_schema(_BLOCK_SCHEMA)),
            num_tasks,
        )
        label = col("no_show").cast("double").alias("label")
        self.ml_rows = partitioned_df.select(
            "key", "part", label, to_ml_vector(width).alias("features")
        ).persist()

    def __enter__(self) -> TrainingData:
        return self

    def __exit__(self, *_: object) -> None:
        self.blocks.release()
        self.ml_rows.unpersist()

    def tasks_each(self, side_by_side: int) -> int:
        """Return the number of tasks per job when ``side_by_side`` jobs run concurrently."""
        num_samples = sum(map(sum, self._sizes.values()))
        max_tasks = num_samples // FEWEST_CASES_PER_TASK
        tasks_per_job = max(FEW_TASKS, math.isqrt(max_tasks)) // side_by_side
        return max(
            min(max_tasks, tasks_per_job), num_samples // MOST_CASES_PER_TASK + 1
        )

    def class_sizes(self, parts: frozenset[int] = frozenset({0})) -> np.ndarray:
        """Return the attended and no-show counts in ``parts``."""
        return np.sum(
            [(0, 0), *[self._sizes.get(part, (0, 0)) for part in parts]], axis=0
        )

    def balanced_weights(self, parts: frozenset[int]) -> np.ndarray:
        """Return the per-class sample weights that give each class half the total weight."""
        sizes = self.class_sizes(parts)
        return sizes.sum() / (2 * sizes)


def train_in_batches(
    items: Sequence, sums_per_item: int, train_batch: Callable[[Sequence], list]
) -> list:
    """Apply ``train_batch`` to ``items`` in the largest batches that fit in one pass, given ``sums_per_item``."""
    return [
        result
        for batch in batched(items, max(SUMS_PER_PASS // sums_per_item, 1))
        for result in train_batch(batch)
    ]


def fits_by_part(parts_per_fit: Sequence[frozenset[int]]) -> dict[int, list[int]]:
    """Map each part to the indices of the fits that train on it."""
    fit_indices: dict[int, list[int]] = {}
    for index, parts in enumerate(parts_per_fit):
        for part in parts:
            fit_indices.setdefault(part, []).append(index)
    return fit_indices
