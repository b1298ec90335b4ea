"""Row numbers and running sums over groups of any size.

A plain window sends a whole group to one task. Here rows are range-partitioned by group and sort order into
evenly sized *buckets*, so a large group is spread across many tasks. Each bucket is processed independently and
then offset by the totals of the preceding buckets in its group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from emptychair.functions.literals import constant_array
from emptychair.operators.frames import join_group_summary
from emptychair.workspace import materialise

BUCKET_COLUMN = "_piece"
_BUCKETS_PER_TASK = 8

Order = Sequence[Column | str]


def assign_range_buckets(df: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Range-partition ``df`` and add each row's bucket id. Rows with equal group and sort keys share a bucket.

    Range boundaries are sampled, so materialise the result before using it more than once.
    """
    return df.repartitionByRange(*by, *order).withColumn(
        BUCKET_COLUMN, spark_partition_id()
    )


def repartition_by_bucket(bucketed_df: DataFrame) -> DataFrame:
    """Distribute buckets round-robin before a per-bucket window. Hashing could send several large ones to one task."""
    spark = bucketed_df.sparkSession
    max_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return bucketed_df.repartitionById(
        max(spark.sparkContext.defaultParallelism, max_buckets // _BUCKETS_PER_TASK),
        BUCKET_COLUMN,
    )


def sum_preceding(
    measure: Column | str, window: WindowSpec, ties: bool = False
) -> Column:
    """Sum ``measure`` over the strictly preceding rows of ``window``. With ``ties``, the sort key must be one integer."""
    frame_between = window.rangeBetween if ties else window.rowsBetween
    return coalesce(
        F.sum(measure).over(frame_between(Window.unboundedPreceding, -1)), lit(0)
    )


def number_rows(
    df: DataFrame,
    order: Order,
    by: Sequence[str] = (),
    number: str = "seq",
    size: str = "group_size",
) -> DataFrame:
    """Add each row's 1-based ``number`` within its group and the group's ``size``.

    ``order`` should have no ties. ``df`` is read twice, but the result is materialised and cheap to reuse.
    """
    sorted_df = assign_range_buckets(df.drop(size), by, order).sortWithinPartitions(
        *by, *order
    )
    bucketed_df = materialise(
        sorted_df.withColumn("_index", monotonically_increasing_id())
    )
    bucket_stats = bucketed_df.groupBy(*by, BUCKET_COLUMN).agg(
        F.min("_index").alias("first"), count("*").alias("rows")
    )
    offset_df = (
        _with_group_offsets(bucketed_df, bucket_stats, by, size)
        if by
        else _with_global_offsets(bucketed_df, bucket_stats, size)
    )
    return offset_df.withColumn(number, expr("_index + _shift")).drop(
        BUCKET_COLUMN, "_index", "_shift"
    )


def _with_group_offsets(
    bucketed_df: DataFrame, bucket_stats: DataFrame, by: Sequence[str], size: str
) -> DataFrame:
    group_window = Window.partitionBy(*by)
    offset = (
        sum_preceding("rows", group_window.orderBy(BUCKET_COLUMN)) + 1 - col("first")
    )
    offsets = bucket_stats.select(
        *by,
        BUCKET_COLUMN,
        offset.alias("_shift"),
        F.sum("rows").over(group_window).alias(size),
    )
    return join_group_summary(bucketed_df, offsets, [*by, BUCKET_COLUMN])


def _with_global_offsets(
    bucketed_df: DataFrame, bucket_stats: DataFrame, size: str
) -> DataFrame:
    """Add offsets for ungrouped data. There is only one per partition, so they can be collected into an array literal."""
    offsets, total_rows = {}, 0
    for bucket_id, first_index, row_count in sorted(bucket_stats.collect()):
        offsets[bucket_id] = total_rows + 1 - first_index
        total_rows += row_count
    offset_array = constant_array(
        [offsets.get(bucket_id) for bucket_id in range(max(offsets, default=0) + 1)],
        "bigint",
    )
    return bucketed_df.withColumns(
        {
            "_shift": get(offset_array, col(BUCKET_COLUMN)),
            size: lit(total_rows).cast("bigint"),
        }
    )


def ntile_index(number: str, size: str, num_tiles: int) -> Column:
    """Return the 0-based ``NTILE(num_tiles)`` index of row ``number`` out of ``size`` rows. Larger tiles come first."""
    base_size = f"({size} div {num_tiles})"
    num_large_tiles = f"({size} % {num_tiles})"
    large_tile_index = f"({number} - 1) div ({base_size} + 1)"
    small_tile_index = (
        f"({number} - 1 - {num_large_tiles}) div greatest({base_size}, 1)"
    )
    return expr(
        f"int(IF({large_tile_index} < {num_large_tiles}, {large_tile_index}, {small_tile_index}))"
    )


def with_prefix_sums(
    bucketed_df: DataFrame,
    by: Sequence[str],
    order: Order,
    measures: Mapping[str, Column],
    ties: bool = False,
) -> DataFrame:
    """Add each measure's exclusive prefix sum per group, across all buckets of the materialised ``bucketed_df``.

    The group total is also added as ``<name>_total``.
    """
    group_window = Window.partitionBy(*by)
    bucket_totals = bucketed_df.groupBy(*by, BUCKET_COLUMN).agg(
        *[F.sum(measure).alias(name) for name, measure in measures.items()]
    )
    offsets = bucket_totals.select(
        *by,
        BUCKET_COLUMN,
        *[
            sum_preceding(name, group_window.orderBy(BUCKET_COLUMN)).alias(name)
            for name in measures
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in measures],
    )
    bucket_window = Window.partitionBy(*by, BUCKET_COLUMN).orderBy(*order)
    prefix_sums = {
        name: col(name) + sum_preceding(measure, bucket_window, ties)
        for name, measure in measures.items()
    }
    return repartition_by_bucket(
        join_group_summary(bucketed_df, offsets, [*by, BUCKET_COLUMN])
    ).withColumns(prefix_sums)
