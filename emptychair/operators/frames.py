"""General DataFrame utilities: schema checks, unions, column clean-up and skew-safe joins."""

from __future__ import annotations

import operator
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, isnull, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emptychair.functions.text import quoted
from emptychair.vocabulary import NULL_TOKENS
from emptychair.workspace import materialise

BROADCAST_BYTES = 32 * 1024 * 1024
COPIES_PER_CHUNK = 10_000
COPIES_PER_TASK = 500_000


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise a ``ValueError`` listing any ``columns`` that are missing from ``df``."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"{table_name} lacks required columns: {', '.join(missing)}")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. The result is true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of settings or results whose exact size is known to the query planner."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def nullify_missing_text(df: DataFrame) -> DataFrame:
    """Replace missing-value tokens with null in every string column."""
    null_tokens_sql = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    columns = ((quoted(name), dtype) for name, dtype in df.dtypes)
    return df.selectExpr(
        *[
            (
                f"IF({c} IN ({null_tokens_sql}), NULL, {c}) AS {c}"
                if dtype == "string"
                else c
            )
            for c, dtype in columns
        ]
    )


def columns_matching(names: Iterable[str], pattern: str) -> list[str]:
    """Return the column ``names`` that contain a match for the regular expression ``pattern``."""
    return [name for name in names if re.search(pattern, name)]


def disambiguate_headers(names: Sequence[str]) -> list[str]:
    """Append ``#<index>`` to names that collide under Spark's case-insensitive column resolution."""
    name_counts = Counter(name.casefold() for name in names)
    return [
        name if name_counts[name.casefold()] == 1 else f"{name}#{index}"
        for index, name in enumerate(names)
    ]


def harmonise_headers(
    df: DataFrame, column_aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Lower-case all headers and map aliases to their canonical names. Raise ``ValueError`` on duplicate names."""
    canonical_names = {
        alias: name for name, aliases in column_aliases.items() for alias in aliases
    }
    names = [
        canonical_names.get(header.lower(), header.lower()) for header in df.columns
    ]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(
            f"Several columns of one sheet would be named: {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def drop_empty_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop columns that are null in every row, except those in ``keep``."""
    non_null_counts = df.selectExpr(
        *[f"count({quoted(name)})" for name in df.columns]
    ).first()
    return df.drop(
        *[
            name
            for name, count in zip(df.columns, non_null_counts)
            if not count and name not in keep
        ]
    )


def estimate_table_bytes(df: DataFrame) -> Column:
    """Build an aggregate that estimates the in-memory size of ``df``, using actual string and array lengths."""
    size_terms = [str(32 + 8 * len(df.columns))]
    for name, dtype in df.dtypes:
        if dtype == "string":
            size_terms.append(f"coalesce(octet_length({quoted(name)}), 0)")
        elif dtype.startswith("array"):
            size_terms.append(f"coalesce(8 * array_size({quoted(name)}), 0)")
    return expr(f"coalesce(sum({' + '.join(size_terms)}), 0)")


def hint_by_size(df: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if the size from :func:`estimate_table_bytes` is small enough, else a sort-merge join."""
    return df.hint("broadcast" if size_bytes <= BROADCAST_BYTES else "shuffle_merge")


def measure_and_hint(materialised_df: DataFrame) -> DataFrame:
    """Measure a DataFrame that is cheap to re-read and add a broadcast hint only if it is small."""
    return hint_by_size(
        materialised_df,
        materialised_df.select(estimate_table_bytes(materialised_df)).first()[0],
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise ``df``, measure it and add a broadcast hint only if it is small."""
    return measure_and_hint(materialise(df))


def choose_task_count(materialised_df: DataFrame) -> int:
    """Return a task count for expensive work on a materialised DataFrame: one per partition, at least one per core."""
    return max(
        materialised_df.rdd.getNumPartitions(),
        materialised_df.sparkSession.sparkContext.defaultParallelism,
    )


def null_safe_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``rows`` using null-safe equality on ``keys``, which may be heavily skewed.

    A null-safe join reshuffles both sides instead of reusing the partitioning of an upstream aggregation.
    Adaptive query execution needs that shuffle to split a hot key's partition across several tasks.
    """
    key_aliases = {key: f"_lookup_{index}" for index, key in enumerate(keys)}
    join_condition = expr(
        " AND ".join(f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to the materialised ``keys`` DataFrame on all columns of ``keys``.

    Each date key also gets a min/max range filter, so the scan can skip files outside that range.
    """
    date_columns = [name for name, dtype in keys.dtypes if dtype == "date"]
    size_bytes, *date_ranges = keys.select(
        estimate_table_bytes(keys),
        *[array(F.min(name), F.max(name)) for name in date_columns],
    ).first()
    in_range = all_of(
        col(name).between(*bounds) | isnull(name)
        for name, bounds in zip(date_columns, date_ranges)
    )
    hinted_keys = hint_by_size(
        keys if size_bytes <= BROADCAST_BYTES else keys.distinct(), size_bytes
    )
    return null_safe_join(rows.where(in_range), hinted_keys, keys.columns, "left_semi")


def join_group_summary(
    rows: DataFrame, summary: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each row to its group's ``summary`` row. If ``by`` is empty, add the summary values as literals."""
    if by:
        return null_safe_join(rows, broadcast_if_small(summary), by)
    values = summary.first() or [None] * len(summary.columns)
    return rows.withColumns(
        {f.name: lit(v).cast(f.dataType) for f, v in zip(summary.schema, values)}
    )


def replicate_rows(
    df: DataFrame, copies: str, number: str, total_copies: int | None = None
) -> DataFrame:
    """Replicate each row ``copies`` times, numbering the copies from 1. One row's copies may span many tasks.

    The partition count is derived from ``total_copies``, which is computed if not provided.
    """
    total_copies = (
        (df.select(F.sum(copies)).first()[0] or 0)
        if total_copies is None
        else total_copies
    )
    chunk_starts = expr(f"sequence(1L, {copies}, {COPIES_PER_CHUNK}L)")
    copy_numbers = expr(
        f"sequence(_chunk, least(_chunk + {COPIES_PER_CHUNK - 1}, {copies}))"
    )
    chunked_df = df.where(col(copies) > 0).withColumn("_chunk", explode(chunk_starts))
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, total_copies // COPIES_PER_TASK
    )
    return (
        chunked_df.repartition(num_partitions)
        .withColumn(number, explode(copy_numbers))
        .drop("_chunk")
    )
