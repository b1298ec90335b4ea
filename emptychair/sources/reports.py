"""Read and write the JSON reports of model studies.

A study is a directory of ``cross_val_<model>.json`` and ``grid_search_<model>.json`` files, each an object of
arrays. Parsers take a DataFrame of ``study_id``, ``file_id``, ``file_name`` and ``file_text``. For each model, the
readable file with the highest ``file_id`` is used. Ties are broken by version (as in ``.v2.json``), then by file name,
both descending.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    desc,
    explode,
    lit,
    map_filter,
    posexplode,
    regexp_extract,
    regexp_replace,
    row_number,
    schema_of_variant,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    transform_values,
    try_parse_json,
    when,
    xxhash64,
)

from emptychair.sources.folders import read_whole_files
from emptychair.sources.tables import overwrite_writer

FOLD_REPORT_PREFIX = "cross_val_"
SEARCH_REPORT_PREFIX = "grid_search_"

# Reports suffix the F2 score key with the positive class label.
F2_KEY = "f2_True"

# Matches up to the next unquoted NaN or Infinity, which Python writes but JSON forbids. String literals are skipped.
_NON_FINITE_PATTERN = (
    r'\G((?:[^"NI-]++|-(?!I)|"(?:[^"\\]++|\\.)*+")*+)(?:NaN|-?Infinity)'
)


def read_report_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read the files under ``root``, using their modification time as ``file_id``.

    Each directory is a study. Its ``study_id`` is the directory name if numeric, otherwise a hash of the name.
    """
    return read_whole_files(spark, root).selectExpr(
        "coalesce(try_cast(folder AS bigint), xxhash64(folder)) AS study_id",
        "modified_ms AS file_id",
        "file_name",
        "string(content) AS file_text",
    )


def write_reports(
    reports_df: DataFrame,
    path: str,
    partition_columns: Sequence[str],
    salt_columns: Sequence[str] = (),
    sort_columns: Sequence[str] = (),
) -> None:
    """Write nested records as partitioned, sorted JSON. ``salt_columns`` split an output partition across tasks."""
    # Repartition by a hash to stop Spark from reusing, and then coalescing, an earlier shuffle on the same columns.
    repartitioned_df = reports_df.repartition(
        reports_df.sparkSession.sparkContext.defaultParallelism,
        xxhash64(*partition_columns, *salt_columns),
    )
    overwrite_writer(
        repartitioned_df.sortWithinPartitions(*partition_columns, *sort_columns),
        partition_columns,
    ).option("ignoreNullFields", "false").json(path)


def _parse_reports(files_df: DataFrame, prefix: str) -> DataFrame:
    """Parse the JSON files matching ``prefix`` into a ``report`` map of arrays, which is null if parsing fails."""
    file_name = col("file_name")
    sanitised_json = regexp_replace("file_text", _NON_FINITE_PATTERN, "$1null")
    # The parser stops after the first value, so wrap the text in an array to detect trailing content.
    parsed_json = try_parse_json(concat(lit("["), sanitised_json, lit("]")))
    return (
        files_df.filter(file_name.startswith(prefix) & file_name.endswith(".json"))
        .withColumn(
            "model_name",
            substring_index(substr(file_name, lit(len(prefix) + 1)), ".", 1),
        )
        .withColumn(
            "values", parsed_json.try_cast("array<map<string, array<variant>>>")
        )
        .withColumn("report", when(array_size("values") == 1, col("values")[0]))
    )


def _contents(
    files_df: DataFrame, prefix: str, extract: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per file matching ``prefix``, with a ``readable`` flag and the ``content`` built by ``extract``."""
    parsed_columns = col("report").isNotNull().alias("readable"), extract(
        col("report")
    ).alias("content")
    return _parse_reports(files_df, prefix).select(
        "study_id", "model_name", "file_id", "file_name", *parsed_columns
    )


def _get_latest_reports(reports_df: DataFrame) -> DataFrame:
    version = regexp_extract("file_name", r"\.v(\d{1,18})\.json\z", 1).try_cast(
        "bigint"
    )
    sort_order = [
        desc("readable"),
        desc("file_id"),
        version.desc_nulls_last(),
        desc("file_name"),
    ]
    row_num = row_number().over(
        Window.partitionBy("study_id", "model_name").orderBy(*sort_order)
    )
    return reports_df.withColumn("age", row_num).filter("age = 1 AND readable")


def _to_finite_doubles(values: Column) -> Column:
    """Cast an array of JSON values to doubles, replacing anything but a finite number with null."""

    def to_finite_double(value: Column) -> Column:
        number = value.try_cast("double")
        return when(
            ~schema_of_variant(value).isin("STRING", "BOOLEAN")
            & (F.abs(number) < float("inf")),
            number,
        )

    return transform(values, to_finite_double)


def find_unreadable_reports(reports_df: DataFrame) -> DataFrame:
    """Return the reports that are skipped because they are not a single, complete JSON object."""
    return reports_df.filter("NOT readable").select("study_id", "file_id", "file_name")


def parse_fold_reports(
    files_df: DataFrame, key_pattern: str = "^(test|train)_"
) -> DataFrame:
    """Parse each cross-validation report into a row with the score arrays whose keys match ``key_pattern``."""

    def extract_score_arrays(report: Column) -> Column:
        matching_arrays = map_filter(report, lambda key, _: key.rlike(key_pattern))
        return transform_values(
            matching_arrays, lambda _, values: _to_finite_doubles(values)
        )

    return _contents(files_df, FOLD_REPORT_PREFIX, extract_score_arrays)


def explode_fold_scores(reports_df: DataFrame) -> DataFrame:
    """Explode :func:`parse_fold_reports` output into one row per study, model, split, metric and fold."""
    score_arrays_df = _get_latest_reports(reports_df).select(
        "study_id", "model_name", explode("content")
    )
    key_parts = F.split("key", "_", 2)
    return score_arrays_df.select(
        "study_id",
        "model_name",
        key_parts[0].alias("split"),
        key_parts[1].alias("metric"),
        posexplode("value").alias("fold", "score"),
    )


def parse_search_reports(files_df: DataFrame, num_folds: int = 3) -> DataFrame:
    """Parse each grid search report into a row with its candidates and their scores on ``num_folds`` folds."""

    def extract_candidates(report: Column) -> Column:
        def extract_scores(split: str) -> Column:
            return array(
                *[
                    _to_finite_doubles(report[f"split{fold}_{split}_score"])
                    for fold in range(num_folds)
                ]
            )

        params = transform(report["params"], lambda entry: to_json(entry))
        return struct(
            params.alias("params"),
            extract_scores("test").alias("test"),
            extract_scores("train").alias("train"),
        )

    return _contents(files_df, SEARCH_REPORT_PREFIX, extract_candidates)


def explode_search_candidates(reports_df: DataFrame) -> DataFrame:
    """Explode :func:`parse_search_reports` output into one row per study, model and candidate.

    Each row has ``params`` as JSON and the mean scores. A mean is null unless every fold has a finite score.
    """
    candidates_df = _get_latest_reports(reports_df).select(
        "study_id",
        "model_name",
        "content",
        posexplode("content.params").alias("candidate_no", "params"),
    )
    mean_exprs = [
        f"aggregate(content.{split}, 0D, (total, fold) -> total + get(fold, candidate_no)) / size(content.{split}) "
        f"AS mean_{split}"
        for split in ("test", "train")
    ]
    return candidates_df.selectExpr(
        "study_id", "model_name", "candidate_no", *mean_exprs, "params"
    )
