"""Read input tables and write tables as Parquet or CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

# Standard CSV options that round-trip whitespace, quotes, line breaks and microseconds losslessly.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of input table ``name``, a Parquet file or directory in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its stored schema, so that a missing column is detected instead of read as null."""
    return spark.read.parquet(table_path(data_dir, name))


def repartition_if_few_splits(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by ``key`` if it has too few input splits to use all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def overwrite_writer(
    frame: DataFrame, folders: Sequence[str] = (), keep_others: bool = False
) -> DataFrameWriter:
    """Return a writer that overwrites a table, partitioned by the columns in ``folders``.

    ``keep_others`` enables dynamic partition overwrite, which replaces only the partitions present in ``frame``.
    """
    mode = "dynamic" if keep_others else "static"
    return (
        frame.write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(*folders)
    )


def store_parquet(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    overwrite_writer(frame).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_csv(
    frame: DataFrame, path: str, folders: Sequence[str] = (), gzip: bool = False
) -> None:
    """Overwrite ``path`` with UTF-8 CSV files, each with a header row and optionally gzipped."""
    overwrite_writer(frame, folders).options(
        **CSV_OPTIONS, **(_FAST_GZIP_OPTIONS if gzip else {})
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`write_csv` with an explicit schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true").csv(path)


def store_csv(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV table at ``path`` and read it back."""
    write_csv(frame, path)
    return read_csv(frame.sparkSession, path, frame.schema)
