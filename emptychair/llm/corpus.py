"""A measured table of documents with one row per id: the input of the operators that compare documents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, crc32, lit, octet_length, struct

from emptychair.llm.memory import use_small_batches
from emptychair.operators.frames import require_columns

_SMALL_CORPUS_BYTES_PER_CORE = 8 << 20
_MIN_BYTES_PER_TASK = 1 << 19


def text_or_empty() -> Column:
    """The column ``text``, empty where it is null."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def document_id() -> Column:
    """The column ``doc_id`` as a long integer."""
    return col("doc_id").cast("long").alias("doc_id")


def in_fold(folds: int, fold: int) -> Column:
    """Whether the CRC-32 of ``doc_id`` as text leaves the remainder ``fold``. A row without id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


@dataclass(frozen=True)
class Corpus:
    """Documents with distinct ids and no null text, and the sizes from which operators size their shuffles."""

    rows: DataFrame
    n_documents: int
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, *others: str) -> Corpus:
        """The ``doc_id``, ``text`` and ``others`` of ``docs``.

        A row without an id is no document and is left out. Rows that share an id are one document, for which the row
        with the greatest text stands.
        """
        require_columns(docs, ["doc_id", "text", *others], "documents")
        use_small_batches(docs.sparkSession)
        rows = docs.select(document_id(), text_or_empty(), *others).filter(
            "doc_id IS NOT NULL"
        )
        per_id = rows.groupBy("doc_id").agg(
            count("*").alias("rows"), F.max(octet_length("text")).alias("bytes")
        )
        n_documents, most_rows, n_bytes = (
            per_id.select(count("*"), F.max("rows"), F.sum("bytes")).fillna(0).first()
        )
        if most_rows > 1:
            rows = (
                rows.groupBy("doc_id")
                .agg(F.max(struct("text", *others)).alias("row"))
                .select("doc_id", "row.*")
            )
        cores = docs.sparkSession.sparkContext.defaultParallelism
        if _MIN_BYTES_PER_TASK < n_bytes < cores * _SMALL_CORPUS_BYTES_PER_CORE:
            rows = rows.repartition(min(cores, 1 + n_bytes // _MIN_BYTES_PER_TASK))
        return cls(rows, n_documents, n_bytes)

    @property
    def sparkSession(self) -> SparkSession:
        """The session of the rows."""
        return self.rows.sparkSession

    def buckets(self, text_bytes_each: int) -> int:
        """A number of buckets such that each gets what comes of at most ``text_bytes_each``, and no core idles."""
        return max(
            1 + self.n_bytes // text_bytes_each,
            self.sparkSession.sparkContext.defaultParallelism,
        )
