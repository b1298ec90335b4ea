"""Removing boilerplate: lines that many documents share. Built-in functions only."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    expr,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    size,
    split,
    translate,
    when,
)

from emptychair.llm.corpus import Corpus
from emptychair.operators.frames import measure_and_hint, null_safe_join
from emptychair.workspace import keeps_only_result, store

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def _lower_ascii(text: str) -> Column:
    """A to Z in lower case. On plain ASCII ``lower`` does the same as ``translate``, many times faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


@keeps_only_result
def _find_dropped_lines(
    corpus: Corpus, min_chars: int, min_documents: int
) -> DataFrame:
    """The line numbers that each document loses. Only 128-bit digests are shuffled, never lines."""
    lines = corpus.rows.select(
        "doc_id", posexplode(split("text", "\n")).alias("position", "line")
    )
    long_lines = lines.withColumn("line", btrim("line", lit(_WHITE_SPACE))).filter(
        length("line") >= min_chars
    )
    keyed = long_lines.withColumn("line", _lower_ascii("line"))
    found = store(
        keyed.selectExpr(
            "doc_id", "position", "xxhash64(line) AS high", "xxhash64(1, line) AS low"
        )
    )
    holders = found.groupBy("high", "low").agg(
        count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper")
    )
    frequent = holders.filter(col("documents") >= min_documents)
    dropped = null_safe_join(found, frequent, ["high", "low"], "inner").filter(
        "doc_id != keeper"
    )
    return dropped.groupBy("doc_id").agg(collect_list("position").alias("dropped"))


def drop_frequent_lines(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Per document: ``doc_id``, ``n_lines``, ``n_dropped`` and the ``text`` of the lines that stay, in their order.

    Lines end at line feeds, and an empty text is one empty line. A line's key is the line without ASCII white space at
    its ends and with A to Z in lower case. A key of at least ``min_chars`` code points that ``min_documents`` or more
    documents hold stays only in the one with the largest id, there as often as it occurs. A document that loses every
    line has an empty text.
    """
    corpus = Corpus.of(docs)
    marked = corpus.rows.join(
        measure_and_hint(_find_dropped_lines(corpus, min_chars, min_documents)),
        "doc_id",
        "left",
    )
    staying = "transform(array_except(sequence(0, size(lines) - 1), dropped), position -> lines[position])"
    return marked.withColumn("lines", split("text", "\n")).select(
        "doc_id",
        size("lines").cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
        when(isnull("dropped"), col("text"))
        .otherwise(array_join(expr(staying), "\n"))
        .alias("text"),
    )
