"""Finding leaked credentials, and linking their parts. Built-in functions only.

A credential has up to three parts: who signs in, with what secret, and where. Some kinds of part give themselves away.
Others, such as a user name, a URL or a short password, are everywhere in harmless text. These *weak* candidates are
reported only where a complementary part lies close by in the same paragraph.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    rlike,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from emptychair.llm.corpus import Corpus
from emptychair.workspace import keeps_only_result, store

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """A kind of part. A match counts if its group ``value_group`` has at least ``min_value`` characters."""

    name: str
    role: str | None
    pattern: str
    weak: bool = False
    value_group: int = 0
    min_value: int = 1


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = "[A-Za-z0-9+/_.=-]"
STRONG_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT}({_VALUE}+)",
        False,
        2,
        8,
    ),
    CredentialPattern("access", IDENTIFIER, "AKIA[A-Z0-9]{12,}"),
    CredentialPattern("hex", SECRET, "[0-9a-f]{32,}"),
)
WEAK_PATTERNS = (
    CredentialPattern(
        "account",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name|_?id)?|login|client_?id){_ASSIGNMENT}[\w.@-]{{3,}}",
        True,
    ),
    CredentialPattern(
        "short_password",
        SECRET,
        rf"(?i)p(?:assword|asswd|ass|wd){_ASSIGNMENT}{_VALUE}{{4,7}}(?!{_VALUE})",
        True,
    ),
    CredentialPattern(
        "abbreviated_password",
        SECRET,
        rf"(?i)p(?:ass|wd){_ASSIGNMENT}{_VALUE}{{8,}}",
        True,
    ),
    CredentialPattern(
        "bare_key",
        SECRET,
        "(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])(?<![0-9a-z]{40})",
        True,
    ),
    CredentialPattern(
        "url", ENDPOINT, r"""(?<![a-z])[a-z]{2,16}+://[^\s"'<>]+""", True
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        rf"(?i)(?:host|server|endpoint){_ASSIGNMENT}[\w-]+\.[\w.-]+(?::\d+)?",
        True,
    ),
)
_PARAGRAPH_BREAK = CredentialPattern("break", None, r"\n[\x20\t\r]*\n")


def _find_matches(kind: CredentialPattern, rank: int) -> Column:
    """The kind's leftmost matches, each as the length of the ``gap`` before it, its own and that of its value."""
    pattern = lit(kind.pattern)
    texts = {
        "gap": split("text", kind.pattern),
        "width": regexp_extract_all("text", pattern, 0),
        "value": regexp_extract_all("text", pattern, kind.value_group),
    }
    lengths = arrays_zip(
        *[transform(column, lambda text: length(text)) for column in texts.values()]
    )
    found = when(
        rlike("text", pattern),
        lengths.cast("array<struct<gap: int, width: int, value: int>>"),
    )
    about = {
        "rank": rank,
        "kind": kind.name,
        "weak": kind.weak,
        "min_value": kind.min_value,
    }
    role = lit(kind.role).cast("string").alias("role")
    return struct(
        *[lit(value).alias(name) for name, value in about.items()],
        role,
        found.alias("found"),
    )


def _extract_candidates(
    corpus: Corpus, kinds: Sequence[CredentialPattern]
) -> DataFrame:
    """All parts with their offsets, and as ``scope`` the number of paragraph breaks before them."""
    per_kind = array(
        *[
            _find_matches(kind, rank)
            for rank, kind in enumerate([*kinds, _PARAGRAPH_BREAK])
        ]
    )
    # The generator is evaluated once per row, and keeps the filter from repeating the scans.
    scanned = corpus.rows.select("doc_id", explode(array(per_kind)).alias("kinds"))
    suspects = scanned.filter(
        "exists(kinds, kind -> kind.role IS NOT NULL AND kind.found IS NOT NULL)"
    )
    matches = suspects.select("doc_id", inline("kinds")).select(
        "*", posexplode("found").alias("number", "match")
    )
    flat = (
        matches.select("*", "match.*")
        .drop("found", "match")
        .filter("width IS NOT NULL")
        .repartition("doc_id")
    )
    end = F.sum(col("gap") + col("width")).over(
        Window.partitionBy("doc_id", "rank").orderBy("number")
    )
    placed = flat.withColumn("end", end).withColumn("start", col("end") - col("width"))
    scope = count_if(isnull("role")).over(Window.partitionBy("doc_id").orderBy("start"))
    parts = placed.withColumn("scope", scope).filter(
        "role IS NOT NULL AND value >= min_value"
    )
    return parts.select(
        "doc_id", "scope", "rank", "kind", "role", "weak", "start", "end"
    )


def _filter_paired_candidates(parts: DataFrame, reach: int) -> DataFrame:
    """The parts that have a complement at most ``reach`` code points before or after them, with its roles.

    This interval join is an equi-join on cells of ``reach`` code points, so a part meets a bounded number of others
    however many its document holds. Secrets complement identifiers and endpoints.
    """

    def cell(offset: str) -> str:
        return f"floor(({offset}) / {reach})"

    near = ", ".join(map(cell, (f"start - {reach}", "start", "end", f"end + {reach}")))
    seeking = parts.selectExpr(
        "*",
        f"explode(array_distinct(array({near}))) AS cell",
        f"role = '{SECRET}' AS side",
    )
    offered = parts.selectExpr(
        "doc_id",
        "scope",
        f"explode(array_distinct(array({cell('start')}, {cell('end')}))) AS cell",
        f"role != '{SECRET}' AS side",
        "struct(role, start, end) AS other",
    )
    close = f"start - other.end BETWEEN 0 AND {reach} OR other.start - end BETWEEN 0 AND {reach}"
    met = seeking.join(offered, ["doc_id", "scope", "cell", "side"]).filter(close)
    return met.groupBy("doc_id", "rank", "start").agg(
        sort_array(collect_set("other.role")).alias("linked_to")
    )


@keeps_only_result
def find_credentials(
    docs: DataFrame,
    kinds: Sequence[CredentialPattern] = STRONG_PATTERNS + WEAK_PATTERNS,
    reach: int = 200,
) -> DataFrame:
    """Per document: ``doc_id`` and ``parts``, ordered by start and then like ``kinds``; empty if there are none.

    A part has a ``kind``, a ``role``, ``start`` and ``end`` in code points from 0 with the end excluded, ``weak``, and
    the roles that it is ``linked_to``. Parts of different kinds may overlap, but then do not vouch for each other. The
    secrets themselves are never copied out of the text.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    corpus = Corpus.of(docs)
    parts = store(_extract_candidates(corpus, kinds))
    linked = parts.join(
        _filter_paired_candidates(parts, reach), ["doc_id", "rank", "start"], "left"
    )
    part = expr(
        "struct(start, rank, end, kind, role, weak, coalesce(linked_to, array()) AS linked_to)"
    )
    reported = linked.filter("NOT weak OR linked_to IS NOT NULL")
    per_document = reported.groupBy("doc_id").agg(
        sort_array(collect_list(part)).alias("parts")
    )
    everyone = corpus.rows.select("doc_id").join(per_document, "doc_id", "left")
    return everyone.withColumn("parts", coalesce("parts", array()))
