"""Expressions for parsing and normalising the text of spreadsheet cells."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat_ws,
    lit,
    locate,
    lower,
    md5,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    translate,
    when,
)

from emptychair.functions.literals import constant_map
from emptychair.vocabulary import NULL_TOKENS

_MAX_PARTITION_NAME_LENGTH = 60
_MAX_DECIMALS = 340


def quoted(name: str) -> str:
    """Backtick-quote a column name so that special characters are safe in ``col`` and SQL."""
    return "`" + name.replace("`", "``") + "`"


def is_present(text: Column) -> Column:
    """Check that the text is not a null placeholder."""
    return ~text.isin(*NULL_TOKENS)


def present(text: Column) -> Column:
    """Replace null placeholders with null, leaving other text unchanged."""
    return when(is_present(text), text)


def has_text_before(text: Column, separator: str) -> Column:
    """Check whether ``separator`` occurs after at least one character."""
    return locate(separator, text, 2) > 0


def substring_before_last(text: Column, separator: str) -> Column:
    """Return the substring before the last ``separator``, or null if there is no separator or nothing precedes it."""
    length = (
        F.length(text) - F.length(substring_index(text, separator, -1)) - len(separator)
    )
    return when(has_text_before(text, separator), substring(text, 1, length))


def is_number(text: Column) -> Column:
    """Check whether the text is a plain decimal number, ignoring surrounding spaces."""
    return text.rlike(r"^ *[+-]?\d+(\.\d+)? *\z")


def whole_number(text: Column) -> Column:
    """Parse an exact integer such as ``'12'``, ``'12.0'`` or ``' 12 '``. Fractions and invalid input become null."""
    return regexp_extract(text, r"^ *([+-]?\d+)(\.0+)? *\z", 1).try_cast("bigint")


def number_text(number: Column) -> Column:
    """Format a number without scientific notation or a trailing ``.0``."""
    return call_function("format_number", number + 0.0, lit("0." + "#" * _MAX_DECIMALS))


def name_key(name: Column, fold_accents: bool = True) -> Column:
    """The key under which spellings of a Spanish name merge: ``Cirugía General`` is ``cirugiageneral``.

    Letters are lower-cased and everything else becomes a space. ``fold_accents`` also strips the accents
    of vowels and deletes the last run of spaces, wherever it is.
    """
    letters = regexp_replace(lower(name), "[^a-zñáéíóú]", " ")
    if not fold_accents:
        return letters
    return regexp_replace(translate(letters, "áéíóú", "aeiou"), r" ++([^ ]*+)\z", "$1")


def partition_dir_name(key: Column) -> Column:
    """Convert a key to a non-empty partition directory name that fits file system length limits."""
    shortened = concat_ws("-", substring(key, 1, _MAX_PARTITION_NAME_LENGTH), md5(key))
    return (
        when(key == "", "-")
        .when(F.length(key) > _MAX_PARTITION_NAME_LENGTH, shortened)
        .otherwise(key)
    )


def recode(
    text: Column, aliases: Mapping[Any, Sequence[str]], default: str | None = None
) -> Column:
    """Map text to its key in ``aliases`` by exact match, else ``default``. Keys must be all strings or all booleans."""
    lookup = {alias: value for value, variants in aliases.items() for alias in variants}
    recoded = constant_map(
        lookup, "boolean" if isinstance(next(iter(aliases)), bool) else "string"
    )[text]
    return recoded if default is None else coalesce(recoded, lit(default))
