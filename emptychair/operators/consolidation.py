"""Parse a site's raw extract rows into typed appointments in the shared schema."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from emptychair.functions import temporal
from emptychair.functions.text import (
    substring_before_last,
    is_present,
    has_text_before,
    present,
    quoted,
)
from emptychair.operators.frames import all_of, require_columns
from emptychair.sites import APPOINTMENT_TYPES, Layout, Site

_TEXT_PARSERS = {
    "date": temporal.leading_date,
    "timestamp_ntz": temporal.iso_moment,
    "int": temporal.seconds_of_day,
}


class _ParsedCell(NamedTuple):
    """A predicate for whether a raw field has a value, and the expression that parses it.

    Keeping them separate lets filters on the raw columns be pushed down to the Parquet scan and avoids parsing twice.
    """

    is_filled: Column
    value: Column


def strip_room(specialty: Column, site: Site) -> Column:
    """Remove the room suffix from the specialty, for sites that store both in one field."""
    return (
        substring_before_last(specialty, site.room_separator)
        if site.room_separator
        else specialty
    )


def _parse_cell(raw: Column, source_type: str, column: str, site: Site) -> _ParsedCell:
    """Parse the appointment ``column`` from a raw column of type ``source_type``."""
    target_type = APPOINTMENT_TYPES[column]
    if source_type != "string":
        return _ParsedCell(raw.isNotNull(), raw.cast(target_type))
    if column == "specialty" and site.room_separator:
        return _ParsedCell(
            has_text_before(raw, site.room_separator), strip_room(raw, site)
        )
    if target_type == "string":
        return _ParsedCell(is_present(raw), raw)

    value = _TEXT_PARSERS[target_type](raw)
    if site.date_formats and target_type != "int":
        value = coalesce(
            value,
            temporal.parse_timestamp_with_formats(raw, site.date_formats).cast(
                target_type
            ),
        )
    if site.strict_dates:
        return _ParsedCell(
            is_present(raw), temporal.fail_if_unparsed(value, present(raw))
        )
    return _ParsedCell(
        temporal.is_time_of_day(raw) if target_type == "int" else value.isNotNull(),
        value,
    )


def _parse_columns(
    extracts: DataFrame, site: Site, keep: Sequence[str]
) -> dict[str, _ParsedCell]:
    """Build the parsing expressions for each of a site's columns. Raises an error if a column is missing.

    For sites with several layouts, each row is parsed with the one named in its ``layout`` column, defaulting to the
    first. Missing values are never filled from another layout's columns.
    """
    default_layout, *other_layouts = site.layouts
    required = {
        layout.extract_column(column)
        for layout in site.layouts
        for column in site.columns
    }
    require_columns(
        extracts,
        {*required, *keep, *(["layout"] if other_layouts else [])},
        site.extracts_table,
    )
    source_types = dict(extracts.dtypes)

    def parse_column(column: str, layout: Layout) -> _ParsedCell:
        source_name = layout.extract_column(column)
        return _parse_cell(
            col(quoted(source_name)), source_types[source_name], column, site
        )

    parsed = {column: parse_column(column, default_layout) for column in site.columns}
    for layout in other_layouts:
        matches_layout = col("layout") == layout.name
        for column in site.columns:
            if layout.extract_column(column) != default_layout.extract_column(column):
                pairs = zip(parse_column(column, layout), parsed[column])
                parsed[column] = _ParsedCell(
                    *[
                        when(matches_layout, expr).otherwise(fallback)
                        for expr, fallback in pairs
                    ]
                )
    return parsed


def standardise(
    extracts: DataFrame, site: Site, keep: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Convert every extract row to the shared schema, with missing and unparseable values as null."""
    parsed = _parse_columns(extracts, site, keep)
    return extracts.select(
        *keep, *[when(*cell).alias(column) for column, cell in parsed.items()]
    )


def required_columns(site: Site) -> list[str]:
    """Return the columns that must be non-null. A null ``confirmed_at`` is an outcome rather than missing data."""
    return [column for column in site.columns if column != "confirmed_at"]


def is_complete(site: Site) -> Column:
    """Return a predicate for whether a standardised row has all of the site's required values."""
    return F.expr(
        " AND ".join(f"{column} IS NOT NULL" for column in required_columns(site))
    )


def consolidate(
    extracts: DataFrame, site: Site, keep: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Parse a site's extract rows and drop incomplete ones, without deduplicating. Supports streaming DataFrames."""
    parsed = _parse_columns(extracts, site, keep)
    required = required_columns(site)
    values = [
        (cell.value if column in required else when(*cell)).alias(column)
        for column, cell in parsed.items()
    ]
    return extracts.filter(
        all_of(parsed[column].is_filled for column in required)
    ).select(*keep, *values)


def cleaning_counts(extracts: DataFrame, site: Site) -> DataFrame:
    """Count the rows read and kept per source file, and per sheet for sites that use several."""
    group_keys = ["src_file", "src_sheet"] if site.all_sheets else ["src_file"]
    parsed = _parse_columns(extracts, site, group_keys)
    is_valid = all_of(parsed[column].is_filled for column in required_columns(site))
    return extracts.groupBy(*group_keys).agg(
        count("*").alias("rows_read"), count_if(is_valid).alias("rows_kept")
    )


def status_label(status: Column, attended: str, missed: str) -> Column:
    """Map ``status`` by exact match: 1 for ``missed``, 0 for ``attended`` and null otherwise."""
    return when(status == missed, 1).when(status == attended, 0)


def no_show_label(site: Site) -> Column:
    """Derive the no-show label from ``status``, or from a null ``confirmed_at`` if the site has no status column."""
    if "status" in site.columns:
        return status_label(col("status"), site.attended, site.missed)
    return col("confirmed_at").isNull().cast("int")


def with_no_show_label(appointments: DataFrame, site: Site) -> DataFrame:
    """Add the ``no_show`` label column, which is null while the outcome is unknown."""
    return appointments.withColumn("no_show", no_show_label(site))
