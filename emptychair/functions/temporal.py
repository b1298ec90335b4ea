"""Expressions for dates, times of day, ages and lead times, all independent of the session time zone.

Strings are validated with a regex before casting, because each failed cast incurs a JVM exception.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_add,
    datediff,
    expr,
    floor,
    get,
    lit,
    month,
    pmod,
    raise_error,
    substring_index,
    timestamp_add,
    try_to_timestamp,
    unix_micros,
    weekday,
    when,
)

from emptychair.functions.literals import constant_array

DAYS_PER_YEAR = 365.25
SECONDS_PER_DAY = 86_400

# Spreadsheets store timestamps as serial numbers: days since this date.
SERIAL_EPOCH = date(1899, 12, 30)

MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_UNIX_EPOCH = "timestamp_ntz'1970-01-01'"
_ISO_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_ISO_TIMESTAMP = rf"^{_ISO_DATE}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_TIME_OF_DAY = r"^(\d{4}-\d{2}-\d{2} )?([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?\z"


def leading_date(text: Column) -> Column:
    """Parse the first space-delimited token as a ``yyyy-MM-dd`` date, or return null if it is invalid."""
    return when(text.rlike(rf"^{_ISO_DATE}( |\z)"), text.substr(1, 10).try_cast("date"))


def iso_moment(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional ``HH:mm:ss`` as a timestamp, or return null if it is invalid."""
    return when(text.rlike(_ISO_TIMESTAMP), text.try_cast("timestamp_ntz"))


def parse_timestamp_with_formats(text: Column, formats: Sequence[str]) -> Column:
    """Parse a timestamp with the first matching pattern in ``formats``, or return null if none matches."""
    utc_text = concat(text, lit("|Z"))
    timestamp = coalesce(
        *[try_to_timestamp(utc_text, lit(f"{pattern}|X")) for pattern in formats]
    )
    return timestamp_add("MICROSECOND", unix_micros(timestamp), expr(_UNIX_EPOCH))


def fail_if_unparsed(parsed: Column, text: Column) -> Column:
    """Return ``parsed``, failing the job if a non-null ``text`` could not be parsed."""
    parse_error = raise_error(concat(lit("Unreadable date or time: "), text))
    return coalesce(parsed, when(text.isNotNull(), parse_error))


def is_time_of_day(text: Column) -> Column:
    """Check whether the text is ``H:MM`` or ``H:MM:SS``, optionally preceded by a date."""
    return text.rlike(_TIME_OF_DAY)


def seconds_of_day(text: Column) -> Column:
    """Parse a time of day into seconds since midnight, or return null if it is invalid."""
    epoch_day_timestamp = concat(
        lit("1970-01-01 "), substring_index(text, " ", -1)
    ).try_cast("timestamp_ntz")
    return when(
        is_time_of_day(text), (epoch_day_timestamp - expr(_UNIX_EPOCH)).cast("int")
    )


def _null_if_out_of_range(serial: Column) -> Column:
    return when(
        serial.between((date.min - SERIAL_EPOCH).days, (date.max - SERIAL_EPOCH).days),
        serial,
    )


def serial_date(serial: Column) -> Column:
    """Convert a spreadsheet serial number to a date, dropping the fractional part."""
    return date_add(lit(SERIAL_EPOCH), floor(_null_if_out_of_range(serial)).cast("int"))


def serial_moment(serial: Column) -> Column:
    """Convert a spreadsheet serial number to a timestamp, rounded to the nearest second."""
    seconds = floor(_null_if_out_of_range(serial) * SECONDS_PER_DAY + 0.5)
    return timestamp_add("SECOND", seconds, lit(SERIAL_EPOCH).cast("timestamp_ntz"))


def serial_seconds(serial: Column) -> Column:
    """Extract the seconds since midnight from a spreadsheet serial number, rounded to the nearest second."""
    seconds = floor(pmod(serial, lit(1.0)) * SECONDS_PER_DAY + 0.5)
    return (seconds % SECONDS_PER_DAY).cast("int")


def hour_of_day(seconds: Column) -> Column:
    """Convert seconds since midnight to the hour, rounding down so that 17:59 is hour 17."""
    return floor(seconds / 3600).cast("int")


def month_name(date_col: Column) -> Column:
    """Return the full English month name."""
    return get(constant_array(MONTHS, "string"), month(date_col) - 1)


def day_name(date_col: Column) -> Column:
    """Return the full English weekday name."""
    return get(constant_array(WEEKDAYS, "string"), weekday(date_col))


def lead_weeks(booked_at: Column, appointment_date: Column) -> Column:
    """Return the floored weeks from booking to the start of ``appointment_date``. Booking later that day gives -1."""
    booking_date = booked_at.cast("date")
    is_after_midnight = (booked_at > booking_date.cast("timestamp_ntz")).cast("int")
    return floor(
        (datediff(appointment_date, booking_date) - is_after_midnight) / 7
    ).cast("int")


def age_years(birth_date: Column, as_of_date: Column) -> Column:
    """Return the age in fractional years on ``as_of_date``."""
    return datediff(as_of_date, birth_date) / DAYS_PER_YEAR


def age_band(age: Column, bands: Sequence[tuple[str, float, float]]) -> Column:
    """Return the name of the ``[start, end)`` band containing ``age``, or null. Bands must be sorted and contiguous."""
    band = when(age < bands[0][1], None)
    for name, _, end in bands:
        band = band.when(age < end, name)
    return band
