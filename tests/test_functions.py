"""Tests for column functions on boundary values and malformed input."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit

from emptychair.functions import draws, temporal, text, vectors
from emptychair.vocabulary import AGE_BANDS, YES_NO
from tests.support import evaluate


def assert_column_function(spark, column_fn, cases, data_type="string"):
    assert evaluate(
        spark, column_fn(col("value")), list(cases), f"value {data_type}"
    ) == list(cases.values())


def test_only_exact_null_placeholders_become_null(spark):
    assert_column_function(
        spark,
        text.present,
        {"": None, "nan": None, None: None, "NaN": "NaN", " ": " ", "nan ": "nan "},
    )


def test_extracts_substring_before_last_separator(spark):
    cases = {
        "A - B - C": "A - B",
        "Niño - 2": "Niño",
        "A - ": "A",
        "A - - B": "A -",
        "A\nB - C": "A\nB",
    }
    assert_column_function(
        spark,
        lambda value: text.substring_before_last(value, " - "),
        cases | dict.fromkeys(["AB", "A-B", " - B", None]),
    )


def test_parses_integers_without_precision_loss(spark):
    cases = {
        "12": 12,
        "12.0": 12,
        " 12 ": 12,
        "+012": 12,
        "9007199254740993.00": 9007199254740993,
    }
    assert_column_function(
        spark,
        text.whole_number,
        cases | dict.fromkeys(["12.5", "1e3", "12.", "x", "9" * 30, None]),
    )


def test_formats_numbers_without_scientific_notation(spark):
    assert_column_function(
        spark,
        text.number_text,
        {8000007919.0: "8000007919", 1.5: "1.5", -0.0: "0", None: None},
        "double",
    )


def test_name_key_normalises_spelling_variants(spark):
    cases = {
        "Cirugía General": "cirugiageneral",
        "CIRUGIA GENERAL": "cirugiageneral",
        "Cirugía General ": "cirugia general",
        "Salud del Niño": "salud delniño",
        "12/3": "",
    }
    assert_column_function(spark, text.name_key, cases)
    assert_column_function(
        spark,
        lambda value: text.name_key(value, fold_accents=False),
        {"Cirugía-General": "cirugía general"},
    )


def test_partition_dir_names_are_short_and_distinct(spark):
    names = evaluate(
        spark, text.partition_dir_name(col("value")), ["", "a", "a" * 400, "a" * 401]
    )
    assert len(set(names)) == 4
    assert all(0 < len(name) < 100 for name in names)


def test_recode_requires_exact_match(spark):
    cases = {
        "Sí": True,
        "1.0": True,
        "RED FIJA": False,
        "si": None,
        "SI ": None,
        None: None,
    }
    assert_column_function(spark, lambda value: text.recode(value, YES_NO), cases)


def test_parses_time_of_day_to_seconds(spark):
    valid_times = {
        "09:05:07": 32707,
        "9:05": 32700,
        "1900-01-01 09:05:00": 32700,
        "0:00": 0,
        "23:59:59": 86399,
    }
    invalid_times = [
        "s/h",
        "25:61",
        "24:00",
        "9.30",
        "9:5",
        "09:05 ",
        "09:05\n",
        "",
        None,
    ]
    assert_column_function(
        spark, temporal.seconds_of_day, valid_times | dict.fromkeys(invalid_times)
    )


def test_leading_date_parses_only_valid_dates(spark):
    valid_dates = {
        "2022-03-28": date(2022, 3, 28),
        "2022-03-28 whenever": date(2022, 3, 28),
    }
    invalid_dates = [
        "2022-02-30",
        "2022-3-28",
        "2022-03-28T10:00",
        "0000-01-01",
        "sin fecha",
    ]
    assert_column_function(
        spark, temporal.leading_date, valid_dates | dict.fromkeys(invalid_dates)
    )


def test_timestamp_parsing_ignores_session_time_zone_dst(spark):
    cases = {
        "11/09/2022 00:30": datetime(2022, 9, 11, 0, 30),
        "28.03.2022": datetime(2022, 3, 28),
        "soon": None,
    }
    assert_column_function(
        spark,
        lambda value: temporal.parse_timestamp_with_formats(
            value, ["dd/MM/yyyy HH:mm", "dd.MM.yyyy"]
        ),
        cases,
    )


def test_strict_parsing_reports_invalid_value(spark):
    strict_date = temporal.fail_if_unparsed(
        temporal.leading_date(col("value")), col("value")
    )
    with pytest.raises(PySparkException, match="sin fecha"):
        evaluate(spark, strict_date, [None, "sin fecha"])


def test_converts_excel_serial_dates_and_times(spark):
    assert_column_function(
        spark,
        temporal.serial_date,
        {45292.9: date(2024, 1, 1), 1e12: None, math.nan: None},
        "double",
    )
    assert_column_function(
        spark,
        temporal.serial_moment,
        {45292.378472222: datetime(2024, 1, 1, 9, 5)},
        "double",
    )
    assert_column_function(
        spark, temporal.serial_seconds, {0.378472222: 32700, 45292.5: 43200}, "double"
    )


def test_lead_weeks_are_floored(spark):
    cases = {
        datetime(2022, 3, 28): 0,
        datetime(2022, 3, 28, 0, 0, 0, 1): -1,
        datetime(2022, 3, 21): 1,
        datetime(2022, 3, 21, 8): 0,
        datetime(2022, 1, 10): 11,
    }
    assert_column_function(
        spark,
        lambda value: temporal.lead_weeks(value, lit(date(2022, 3, 28))),
        cases,
        "timestamp_ntz",
    )


def test_age_bands_include_lower_bound(spark):
    cases = {
        -0.1: None,
        0.0: "lactante",
        0.5: "infante_1",
        18.0: "joven",
        59.0: "adulto mayor",
        100.0: None,
    }
    assert_column_function(
        spark, lambda value: temporal.age_band(value, AGE_BANDS), cases, "double"
    )


def test_random_draws_are_uniform_and_independent(spark):
    columns = [
        draws.uniform(11, "a", "id"),
        draws.uniform(11, "b", "id"),
        draws.choice(lit(4), 11, "c", "id"),
    ]
    first, second, choices = np.array(spark.range(20_000).select(*columns).collect()).T
    assert 0 <= first.min() and first.max() < 1
    assert np.histogram(first, 10)[0] == pytest.approx([2000] * 10, abs=200)
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.03
    assert np.bincount(choices.astype(int)) == pytest.approx([0, *[5000] * 4], abs=300)


def test_interpolation_keeps_only_non_zero_entries(spark):
    start = expr("map(0, 0.5D, 3, 1D)")
    end = expr("map(2, 1D, 0, 1D)")
    at_quarter, at_start = evaluate(
        spark,
        vectors.interpolate(start, end, col("value")),
        [0.25, 0.0],
        "value double",
    )
    assert at_quarter == [(0, 0.625), (2, 0.25), (3, 0.75)]
    assert at_start == [(0, 0.5), (3, 1.0)]
