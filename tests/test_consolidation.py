"""Tests for cleaning extracts and matching bookings."""

import json
import shutil
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit
from emptychair.operators.consolidation import consolidate
from emptychair.plans import consolidation
from emptychair.sites import REFERRAL, REGIONAL
from tests.samples import regional_row
from tests.support import assert_rows, csv_records, write_table


@pytest.fixture
def extracts_dir(tmp_path):
    rows = [
        regional_row(1, comuna='Calle "A", 3\nSur '),
        regional_row(2, fecha_hora_confirmacion_cita="nan"),
        regional_row(3, especialidad="Cardiología"),
        regional_row(4, hora_cita="s/h", src_sheet="Hoja2"),
        regional_row(5, sexo=""),
    ]
    return write_table(tmp_path / "in", "regional_extracts", rows)


def test_complete_rows_are_published_with_counts_per_sheet(
    spark, extracts_dir, tmp_path
):
    result_df = consolidation.consolidate_regional(spark, extracts_dir, str(tmp_path))
    expected = [
        (1, 'Calle "A", 3\nSur ', "Cardiología", "2022-03-28 08:55:00"),
        (2, "Centro", "Cardiología", None),
    ]
    assert_rows(
        result_df.select("row_id", "district", "specialty", "confirmed_at"), expected
    )
    assert_rows(
        consolidation.read_appointments(spark, str(tmp_path), REGIONAL),
        result_df.collect(),
    )
    counts = [record.values() for record in csv_records(tmp_path / "cleaning_counts")]
    assert_rows(
        counts, [("march.xlsx", "Hoja1", "4", "2"), ("march.xlsx", "Hoja2", "1", "0")]
    )


def test_missing_column_raises_error(spark, extracts_dir):
    with pytest.raises(ValueError, match="comuna"):
        consolidate(
            consolidation.read_extracts(spark, extracts_dir, REGIONAL).drop("comuna"),
            REGIONAL,
        )


def test_site_supports_custom_date_formats_and_strict_parsing(spark, extracts_dir):
    extracts = consolidation.read_extracts(spark, extracts_dir, REGIONAL).withColumn(
        "fecha_cita", lit("28/03/2022")
    )
    assert consolidate(extracts, REGIONAL).isEmpty()
    assert consolidate(
        extracts, replace(REGIONAL, date_formats=("dd/MM/yyyy",))
    ).first().appt_date == date(2022, 3, 28)
    with pytest.raises(PySparkException, match="28/03/2022"):
        consolidate(extracts, replace(REGIONAL, strict_dates=True)).collect()


def test_scan_prunes_columns_and_pushes_down_filters(spark, data_dir, capsys):
    consolidation.read_appointments(spark, data_dir, REFERRAL).explain("formatted")
    plan = capsys.readouterr().out
    assert "IsNotNull(fechacita)" in plan
    assert "observacion" not in plan
    assert "Exchange" not in plan


def test_overwriting_one_site_preserves_other_sites(
    spark, data_dir, extracts_dir, tmp_path
):
    counts_before = (
        consolidation.appointments_all_sites(spark, data_dir, str(tmp_path))
        .groupBy("site")
        .count()
        .collect()
    )
    updated_df = consolidation.appointments_all_sites(
        spark, extracts_dir, str(tmp_path), sites=[REGIONAL]
    )
    assert dict(updated_df.groupBy("site").count().collect()) == dict(
        counts_before, regional=2
    )


@pytest.mark.parametrize("has_bookings", [True, False])
def test_reported_match_count_equals_rows_written(
    spark, data_dir, tmp_path, has_bookings
):
    no_bookings_dir = write_table(tmp_path / "in", "pediatric_bookings", [])
    shutil.copy(f"{data_dir}/pediatric_extracts.parquet", no_bookings_dir)
    input_dir = data_dir if has_bookings else no_bookings_dir
    row_count = consolidation.consolidate_pediatric_with_bookings(
        spark, input_dir, str(tmp_path)
    ).count()
    assert (
        json.loads((tmp_path / "row_counts.json").read_text())["after_matching"]
        == row_count
    )
    assert (row_count > 0) == has_bookings
