"""Tests for cohort filters, feature tables and one-hot encoding."""

from datetime import date, datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import lower

from emptychair.operators.encoding import FeatureLayout, with_vector
from emptychair.operators.frames import create_local_table
from emptychair.plans import features
from emptychair.plans.training_sets import training_sets
from tests.samples import regional_row
from tests.support import assert_rows, csv_records, write_table

FEATURES_SCHEMA = "row_id int, nsp_p double, nsp_p_g double, sex string, appt_hour int"


def test_cohort_bounds_are_inclusive(spark, tmp_path):
    appt_time_rows = [
        regional_row(row_id, hora_cita=time)
        for row_id, time in enumerate(["07:59", "08:00", "17:59", "18:00"])
    ]
    appt_date = datetime(2022, 3, 28)
    lead_time_rows = [
        regional_row(100 + days, fecha_reserva=appt_date - timedelta(days))
        for days in (-1, 0, 76, 77)
    ]
    cases_df = features.features_leak_free(
        spark,
        write_table(tmp_path, "regional_extracts", appt_time_rows + lead_time_rows),
    )
    assert sorted(row.row_id for row in cases_df.collect()) == [1, 2, 100, 176]


def test_label_does_not_leak_into_features(spark, tmp_path):
    def build_latest_features(confirmed_at):
        earlier_row = regional_row(
            1,
            fecha_cita=date(2022, 3, 21),
            hora_cita="06:00",
            fecha_hora_confirmacion_cita=None,
        )
        rows = [earlier_row, regional_row(2, fecha_hora_confirmacion_cita=confirmed_at)]
        return (
            features.features_leak_free(
                spark, write_table(tmp_path, "regional_extracts", rows)
            )
            .first()
            .asDict()
        )

    attended = build_latest_features("came")
    missed = build_latest_features(None)
    assert {**attended, "no_show": 1} == missed
    assert (attended["no_show"], attended["nsp_p_g"]) == (0, 1.0)


def test_feature_csv_has_one_column_per_level_and_no_identifiers(spark, tmp_path):
    rows = [
        regional_row(1),
        regional_row(2, rut="200", comuna="CENTRO", fechanac=date(1901, 1, 1)),
        regional_row(
            3, rut="300", comuna="Av. `Sur`, 3", fecha_hora_confirmacion_cita=None
        ),
        regional_row(4, hora_cita="19:00"),
    ]
    features.features_regional(
        spark, write_table(tmp_path / "in", "regional_extracts", rows), str(tmp_path)
    )
    records = csv_records(tmp_path / "features")
    header = list(records[0])
    assert header[:4] == ["no_show", "nsp_p", "nsp_p_g", "sex_F"]
    assert "district_Av. `Sur`, 3" in header
    assert [
        sum(name.startswith(prefix) for name in header)
        for prefix in ("district_", "age_band_")
    ] == [3, 7]
    assert not {"patient_id", "appt_date", "confirmed_at"} & set(header)
    assert sorted(
        sum(int(record[name]) for name in header[3:]) for record in records
    ) == [9, 10, 10]
    assert [record["n_rows"] for record in csv_records(tmp_path / "row_counts")] == [
        "4",
        "4",
        "4",
        "4",
        "3",
    ]


def test_empty_input_reports_zero_row_counts(spark, tmp_path):
    input_dir = write_table(tmp_path / "in", "regional_extracts", [])
    assert features.features_regional(spark, input_dir, str(tmp_path)).isEmpty()
    assert [record["n_rows"] for record in csv_records(tmp_path / "row_counts")] == [
        "0"
    ] * 5


@pytest.mark.parametrize("inline_levels", [100, 2], ids=["inlined", "joined"])
def test_saved_layout_encodes_and_decodes_consistently(spark, tmp_path, inline_levels):
    cases_df = create_local_table(
        spark,
        [(1, 0.0, 0.5, "M", 8), (2, 1.0, 1.0, "F", 10), (3, 0.0, 0.0, None, 8)],
        FEATURES_SCHEMA,
    )
    FeatureLayout.fit(
        cases_df, ["sex", "appt_hour"], {"sex": ["X"]}, inline_levels
    ).save(str(tmp_path))
    layout = FeatureLayout.load(spark, str(tmp_path), inline_levels)
    sex_levels = [("sex", "F", 2, 1), ("sex", "M", 3, 1), ("sex", "X", 4, 0)]
    assert_rows(
        layout.table, [*sex_levels, ("appt_hour", "10", 5, 1), ("appt_hour", "8", 6, 2)]
    )
    assert layout.width == 7

    encoded_df = layout.encode(
        cases_df.union(
            create_local_table(spark, [(4, 0.5, 0.0, "unseen", 9)], FEATURES_SCHEMA)
        )
    )
    expected_vectors = [
        (1, [1, 3, 6], [0.5, 1, 1]),
        (2, [0, 1, 2, 5], [1] * 4),
        (3, [6], [1]),
        (4, [0], [0.5]),
    ]
    assert_rows(with_vector(encoded_df), expected_vectors)
    decoded_df = layout.take_out(encoded_df, "sex", lower).select(
        "row_id", "sex", "ones"
    )
    assert_rows(decoded_df, [(1, "m", [6]), (2, "f", [5]), (3, "f", [6]), (4, "f", [])])
    wide_df = layout.widen(encoded_df, ["row_id"]).drop("nsp_p", "nsp_p_g")
    assert wide_df.columns == [
        "row_id",
        "sex_F",
        "sex_M",
        "sex_X",
        "appt_hour_10",
        "appt_hour_8",
    ]
    assert_rows(
        wide_df,
        [
            (1, 0, 1, 0, 0, 1),
            (2, 1, 0, 0, 1, 0),
            (3, 0, 0, 0, 0, 1),
            (4, 0, 0, 0, 0, 0),
        ],
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [(features.features_regional, "features"), (training_sets, "sets")],
)
def test_high_cardinality_column_is_one_hot_encoded_and_levels_are_saved(
    spark, tmp_path, job, table
):
    districts = [f"Calle {i:04}" for i in range(3_000)]
    rows = [
        regional_row(i, rut=str(i), comuna=district)
        for i, district in enumerate(districts)
    ]
    job(spark, write_table(tmp_path / "in", "regional_extracts", rows), str(tmp_path))
    districts_pdf = pd.concat(
        map(pd.read_csv, (tmp_path / table).rglob("*.csv"))
    ).filter(like="district_")
    assert list(districts_pdf) == [f"district_{district}" for district in districts]
    assert set(districts_pdf.sum(axis=0)) == set(districts_pdf.sum(axis=1)) == {1}
    assert set(districts_pdf) < set(
        FeatureLayout.load(spark, str(tmp_path / "levels")).column_names()
    )
