"""Tests for building the reminder trial dataset. All patients and comments are synthetic."""

import hashlib
from datetime import date

import pytest

from emptychair.plans import trial
from emptychair.vocabulary import SITE_NAMES
from tests.support import assert_rows, csv_records, write_table

MULTILINE_COMMENT = 'said "maybe",\nthen hung up'
JANUARY = date(2024, 1, 11)
NOVEMBER = date(2024, 11, 1)


@pytest.fixture(scope="module")
def sheets_dir(tmp_path_factory):
    regional = {
        "establecimiento": SITE_NAMES["regional"][0],
        "rut": "1",
        "dv": "9",
        "fecha_cita": JANUARY,
    }
    referral = {
        "establecimiento": SITE_NAMES["referral"][0],
        "rut": "2-7",
        "fechacita": JANUARY,
    }
    overrides = [
        {},
        {"hora_cita": "9:05:30"},
        {"fecha_cita": NOVEMBER},
        {"dv": "nan"},
        {"establecimiento": "Otro"},
    ]
    join_key = {"site": "regional", "appt_no": 0}
    tables = {
        "trial_regional": [
            {**regional, "hora_cita": "09:05", "dac_correlativo": i, **fields}
            for i, fields in enumerate(overrides)
        ],
        "trial_pediatric": [{"etapages": "nan", "pacienteappaterno": "Uno"}],
        "trial_referral": [
            {**referral, "horacita": time} for time in ("9:05", "1900-01-01 09:05:00")
        ],
        "trial_lists": [
            {**join_key, "sheet": "gc"},
            {**join_key, "sheet": "ge1", "comentario": MULTILINE_COMMENT},
            {**join_key, "sheet": "ge1", "comentario": "second row", "attempts": 2},
            {**join_key, "sheet": "ge2", "sent": "nan"},
            {**join_key, "sheet": "ge3", "sent": "LISTO"},
        ],
        "trial_interviews": [
            {**join_key, "sheet": "qualitative", "answered": float("nan")}
        ],
    }
    input_dir = tmp_path_factory.mktemp("trial")
    for name, rows in tables.items():
        write_table(
            input_dir,
            name,
            [{"row_id": row_id, **row} for row_id, row in enumerate(rows)],
        )
    return str(input_dir)


def test_output_has_uid_first_and_no_empty_columns(spark, sheets_dir, tmp_path):
    regional_df = trial.trial_dataset(spark, sheets_dir, str(tmp_path)).filter(
        "site = 'regional'"
    )
    uid = f"regional_{hashlib.md5(b'1-9').hexdigest()[:5]}_202411195"
    columns = [
        "uid",
        "arm",
        "attempts",
        "comentario",
        "message_sent",
        "interview_answered",
    ]
    assert_rows(
        regional_df.select(*columns),
        [(uid, "control", None, MULTILINE_COMMENT, True, False)],
    )

    records = csv_records(tmp_path / "trial")
    assert next(iter(records[0])) == "uid"
    assert sorted(record["comentario"] for record in records) == ["", MULTILINE_COMMENT]
    assert all(any(record[name] for record in records) for name in records[0])
    assert [
        record["source_table"] for record in csv_records(tmp_path / "key_violations")
    ] == ["trial_referral"]


def test_dropped_rows_are_reported_and_long_uids_do_not_collide(spark, sheets_dir):
    def get_drop_reasons(long_uid):
        dropped_df = trial.trial_dropped_rows(spark, sheets_dir, long_uid).filter(
            "source_table = 'trial_regional'"
        )
        return dict(dropped_df.select("row_id", "reason").collect())

    assert get_drop_reasons(long_uid=False) == {
        1: "repeat",
        2: "collision",
        3: "missing_value",
        4: "unknown_site",
    }
    assert get_drop_reasons(long_uid=True).keys() == {1, 3, 4}


@pytest.mark.parametrize(
    "job",
    [trial.trial_dataset, trial.trial_assemble_referral, trial.trial_key_violations],
)
def test_strict_mode_raises_on_duplicate_key(spark, sheets_dir, job):
    with pytest.raises(ValueError, match="Sheet 'data' of site 'referral'"):
        job(spark, sheets_dir, strict=True)


def test_column_profile_counts_non_missing_values_by_canonical_name(spark, sheets_dir):
    profile = {
        row.column_name: row[1:]
        for row in trial.trial_column_profile(spark, sheets_dir).collect()
    }
    assert profile["rut_paciente"] == (4, 0, 2, True)
    assert profile["etapa_ges"] == profile["apellidos_paciente"] == (0, 0, 0, False)
    assert not {"row_id", "dv", "estado_cita", "unnamed_47"} & profile.keys()
