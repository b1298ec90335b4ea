"""Tests for ingesting workbooks into tables. All workbooks, including the corrupt ones, are synthetic."""

from datetime import date, datetime

import pytest

from emptychair.plans import history, workbooks
from emptychair.sites import NEW_PEDIATRIC_LAYOUT, REFERRAL_LAYOUT, REGIONAL_LAYOUT
from tests.samples import build_workbook
from tests.support import assert_rows, csv_records, write_files

NEW_YEAR = date(2024, 1, 1)
NEW_YEAR_SERIAL = 45292
FIVE_PAST_NINE = 545 / 1440
REGIONAL_HEADERS = list(REGIONAL_LAYOUT.headers.values())
REGIONAL_ROW = [
    100.0,
    32874,
    "F",
    "Centro",
    "Piel - 2",
    "Control",
    "Médico",
    45292.7,
    FIVE_PAST_NINE,
    45280.5,
    None,
]
REFERRAL_HEADERS = list(REFERRAL_LAYOUT.headers.values())
STATUS_ROW = [
    "1-9",
    "2015-02-03",
    "M",
    "Sur",
    "A",
    "Piel",
    "Nueva",
    "Médico",
    101111,
    45292,
    "No Atendido",
    "9:05",
]


@pytest.fixture(scope="module")
def inbox(tmp_path_factory):
    sheets = {
        "b": [REGIONAL_HEADERS, REGIONAL_ROW, [], ["Total", 1]],
        "a": [REGIONAL_HEADERS[::-1], [], REGIONAL_ROW[::-1]],
    }
    invalid_rows = [
        [*STATUS_ROW[:2], True, *STATUS_ROW[3:]],
        [STATUS_ROW[0], "03/02/2015", *STATUS_ROW[2:]],
    ]
    files = {
        "regional/sheets.xlsx": build_workbook(sheets),
        "regional/_b.xlsx": build_workbook({"x": [REGIONAL_HEADERS]}),
        "regional/notes.xlsx": build_workbook({**sheets, "notes": [["RUT"]]}),
        "regional/cut.xlsx": build_workbook(sheets)[:-40],
        "regional/empty.xlsx": b"",
        "regional/~$sheets.xlsx": b"lock",
        "regional/sheets.XLSX": build_workbook(sheets),
        "referral/año 100%.xlsx": build_workbook(
            {
                "x": [[*REFERRAL_HEADERS, "Sexo"], [*STATUS_ROW, "F"], *invalid_rows],
                "y": [],
            },
            True,
        ),
        "pediatric/new.xlsx": build_workbook(
            {"x": [list(NEW_PEDIATRIC_LAYOUT.headers.values())]}
        ),
        "elsewhere/other.xlsx": build_workbook(sheets),
    }
    input_dir = tmp_path_factory.mktemp("dropped")
    write_files(input_dir / "inbox", files)
    return str(input_dir)


def test_reports_validation_status_for_every_file(spark, inbox, tmp_path):
    expected = [
        ("sheets.xlsx", "accepted", "regional", 2, 3),
        ("año 100%.xlsx", "accepted", "referral", 1, 3),
        ("new.xlsx", "accepted", "new", 1, 0),
        ("_b.xlsx", "accepted", "regional", 1, 0),
        ("notes.xlsx", "missing_column", None, None, None),
        *[
            (name, "unreadable", None, None, None)
            for name in ("cut.xlsx", "empty.xlsx")
        ],
        *[
            (name, "ignored", None, None, None)
            for name in ("~$sheets.xlsx", "sheets.XLSX", "other.xlsx")
        ],
    ]
    assert_rows(
        workbooks.workbook_verdicts(spark, inbox, str(tmp_path)).drop(
            "file_id", "site"
        ),
        expected,
    )
    reasons = {
        record["file_name"]: record["reason"]
        for record in csv_records(tmp_path / "rejects")
    }
    assert reasons.keys() == {"notes.xlsx", "cut.xlsx", "empty.xlsx"}
    assert reasons["notes.xlsx"].startswith("sheet notes lacks FECHANAC")


def test_accepted_rows_are_typed_published_and_readable_by_downstream_jobs(
    spark, inbox, tmp_path
):
    appointments_df = workbooks.consolidate_workbooks(spark, inbox, str(tmp_path))
    regional = (
        "100",
        date(1990, 1, 1),
        "F",
        "Piel",
        None,
        NEW_YEAR,
        32700,
        datetime(2023, 12, 20, 12),
    )
    referral = ("1-9", date(2015, 2, 3), "M", "Piel", "101111", NEW_YEAR, 32700, None)
    columns = [
        "patient_id",
        "birth_date",
        "sex",
        "specialty",
        "service_code",
        "appt_date",
        "appt_sec",
        "booked_at",
    ]
    expected = [(1, 2, *regional), (2, 3, *regional), (1, 2, *referral)]
    assert_rows(appointments_df.select("sheet_no", "row_no", *columns), expected)

    counts = {
        (r["file_name"], r["rows_read"], r["rows_kept"])
        for r in csv_records(tmp_path / "file_counts")
    }
    header_only = {("new.xlsx", "0", "0"), ("_b.xlsx", "0", "0")}
    assert counts == {
        ("sheets.xlsx", "3", "2"),
        ("año 100%.xlsx", "3", "1"),
        *header_only,
    }
    assert len(csv_records(tmp_path / "quarantine")) == 3
    assert_rows(
        history.history_from_confirmation(spark, str(tmp_path)),
        [("100", NEW_YEAR, "Piel", 1)],
    )
    assert_rows(
        history.history_from_status(spark, str(tmp_path)),
        [("referral", "1-9", NEW_YEAR, "Piel", 1)],
    )


def test_cells_preserve_address_type_and_whitespace(spark, tmp_path):
    sheets = {
        "z": [["id", None, "note"], [], [1.5, False, " a\n<b> "]],
        "y": [[], [None, "", "nan"]],
    }
    input_dir = write_files(
        tmp_path, {"inbox/any/book.xlsx": build_workbook(sheets, shared_text=True)}
    )
    expected = [
        (1, 3, 1, "z", "id", None, 1.5, None),
        (1, 3, 2, "z", None, None, None, False),
        (1, 3, 3, "z", "note", " a\n<b> ", None, None),
        (2, 2, 2, "y", None, "", None, None),
        (2, 2, 3, "y", None, "nan", None, None),
    ]
    assert_rows(workbooks.workbook_cells(spark, input_dir).drop("file_id"), expected)
