"""Test data builders. All patients, IDs and names are synthetic."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from string import ascii_uppercase
from xml.sax.saxutils import escape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from emptychair.operators.frames import create_local_table

# Table name -> (column, value) assigned to about a third of the rows to simulate skew.
_HOT_KEYS = {
    "regional_extracts": ("rut", "9999999999"),
    "referral_extracts": ("rut", "1-9"),
    "pediatric_extracts": ("paid", 7),
    "pediatric_bookings": ("paid", "7.0"),
    "inbox_files": None,
    "trial_regional": ("dac_correlativo", None),
    "trial_pediatric": ("rutpaciente", "1-9"),
    "trial_referral": ("horacita", "s/h"),
    "trial_lists": ("appt_no", None),
    "trial_interviews": None,
    "archived_scores": ("p1", 0.7),
    "archived_reports": ("study_id", 1),
}
_NON_NULLABLE_COLUMNS = {
    "row_id",
    "booking_id",
    "file_id",
    "case_id",
    "study_id",
    "loaded_at",
    "modified_at",
    "appt_at",
    "src_file",
    "src_sheet",
    "layout",
    "site",
    "sheet",
    "file_name",
    "file_bytes",
    "file_text",
    "model_name",
    "specialty",
}

CATEGORIES = (range(2, 4), range(4, 9), range(9, 12), range(12, 18), range(18, 22))
NUM_FEATURES = CATEGORIES[-1].stop
CASES_SCHEMA = (
    "row_id bigint, ward string, no_show int, slots array<int>, amounts array<double>"
)


def write_dirty_copy(source_dir: str, target_dir: Path) -> str:
    """Copy the tables, injecting hot keys, 2% nulls in nullable columns and 10% duplicate rows."""
    rng = np.random.default_rng(3)
    for name, hot_key in _HOT_KEYS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        columns, num_rows = dict(zip(table.column_names, table.columns)), table.num_rows
        null_injections = [
            (column, None, 0.02)
            for column in columns
            if column not in _NON_NULLABLE_COLUMNS
        ]
        for column, value, fraction in null_injections + (
            [(*hot_key, 1 / 3)] if hot_key else []
        ):
            replacement = pa.scalar(value, columns[column].type)
            columns[column] = pc.if_else(
                rng.random(num_rows) < fraction, replacement, columns[column]
            )
        indices = rng.permutation(
            np.append(np.arange(num_rows), rng.choice(num_rows, num_rows // 10))
        )
        dirty_table = pa.table(columns).take(indices)
        if name != "archived_scores":
            dirty_table = dirty_table.set_column(
                0,
                table.column_names[0],
                pa.array(rng.permutation(len(indices)) * 3 + 1),
            )
        pq.write_table(dirty_table, target_dir / f"{name}.parquet")
    return str(target_dir)


def regional_row(row_id: int, **overrides: object) -> dict:
    """Build a complete regional extract row for an attended appointment, applying ``overrides``."""
    defaults = {
        "src_file": "march.xlsx",
        "src_sheet": "Hoja1",
        "loaded_at": datetime(2022, 4, 1),
        "rut": "100",
        "fechanac": date(1990, 5, 17),
        "sexo": "F",
        "comuna": "Centro",
        "especialidad": "Cardiología - Box 1",
        "tipo_atencion": "Control",
        "tipo_profesional": "Médico",
        "fecha_cita": date(2022, 3, 28),
        "hora_cita": "09:05",
        "fecha_reserva": datetime(2022, 3, 1, 10),
        "fecha_hora_confirmacion_cita": "2022-03-28 08:55:00",
    }
    return {"row_id": row_id, **defaults, **overrides}


def one_hot_cases(
    spark: SparkSession, num_rows: int, seed: int = 0, copies: int = 0
) -> DataFrame:
    """Generate labelled one-hot samples, plus ``copies`` extra rows that duplicate the first feature vector.

    The label depends on the first rate and the second categorical feature. Some samples have a rate of 0, and some
    are missing the last categorical feature.
    """
    rng, rows = np.random.default_rng(seed), []
    for i in range(num_rows):
        vector = np.zeros(NUM_FEATURES)
        vector[:2] = rng.choice([0, 0.25, 1 / 3, 0.5, 0.5, 1], 2)
        vector[
            [rng.choice(category) for category in CATEGORIES[: 4 if i % 17 == 0 else 5]]
        ] = 1
        probability = 1 / (1 + np.exp(3.5 - 3 * vector[0] - 2.5 * vector[4:6].sum()))
        indices = np.flatnonzero(vector)
        rows.append(
            (
                "ab"[i % 3 == 0],
                int(rng.random() < probability),
                indices.tolist(),
                vector[indices].tolist(),
            )
        )
    rows += [(ward, label, *rows[0][2:]) for ward, label, *_ in rows[:copies]]
    ids = rng.permutation(len(rows)) * 7 - 50
    return create_local_table(
        spark, [(int(row_id), *row) for row_id, row in zip(ids, rows)], CASES_SCHEMA
    ).checkpoint()


def build_workbook(
    sheets: Mapping[str, Sequence[Sequence]], shared_text: bool = False
) -> bytes:
    """Build an ``.xlsx`` file from ``sheets``. None skips a cell, and sheet parts are numbered in reverse tab order."""
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared_strings: list[str] = []

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        if not shared_text:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(
            f"<si><r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r></si>"
        )
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_no: int, values: Sequence) -> str:
        columns = (
            prefix + letter for prefix in ("", "A") for letter in ascii_uppercase
        )
        cells = "".join(
            render_cell(f"{column}{row_no}", value)
            for column, value in zip(columns, values)
        )
        return f'<row r="{row_no}">{cells}</row>'

    buffer = io.BytesIO()
    sheets_xml = ""
    rels_xml = ""
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for sheet_id, (name, rows) in zip(range(len(sheets), 0, -1), sheets.items()):
            body, part = (
                "".join(render_row(*numbered) for numbered in enumerate(rows, 1)),
                f"worksheets/sheet{sheet_id}.xml",
            )
            archive.writestr(
                f"xl/{part}",
                f"<worksheet {xmlns}><sheetData>{body}</sheetData></worksheet>",
            )
            sheets_xml += (
                f'<sheet name="{name}" sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
            )
            rels_xml += f'<Relationship Id="rId{sheet_id}" Type="{rels_ns}/worksheet" Target="{part}"/>'
        rels_xml += f'<Relationship Id="rId0" Type="{rels_ns}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {xmlns}>{''.join(shared_strings)}</sst>"
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {xmlns} xmlns:r="{rels_ns}"><sheets>{sheets_xml}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="{rels_ns}">{rels_xml}</Relationships>',
        )
    return buffer.getvalue()
