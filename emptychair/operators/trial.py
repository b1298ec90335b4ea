"""Build the reminder trial table by joining each site's base sheet with its rosters, outcomes and interviews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    count_if,
    dayofmonth,
    floor,
    lit,
    lpad,
    md5,
    month,
    sha2,
    struct,
    substring,
    try_divide,
    when,
    year,
)

from emptychair.functions.literals import constant_map
from emptychair.functions.temporal import hour_of_day, is_time_of_day, seconds_of_day
from emptychair.functions.text import present, quoted, recode
from emptychair.operators.consolidation import status_label
from emptychair.operators.frames import (
    nullify_missing_text,
    harmonise_headers,
    null_safe_join,
    union_by_name,
)
from emptychair.vocabulary import (
    ATTENDED,
    MISSED,
    SEXES,
    SITE_NAMES,
    TRIAL_ARMS,
    TRIAL_HEADERS,
    YES_NO,
)

LISTS_TABLE = "trial_lists"
INTERVIEWS_TABLE = "trial_interviews"
INTERVIEW_SHEETS = ("qualitative", "qualitative_gc")

APPOINTMENT_COLUMNS = (
    "rut_paciente",
    "apellidos_paciente",
    "fecha_nacimiento",
    "sexo",
    "especialidad",
    "fecha_cita",
    "appt_sec",
)
CONTACT_COLUMNS = ("attempts", "comentario", "message_sent")
INTERVIEW_COLUMNS = (
    "recorded",
    "action_received",
    "timing",
    "helped",
    "obs",
    "no_show_reason",
    "liked_method",
)
YES_NO_COLUMNS = ("nsp", "message_sent", "recorded", "action_received")

# Columns dropped from the base sheet: an outdated status, junk values and the names of booking staff.
_EXCLUDED_COLUMNS = ("estadocita", "unnamed_47", "agendado_por", "usuario_confirma")
_JOIN_KEYS = ("_appt_no", "_patient", "_day", "_time")


@dataclass(frozen=True)
class TrialSite:
    """Configuration of one site's trial sheets.

    Attributes:
        number_column: The base sheet's appointment number column, or None to join on patient, date and time.
        status_sheets: Sheets with the final status, in priority order; empty if the ``nsp`` sheet has the outcome.
        interview_sheets: The interview sheets, in priority order.
        unique_keys: Whether a duplicate key outside the status sheets fails strict validation.
    """

    name: str
    number_column: str | None
    status_sheets: tuple[str, ...] = ()
    missed: str = MISSED
    interview_sheets: tuple[str, ...] = INTERVIEW_SHEETS
    unique_keys: bool = False

    @property
    def table(self) -> str:
        return f"trial_{self.name}"


REGIONAL_TRIAL = TrialSite(
    "regional", "dac_correlativo", interview_sheets=("qualitative",)
)
PEDIATRIC_TRIAL = TrialSite(
    "pediatric", "appt_rowid", status_sheets=("predicted",), missed="No atendido"
)
REFERRAL_TRIAL = TrialSite(
    "referral", None, ("EstadoCitasGI", "EstadoCitasGC"), unique_keys=True
)

# Order sets deduplication priority: when rows share a uid, the row from the earlier site is kept.
TRIAL_SITES = (REGIONAL_TRIAL, PEDIATRIC_TRIAL, REFERRAL_TRIAL)


@dataclass(frozen=True)
class TrialSheets:
    """Each site's base sheet, plus the unioned side sheets and interviews, tagged with ``site`` and ``sheet``."""

    bases: Mapping[TrialSite, DataFrame]
    lists: DataFrame
    interviews: DataFrame


def harmonise_base_sheet(base_sheet: DataFrame) -> DataFrame:
    """Standardise a base sheet's headers, append the check digit to the patient id and concatenate the surnames."""
    sheet = harmonise_headers(nullify_missing_text(base_sheet), {}).drop(
        *_EXCLUDED_COLUMNS
    )
    if "dv" in sheet.columns:
        sheet = sheet.withColumn("rut", concat("rut", lit("-"), "dv")).drop("dv")
    if "pacienteappaterno" in sheet.columns:
        surnames = concat("pacienteappaterno", lit(" "), "pacienteapmaterno")
        sheet = sheet.withColumn("apellidos_paciente", surnames).drop(
            "pacienteappaterno", "pacienteapmaterno"
        )
    return harmonise_headers(sheet, TRIAL_HEADERS)


def _with_join_keys(
    sheet: DataFrame,
    use_appt_no: Column,
    appt_no: Column,
    natural_key: Sequence[Column],
) -> DataFrame:
    key_exprs = [
        when(use_appt_no, appt_no.cast("bigint")),
        *[when(~use_appt_no, col) for col in natural_key],
    ]
    return sheet.withColumns(dict(zip(_JOIN_KEYS, key_exprs)))


def _prepare_base_sheet(base_sheet: DataFrame, site: TrialSite) -> DataFrame:
    sheet = harmonise_base_sheet(base_sheet).withColumn(
        "appt_sec", seconds_of_day(F.col("hora_cita"))
    )
    appt_no = F.col(site.number_column) if site.number_column else lit(None)
    natural_key = [F.col(name) for name in ("rut_paciente", "fecha_cita", "appt_sec")]
    return _with_join_keys(
        sheet, lit(site.number_column is not None), appt_no, natural_key
    )


def _prepare_side_sheets(sheets: DataFrame, sites: Sequence[TrialSite]) -> DataFrame:
    use_appt_no = ~F.col("site").isin(
        [site.name for site in sites if site.number_column is None]
    )
    natural_key = [F.col("rut"), F.col("fechacita"), seconds_of_day(F.col("horacita"))]
    return _with_join_keys(
        nullify_missing_text(sheets), use_appt_no, F.col("appt_no"), natural_key
    )


def _first_by_sheet_priority(
    sheet_names: Sequence[str], value_expr: str, sheet_column: str = "sheet"
) -> Column:
    """Build an aggregate that takes ``value_expr`` from the first row, ordered by ``sheet_names`` then ``row_id``."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN struct({rank}, row_id)"
        for rank, name in enumerate(sheet_names)
    )
    return F.expr(f"min_by({value_expr}, CASE {sheet_column} {when_clauses} END)")


def _aggregate_side_sheets(sheets: TrialSheets, site: TrialSite) -> DataFrame:
    """Reduce a site's side sheets to one row per join key in a single aggregation."""
    interviews = sheets.interviews.withColumnRenamed("sheet", "interview_sheet")
    df = _prepare_side_sheets(
        union_by_name([sheets.lists, interviews]).filter(F.col("site") == site.name),
        [site],
    )
    interview_expr = f"struct({', '.join(INTERVIEW_COLUMNS)}, answered > 0 AND NOT isnan(answered) AS interview_answered)"
    aggs = {
        "predicted_as_nsp": F.expr("bool_or(sheet = 'predicted')"),
        "arm": constant_map(TRIAL_ARMS, "string")[
            _first_by_sheet_priority(list(reversed(TRIAL_ARMS)), "sheet")
        ],
        "attempts": _first_by_sheet_priority(["ge1"], "attempts"),
        "comentario": _first_by_sheet_priority(["ge1"], "comentario"),
        "message_sent": coalesce(
            _first_by_sheet_priority(["ge2"], "sent"),
            _first_by_sheet_priority(["ge3"], "sent"),
        ),
        "interview": _first_by_sheet_priority(
            site.interview_sheets, interview_expr, "interview_sheet"
        ),
    }
    if site.status_sheets:
        aggs["estado_cita"] = _first_by_sheet_priority(site.status_sheets, "estadocita")
        aggs["nsp"] = status_label(aggs["estado_cita"], ATTENDED, site.missed).cast(
            "string"
        )
    else:
        aggs["nsp"] = _first_by_sheet_priority(["nsp"], "nsp")
    aggregated = df.groupBy(*_JOIN_KEYS).agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    return aggregated.select("*", "interview.*").drop("interview")


def join_site_sheets(sheets: TrialSheets, site: TrialSite) -> DataFrame:
    """Join the prediction flag, arm, outcome, contact log and interview to each base row, preserving the row count."""
    joined = null_safe_join(
        _prepare_base_sheet(sheets.bases[site], site),
        _aggregate_side_sheets(sheets, site),
        _JOIN_KEYS,
    )
    return joined.fillna(False, ["predicted_as_nsp", "interview_answered"]).drop(
        *_JOIN_KEYS
    )


def appointment_uid(
    site: Column,
    patient_id: Column,
    date: Column,
    seconds: Column,
    long_form: bool = False,
) -> Column:
    """Build an appointment id from the site, hashed patient id, date and time to the minute; null if any is null.

    The short form can collide: it uses five MD5 hex digits and unpadded numbers, so 11 January and 1 November
    look the same. The long form uses a full SHA-256 and zero-padded numbers. Neither form anonymises the row.
    """
    time_parts = [
        year(date),
        month(date),
        dayofmonth(date),
        hour_of_day(seconds),
        floor(seconds % 3600 / 60),
    ]
    time_strings = [part.cast("string") for part in time_parts]
    if long_form:
        time_strings = [
            lpad(part, width, "0") for part, width in zip(time_strings, (4, 2, 2, 2, 2))
        ]
    digest = sha2(patient_id, 256) if long_form else substring(md5(patient_id), 1, 5)
    return concat(site, lit("_"), digest, lit("_"), *time_strings)


def _union_with_uid(
    site_dfs: Mapping[TrialSite, DataFrame], long_uid: bool
) -> DataFrame:
    """Union the sites' rows, adding ``site`` (from ``establecimiento``), ``uid``, the source table and its priority."""
    unioned = union_by_name(
        df.withColumns({"_table_no": lit(priority), "source_table": lit(site.table)})
        for priority, (site, df) in enumerate(site_dfs.items())
    )
    uid = appointment_uid(
        F.col("site"),
        F.col("rut_paciente"),
        F.col("fecha_cita"),
        F.col("appt_sec"),
        long_uid,
    )
    return unioned.withColumn(
        "site", recode(F.col("establecimiento"), SITE_NAMES)
    ).withColumn("uid", uid)


def build_trial_table(sheets: TrialSheets, long_uid: bool = False) -> DataFrame:
    """Join all sites' sheets, keep the first row per ``uid`` and recode values, retaining all base sheet columns."""
    df = _union_with_uid(
        {site: join_site_sheets(sheets, site) for site in sheets.bases}, long_uid
    )
    row_number = F.row_number().over(
        Window.partitionBy("uid").orderBy("_table_no", "row_id")
    )
    valid_rows = df.dropna(subset=["site", "rut_paciente", "fecha_cita"]).filter(
        is_time_of_day(F.col("hora_cita"))
    )
    deduplicated = valid_rows.withColumn("_place", row_number).filter("_place = 1")
    recoded = {
        "sexo": recode(F.col("sexo"), SEXES),
        **{c: recode(F.col(c), YES_NO) for c in YES_NO_COLUMNS},
    }
    table = deduplicated.withColumns(recoded).drop(
        "_place", "_table_no", "source_table", "row_id"
    )
    return table.select("uid", "site", *map(quoted, table.drop("uid", "site").columns))


def find_dropped_rows(
    base_sheets: Mapping[TrialSite, DataFrame], long_uid: bool = False
) -> DataFrame:
    """Return the base rows that :func:`build_trial_table` drops, with the ``reason`` and any row kept instead."""
    df = _union_with_uid(
        {site: _prepare_base_sheet(sheet, site) for site, sheet in base_sheets.items()},
        long_uid,
    )
    appointment_key = struct(
        "rut_paciente", "fecha_cita", floor(F.col("appt_sec") / 60).alias("minute")
    )
    entry = struct(
        "_table_no", "row_id", "source_table", appointment_key.alias("appointment")
    ).alias("entry")
    entries = df.select("site", "uid", entry)
    first_per_uid = (
        entries.filter(F.col("uid").isNotNull())
        .groupBy("uid")
        .agg(F.min("entry").alias("kept"))
    )
    reason = (
        when(F.col("site").isNull(), "unknown_site")
        .when(F.col("uid").isNull(), "missing_value")
        .when(F.col("entry.appointment") == F.col("kept.appointment"), "repeat")
        .otherwise("collision")
    )
    return (
        null_safe_join(entries, first_per_uid, ["uid"])
        .filter("NOT entry <=> kept")
        .select(
            "entry.source_table",
            "entry.row_id",
            reason.alias("reason"),
            "uid",
            F.col("kept.source_table").alias("kept_table"),
            F.col("kept.row_id").alias("kept_row_id"),
        )
    )


def key_violations(sheets: TrialSheets) -> DataFrame:
    """Return one row per join key duplicated within a sheet, flagged ``fatal`` if it fails strict validation."""
    sites = list(sheets.bases)
    keyed_tables = {
        site.table: _prepare_base_sheet(sheet, site).withColumns(
            {"site": lit(site.name), "sheet": lit("data")}
        )
        for site, sheet in sheets.bases.items()
    }
    keyed_tables[LISTS_TABLE] = _prepare_side_sheets(sheets.lists, sites)
    keyed_tables[INTERVIEWS_TABLE] = _prepare_side_sheets(sheets.interviews, sites)
    all_keys = union_by_name(
        df.select(
            lit(table_name).alias("source_table"),
            "site",
            "sheet",
            "row_id",
            *_JOIN_KEYS,
        )
        for table_name, df in keyed_tables.items()
    )
    is_fatal = lit(False)
    for site in sites:
        if site.unique_keys:
            is_fatal = is_fatal | (
                (F.col("site") == site.name) & ~F.col("sheet").isin(*site.status_sheets)
            )
    key_counts = all_keys.groupBy("source_table", "site", "sheet", *_JOIN_KEYS).agg(
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
        count("*").alias("n_rows"),
    )
    return key_counts.filter("n_rows > 1").select(
        "source_table",
        "first_row_id",
        "last_row_id",
        "site",
        "sheet",
        "n_rows",
        is_fatal.alias("fatal"),
    )


def require_unique_keys(violations: DataFrame) -> None:
    """Raise a ``ValueError`` naming the sheet if any violation from :func:`key_violations` is fatal."""
    violation = (
        violations.filter("fatal").orderBy("source_table", "first_row_id").first()
    )
    if violation:
        raise ValueError(
            f"Sheet {violation.sheet!r} of site {violation.site!r} repeats a key "
            f"in rows {violation.first_row_id} and {violation.last_row_id} of {violation.source_table}"
        )


def profile_columns(base_sheets: Mapping[TrialSite, DataFrame]) -> DataFrame:
    """Count non-null values per harmonised column and site; ``kept`` flags columns with at least one value."""

    def count_non_nulls(base_sheet: DataFrame, site: TrialSite) -> DataFrame:
        sheet = harmonise_base_sheet(base_sheet).drop("row_id")
        columns = list(map(quoted, sheet.columns))
        counts = sheet.selectExpr(*[f"count({name}) AS {name}" for name in columns])
        return counts.unpivot([], columns, "column_name", f"n_{site.name}")

    count_columns = [f"n_{site.name}" for site in base_sheets]
    counts = union_by_name(
        count_non_nulls(sheet, site) for site, sheet in base_sheets.items()
    ).fillna(0)
    totals = counts.groupBy("column_name").agg(
        *[F.sum(name).alias(name) for name in count_columns]
    )
    return totals.withColumn("kept", F.expr(" + ".join(count_columns)) > 0)


def count_flag_tokens(sheets: TrialSheets) -> DataFrame:
    """Count each raw yes/no token per site and field, alongside the ``flag`` it maps to."""
    sources = (
        (sheets.lists, ["sent", "nsp"]),
        (sheets.interviews, ["recorded", "action_received"]),
    )
    unpivoted = union_by_name(
        df.unpivot("site", columns, "field", "token") for df, columns in sources
    )
    token_counts = unpivoted.groupBy("site", "field", "token").agg(
        count("*").alias("n_rows")
    )
    flag = recode(F.col("token"), YES_NO).alias("flag")
    return token_counts.filter(present(F.col("token")).isNotNull()).select(
        "site", "field", "token", flag, "n_rows"
    )


def compare_arm_outcomes(trial_table: DataFrame) -> DataFrame:
    """Compare each arm's no-show rate with that of its site's control arm, using known outcomes only."""
    arm_counts = (
        trial_table.filter(F.col("arm").isNotNull())
        .groupBy("site", "arm")
        .agg(
            count("*").alias("n_appointments"),
            count_if("predicted_as_nsp").alias("n_predicted"),
            count_if("message_sent").alias("n_sent"),
            count_if("interview_answered").alias("n_interviewed"),
            count("nsp").alias("n_known"),
            count_if("nsp").alias("n_no_shows"),
        )
    )
    rate = try_divide("n_no_shows", "n_known")
    control_rate = F.max(when(F.col("arm") == TRIAL_ARMS["gc"], rate)).over(
        Window.partitionBy("site")
    )
    return arm_counts.withColumns(
        {
            "no_show_rate": rate,
            "rate_difference": rate - control_rate,
            "risk_ratio": try_divide(rate, control_rate),
        }
    )
