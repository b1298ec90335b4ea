"""Jobs for the trial comparing phone, SMS and chat reminders with a control group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from emptychair.operators import trial
from emptychair.operators.frames import drop_empty_columns
from emptychair.operators.trial import TRIAL_SITES, TrialSheets, TrialSite
from emptychair.sources.tables import table_path, write_csv
from emptychair.workspace import materialise, output_folder, run_concurrently

_FOLLOW_UP_COLUMNS = (
    *trial.CONTACT_COLUMNS,
    *trial.INTERVIEW_COLUMNS,
    "interview_answered",
)
ASSEMBLED_COLUMNS = (
    "row_id",
    "establecimiento",
    *trial.APPOINTMENT_COLUMNS,
    "predicted_as_nsp",
    "arm",
    "nsp",
    *_FOLLOW_UP_COLUMNS,
)
DATASET_COLUMNS = (
    "uid",
    "site",
    *trial.APPOINTMENT_COLUMNS,
    "predicted_as_nsp",
    "arm",
    "estado_cita",
    "nsp",
    *_FOLLOW_UP_COLUMNS,
)


def read_sheets(
    spark: SparkSession,
    data_dir: str,
    sites: Sequence[TrialSite] = TRIAL_SITES,
    locations: Mapping[str, str] | None = None,
) -> TrialSheets:
    """Read the trial tables from ``data_dir``, applying any per-table path overrides in ``locations``."""
    table_names = [
        *[site.table for site in sites],
        trial.LISTS_TABLE,
        trial.INTERVIEWS_TABLE,
    ]
    paths = [
        (locations or {}).get(name) or table_path(data_dir, name)
        for name in table_names
    ]
    *base_dfs, lists_df, interviews_df = run_concurrently(
        spark, *[partial(spark.read.parquet, path) for path in paths]
    )
    return TrialSheets(dict(zip(sites, base_dfs)), lists_df, interviews_df)


def _validate_keys(sheets: TrialSheets, folder: str, strict: bool) -> None:
    """Report duplicate keys for sites that require unique keys, and raise on them if ``strict`` is set."""
    unique_key_bases = {
        site: base_df for site, base_df in sheets.bases.items() if site.unique_keys
    }
    violations = trial.key_violations(
        TrialSheets(unique_key_bases, sheets.lists, sheets.interviews)
    )
    violations = violations.filter(
        col("site").isin([site.name for site in unique_key_bases])
    )
    write_csv(violations, f"{folder}/key_violations")
    if strict:
        trial.require_unique_keys(violations)


def publish_trial(
    sheets: TrialSheets, folder: str, strict: bool = False, long_uid: bool = False
) -> DataFrame:
    """Build the trial table from ``sheets`` and write it as CSV, omitting entirely empty columns."""
    spark = sheets.lists.sparkSession
    trial_df, _ = run_concurrently(
        spark,
        lambda: materialise(trial.build_trial_table(sheets, long_uid)),
        lambda: _validate_keys(sheets, folder, strict),
    )
    invalid_uids = trial_df.groupBy("uid").count().filter("count > 1 OR uid IS NULL")
    uids_are_valid, output_df = run_concurrently(
        spark, invalid_uids.isEmpty, lambda: drop_empty_columns(trial_df, ["uid"])
    )
    if not uids_are_valid:
        raise ValueError("The trial table has a missing or repeated uid")
    write_csv(output_df, f"{folder}/trial")
    return trial_df


def trial_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    locations: Mapping[str, str] | None = None,
    strict: bool = False,
    long_uid: bool = False,
) -> DataFrame:
    """Combine all sites' trial sheets into one row per appointment with its arm, contact, outcome and interview.

    ``locations`` maps table names to path overrides. ``strict`` raises on duplicate keys instead of only
    reporting them, and ``long_uid`` uses collision-free IDs.
    """
    sheets = read_sheets(spark, data_dir, locations=locations)
    folder = output_folder(spark, "trial_dataset", output_dir)
    return publish_trial(sheets, folder, strict, long_uid).select(*DATASET_COLUMNS)


def trial_assemble_regional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each regional trial appointment with its prediction flag, arm, outcome, contact log and interview."""
    site = trial.REGIONAL_TRIAL
    return trial.join_site_sheets(read_sheets(spark, data_dir, [site]), site).select(
        *ASSEMBLED_COLUMNS
    )


def trial_assemble_pediatric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the pediatric site's trial sheets. Only flagged appointments have a final status."""
    site = trial.PEDIATRIC_TRIAL
    return trial.join_site_sheets(read_sheets(spark, data_dir, [site]), site).select(
        *ASSEMBLED_COLUMNS, "estado_cita"
    )


def trial_assemble_referral(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Join the referral centre's trial sheets on patient, date and time, and report duplicate keys."""
    site = trial.REFERRAL_TRIAL
    sheets = read_sheets(spark, data_dir, [site])
    _validate_keys(
        sheets, output_folder(spark, "trial_assemble_referral", output_dir), strict
    )
    return trial.join_site_sheets(sheets, site).select(
        *ASSEMBLED_COLUMNS, "estado_cita"
    )


def trial_key_violations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find duplicate appointment keys in each trial sheet; ``strict`` raises on fatal violations."""
    violations = trial.key_violations(read_sheets(spark, data_dir))
    if strict:
        trial.require_unique_keys(violations)
    return violations


def trial_flag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw yes/no token in the trial data with its parsed value, frequency and whether it is recognised."""
    return trial.count_flag_tokens(read_sheets(spark, data_dir, sites=[]))


def trial_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the base sheets' headers and find the columns that are empty at every site."""
    return trial.profile_columns(read_sheets(spark, data_dir).bases)


def trial_dropped_rows(
    spark: SparkSession, data_dir: str, long_uid: bool = False
) -> DataFrame:
    """Report base rows dropped from the trial table, distinguishing true duplicates from ID collisions."""
    return trial.find_dropped_rows(read_sheets(spark, data_dir).bases, long_uid)


def trial_arm_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the no-show rate of each reminder arm with that of the control arm at the same site."""
    return trial.compare_arm_outcomes(
        trial.build_trial_table(read_sheets(spark, data_dir))
    )
