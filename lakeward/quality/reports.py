"""Run quality checks and save each run's report as human-readable CSV."""

import re
import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.dates import timestamp_literal, format_time_label, utc_now
from lakeward.operators.frames import Tables, get_spark_session
from lakeward.quality import summaries
from lakeward.quality.checks import REPORT_COLUMNS, check_tables, check_tables_as_of
from lakeward.quality.rules import Rules
from lakeward.sources import files
from lakeward.sources.formats import CSV

SAVED_REPORT_SCHEMA = (
    "table_name string, metric string, error_count bigint, total bigint, error_rate double,"
    " status string, run_id string, run_ts timestamp_ntz"
)

_SAVE_PATH_PATTERN = "/run=([^/]+)/save=[^/]+/"


def run_checks(
    tables: Tables,
    rules: Rules,
    folder: str,
    run_ts: datetime | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Check the tables, append the report to the history and return the saved report.

    Failed checks are reported, not raised, so they do not fail the job. Reusing a run id
    supersedes its previous report.
    """
    run_id = run_id or str(uuid.uuid4())
    if not re.fullmatch(r"[\w-]+", run_id, re.ASCII):
        raise ValueError(
            f"A run id may hold only letters, digits, '_' and '-': {run_id!r}"
        )
    save_reports(
        with_run_metadata(check_tables(tables, rules), run_id, run_ts or utc_now()),
        folder,
    )
    return read_reports(get_spark_session(tables), f"{folder}/run={run_id}")


def backfill_checks(
    tables: Tables, rules: Rules, folder: str, run_times: Sequence[datetime]
) -> None:
    """Save a point-in-time report for each timestamp in ``run_times``.

    Run ids are derived from the timestamps, so a backfill can safely be rerun or extended.
    """
    run_id = F.expr("concat('as-of-', translate(CAST(run_ts AS string), ' :.', 'T--'))")
    save_reports(
        check_tables_as_of(tables, rules, run_times).withColumn("run_id", run_id),
        folder,
    )


def with_run_metadata(report_df: DataFrame, run_id: str, run_ts: datetime) -> DataFrame:
    """Add constant ``run_id`` and ``run_ts`` columns to a report."""
    return report_df.withColumns(
        {"run_id": F.lit(run_id), "run_ts": timestamp_literal(run_ts)}
    )


def save_reports(reports_df: DataFrame, folder: str) -> None:
    """Write each run as one file in its own partition, superseding earlier reports with that run id."""
    save_id_sql = (
        f"'{format_time_label(utc_now())}-{files.generate_owned_name()}' AS save"
    )
    output_df = reports_df.selectExpr(
        *REPORT_COLUMNS, "run_id", "run_ts", "run_id AS run", save_id_sql
    )
    CSV.writer(output_df.repartition("run"), ["run", "save"]).mode("append").save(
        folder
    )


def read_reports(
    spark: SparkSession, folder: str, latest_only: bool = False
) -> DataFrame:
    """Read the reports in the folder, stored as single CSV files or directories of part files.

    If `save_reports` wrote a run more than once, only its latest report is returned.
    """
    files.require_exists(spark, folder)
    history_df = CSV.read(
        spark,
        folder,
        schema=SAVED_REPORT_SCHEMA,
        recursiveFileLookup="true",
        pathGlobFilter="*.csv",
    )
    paths = sorted(history_df.inputFiles())
    if not paths:
        raise FileNotFoundError(f"No reports in {folder}")
    matches = [
        match for path in paths if (match := re.search(_SAVE_PATH_PATTERN, path))
    ]
    latest_save_by_run = {match[1]: match[0] for match in matches}
    if superseded := {match[0] for match in matches} - set(latest_save_by_run.values()):
        history_df = history_df.filter(
            ~F.regexp_extract("_metadata.file_path", _SAVE_PATH_PATTERN, 0).isin(
                *superseded
            )
        )
    if latest_only:
        latest_run_id = history_df.selectExpr(
            "max_by(run_id, struct(run_ts, run_id))"
        ).scalar()
        return history_df.filter(F.col("run_id") == latest_run_id)
    return history_df


def summarize_reports(
    spark: SparkSession,
    folder: str,
    summary_name: str = "subtotals",
    latest_only: bool = False,
) -> DataFrame:
    """Apply one of `summaries.SUMMARIES_BY_NAME` to the saved reports, without reading source tables."""
    return summaries.SUMMARIES_BY_NAME[summary_name](
        read_reports(spark, folder, latest_only)
    )
