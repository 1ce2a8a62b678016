"""Predefined data quality jobs over a folder of tables. Any writes go to a new scratch directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeward.functions.dates import parse_date
from lakeward.hospital.rules import (
    ACCEPTED_VALUES,
    ALLOWED_LAG_DAYS,
    CONSISTENCY_RULES,
    EVENT_DATE_COLUMNS,
    QUALITY_RULES,
)
from lakeward.hospital.tables import open_raw_tables, open_hospital_tables
from lakeward.operators.intervals import find_overlapping_intervals
from lakeward.operators.versions import newest_rows
from lakeward.quality import content, discovery, estimates, findings, summaries, volumes
from lakeward.quality.checks import REPORT_COLUMNS, check_tables, check_tables_as_of
from lakeward.quality.publishing import publish_passing
from lakeward.quality.reports import backfill_checks, read_reports, run_checks
from lakeward.quality.rules import Rules, TableRules
from lakeward.sources.scratch import new_scratch_path
from lakeward.sources.zones import TableFolder, Zone

# The exclusive end timestamp of each quarter of 2024 and 2025.
QUARTERLY_RUNS = [
    datetime(2024 + months // 12, 1 + months % 12, 1) for months in range(3, 25, 3)
]

SALES_RULES = Rules(
    {
        "customer": TableRules(("c_custkey",)),
        "supplier": TableRules(("s_suppkey",)),
        "part": TableRules(("p_partkey",)),
        "orders": TableRules(("o_orderkey",), {"o_custkey": "customer"}),
        "lineitem": TableRules(
            ("l_orderkey", "l_linenumber"),
            {"l_orderkey": "orders", "l_partkey": "part", "l_suppkey": "supplier"},
        ),
    }
)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Check each table's completeness, uniqueness and referential integrity, and save the report."""
    tables = open_raw_tables(spark, folder).load()
    return run_checks(tables, QUALITY_RULES, new_scratch_path(spark, "reports"))


def quality_report_custom_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Run the quality checks on a sales schema whose line items have a composite key."""
    return check_tables(
        TableFolder(spark, folder, only=SALES_RULES.tables).load(), SALES_RULES
    )


def quality_report_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a report for the end of each quarter and return the full history."""
    report_folder = new_scratch_path(spark, "reports")
    backfill_checks(
        open_hospital_tables(spark, folder).load(),
        QUALITY_RULES,
        report_folder,
        QUARTERLY_RUNS,
    )
    return read_reports(spark, report_folder).select(
        "run_ts", *REPORT_COLUMNS, "run_id"
    )


def _build_quarterly_reports(spark: SparkSession, folder: str) -> DataFrame:
    return check_tables_as_of(
        open_hospital_tables(spark, folder).load(), QUALITY_RULES, QUARTERLY_RUNS
    )


def quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pass rate, gap to target and score band, per quarterly report and overall."""
    return summaries.scorecard(_build_quarterly_reports(spark, folder))


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the checks in the quarterly reports by status, per table and overall."""
    return summaries.count_statuses(_build_quarterly_reports(spark, folder))


def records_vs_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each check's error count and total, to distinguish large tables from low-quality ones."""
    report_df = check_tables(open_hospital_tables(spark, folder).load(), QUALITY_RULES)
    return summaries.size_and_errors(report_df)


def quality_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize check failures and error counts by table."""
    return summaries.by_table(_build_quarterly_reports(spark, folder))


def quality_by_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the distribution of error rates by metric."""
    return summaries.by_metric(_build_quarterly_reports(spark, folder))


def error_rate_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot mean error rates into a table-by-metric matrix for a heat map."""
    metrics = summaries.get_metric_names(QUALITY_RULES)
    return summaries.rate_matrix(_build_quarterly_reports(spark, folder), metrics)


def quality_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the checks that started failing or recovered between consecutive quarterly reports."""
    return summaries.status_changes(_build_quarterly_reports(spark, folder))


def publish_passing_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Check each table's latest rows and publish only the tables that pass."""
    scratch_path = new_scratch_path(spark, "publish")
    tables = open_hospital_tables(spark, folder)
    trusted_zone = Zone(spark, f"{scratch_path}/trusted")
    return publish_passing(
        tables, QUALITY_RULES, f"{scratch_path}/reports", trusted_zone
    )


def incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the patient rows that contain nulls, with the names of their null columns."""
    return findings.find_incomplete_rows(
        open_hospital_tables(spark, folder)["patients"]
    )


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows whose foreign keys have no matching parent row."""
    return findings.find_orphans(
        open_hospital_tables(spark, folder).load(), QUALITY_RULES
    )


def repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids that fail uniqueness checks: exact duplicates, new versions or conflicts."""
    return findings.find_duplicate_ids(open_hospital_tables(spark, folder).load())


def orphan_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Return the direct and transitive orphans to exclude to restore referential integrity."""
    return findings.find_cascading_orphans(
        open_hospital_tables(spark, folder).load(), QUALITY_RULES
    )


def discover_references(spark: SparkSession, folder: str) -> DataFrame:
    """Infer which integer columns are foreign keys to which tables, using only their values."""
    return discovery.discover_foreign_keys(open_hospital_tables(spark, folder).load())


def check_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values outside their accepted format, list or range."""
    return content.count_invalid(open_hospital_tables(spark, folder), ACCEPTED_VALUES)


def check_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Count consistency rule violations within rows and between related tables."""
    return content.count_inconsistent(
        open_hospital_tables(spark, folder), CONSISTENCY_RULES
    )


def check_timeliness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the ingestion lag of discharges and appointments by month."""
    return content.count_late_arrivals(
        open_hospital_tables(spark, folder), EVENT_DATE_COLUMNS, ALLOWED_LAG_DAYS
    )


def check_upload_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Find days when a table received no rows, or far fewer or more than on that weekday in prior weeks."""
    return volumes.detect_volume_anomalies(open_hospital_tables(spark, folder).load())


def overlapping_bed_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Return the completed stays that overlap another stay in the same bed by at least one night."""
    stays_df = newest_rows(open_hospital_tables(spark, folder)["admissions"]).select(
        "admission_id",
        "bed_id",
        parse_date("admission_date"),
        parse_date("discharge_date"),
    )
    intervals_df = stays_df.toDF("span_id", "resource", "first_day", "end_day")
    overlaps_df = find_overlapping_intervals(
        intervals_df.filter("resource IS NOT NULL AND first_day < end_day")
    )
    return overlaps_df.withColumnsRenamed(
        {"span_id": "admission_id", "resource": "bed_id"}
    )


def approx_frequent_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which foreign key values account for at least 1% of their column."""
    return estimates.estimate_frequent_keys(
        open_hospital_tables(spark, folder).load(), QUALITY_RULES
    )


def approx_orphan_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each foreign key's orphan rate to within 0.5%, ahead of the full check."""
    return estimates.estimate_orphan_rates(
        open_hospital_tables(spark, folder).load(), QUALITY_RULES
    )
