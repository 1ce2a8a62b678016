"""Pipelines from raw tables to the secured zone and the hospital star schema."""

from collections.abc import Callable, Collection
from datetime import datetime
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from lakeward.functions.columns import alias_expressions
from lakeward.functions.dates import format_time_label, utc_now
from lakeward.hospital.model import STAGING_SCHEMAS
from lakeward.hospital.privacy import WAREHOUSE_POLICY
from lakeward.hospital.rules import QUALITY_RULES
from lakeward.ingestion.jobs import stamped
from lakeward.operators.frames import Tables, count_rows, literal_frame, union_all
from lakeward.parallel import TableResults, try_each_table
from lakeward.plans.lake import Lake
from lakeward.privacy.keys import Key
from lakeward.privacy.policy import Policy
from lakeward.privacy.securing import count_protected_cells, secure_tables
from lakeward.profiling.jobs import profile_columns, save_profiles
from lakeward.quality.checks import FAIL, PASS
from lakeward.quality.publishing import FAILED_METRICS, require_passing
from lakeward.quality.reports import run_checks
from lakeward.quality.rules import Rules
from lakeward.runlog.log import FAILED, SUCCESS
from lakeward.sources.zones import TableFolder
from lakeward.warehouse.staging import apply_policy_to_schemas
from lakeward.warehouse.star import count_loaded_rows, load_warehouse

T = TypeVar("T")


def curate(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    key: Key,
    run_time: datetime,
    *,
    rules: Rules = QUALITY_RULES,
    policy: Policy = WAREHOUSE_POLICY,
    stop_on_failed_checks: bool = False,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Profile, validate, secure, stage and load the tables into the lake at ``output_folder``.

    Every input table, or those named in ``only``, is profiled, validated and secured. The
    hospital tables are then staged and loaded into the warehouse.

    Each stage is logged. A failed stage is retried once before the pipeline aborts. Only secured
    rows are staged, and the warehouse load is idempotent: rerunning the same input adds nothing.

    Returns ``ok_count`` and ``bad_count`` per stage and table: non-null and null cells, passed and
    failed checks, secured rows, staged and rejected rows, and loaded and pending rows.
    """
    schemas = apply_policy_to_schemas(STAGING_SCHEMAS, policy)
    run_id = f"run-{format_time_label(run_time)}"
    uploads = TableFolder(spark, input_folder, only).require_tables()
    lake = Lake(spark, output_folder)

    def run_stage(name: str, job: Callable[[], T]) -> T:
        return lake.run_log.run(name, job, retries=1)

    def secure_uploads() -> Tables:
        tables = {name: stamped(df, run_time) for name, df in uploads.items()}
        return secure_tables(
            tables, policy, key, lake.secured, lake.audit
        ).require_all()

    profiles_df = run_stage(
        "profiling", lambda: save_profiles(uploads.load(), lake.profiles)
    )
    report_df = run_stage(
        "quality", lambda: run_checks(uploads, rules, lake.reports, run_time, run_id)
    )
    if stop_on_failed_checks:
        lake.run_log.run("release", lambda: require_passing(report_df))
    secured = run_stage("security", secure_uploads)
    staged = run_stage("staging", lambda: lake.staging.refresh(secured, schemas))
    run_stage(
        "warehouse",
        lambda: load_warehouse(staged, lake.warehouse, run_time, policy.encrypted),
    )

    return _aggregate_stage_counts(
        profiling=(profiles_df, "present_count", "null_count"),
        quality=(report_df, f"bigint(status = '{PASS}')", f"bigint(status = '{FAIL}')"),
        security=(count_rows(row_count=secured), "row_count", "0L"),
        staging=(lake.staging.balance(secured, staged), "staged_rows", "rejected_rows"),
        warehouse=(count_loaded_rows(lake.warehouse), "row_count", "rejected_rows"),
    )


def curate_folder(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    rules: Rules,
    policy: Policy,
    key: Key,
    run_time: datetime | None = None,
) -> DataFrame:
    """Profile, validate and secure all tables in a folder, logging each stage.

    Returns one row per table. A table that cannot be read or written gets ``status`` 'failed' and
    an ``error_message``, without affecting the others. The rest get 'success', even if checks
    fail, with their shape, null count, check errors and number of masked or encrypted cells.
    Raises an error if no table can be processed.
    """
    uploads = TableFolder(spark, input_folder).require_tables()
    lake = Lake(spark, output_folder)
    profiles_df, read_results = lake.run_log.run(
        "profiling",
        partial(_profile_readable_tables, uploads, lake.profiles),
        describe=lambda result: result[1].summary(),
    )
    quality_job = partial(
        run_checks, read_results.done, rules, lake.reports, run_time or utc_now()
    )
    report_df = lake.run_log.run("quality", quality_job)
    security_job = partial(
        secure_tables, read_results.done, policy, key, lake.secured, lake.audit
    )
    security_results = lake.run_log.run(
        "security", security_job, describe=TableResults.summary
    )

    profile_aggs = alias_expressions(
        row_count="max(row_count)",
        column_count="int(count(*))",
        null_cells="sum(null_count)",
    )
    quality_aggs = alias_expressions(
        checks="count(*)", error_count="sum(error_count)", failed_metrics=FAILED_METRICS
    )
    metrics_df = (
        profiles_df.groupBy("table_name")
        .agg(*profile_aggs)
        .join(report_df.groupBy("table_name").agg(*quality_aggs), "table_name")
        .join(
            count_protected_cells(security_results.require_any(), policy), "table_name"
        )
    )
    status_rows = [(name, SUCCESS, None) for name in security_results.done]
    status_rows += [
        (name, FAILED, error)
        for name, error in (read_results.failed | security_results.failed).items()
    ]
    schema = "table_name string, status string, error_message string"
    return literal_frame(spark, status_rows, schema).join(
        metrics_df, "table_name", "left"
    )


def _profile_readable_tables(
    uploads: TableFolder, folder: str
) -> tuple[DataFrame, TableResults]:
    """Profile the fully readable tables and return the saved profiles and per-table read results."""
    open_results = try_each_table(uploads.spark, uploads, uploads.__getitem__)
    tables = open_results.require_any()

    def check_readable(name: str) -> DataFrame:
        profile_columns({name: tables[name]}).collect()
        return tables[name]

    try:
        return save_profiles(tables, folder), open_results
    except Exception:
        # All tables are profiled in one job. If it fails, retry each table to isolate the failure.
        retry_results = try_each_table(uploads.spark, tables, check_readable)
        if not retry_results.failed:
            raise
    read_results = TableResults(
        retry_results.done, open_results.failed | retry_results.failed
    )
    return save_profiles(read_results.require_any(), folder), read_results


def _aggregate_stage_counts(**stages: tuple[DataFrame, str, str]) -> DataFrame:
    counts_df = union_all(
        df.selectExpr(
            f"'{name}' AS stage", "table_name", f"{ok_sql} AS ok", f"{bad_sql} AS bad"
        )
        for name, (df, ok_sql, bad_sql) in stages.items()
    )
    count_aggs = alias_expressions(ok_count="sum(ok)", bad_count="sum(bad)")
    return counts_df.groupBy("stage", "table_name").agg(*count_aggs)
