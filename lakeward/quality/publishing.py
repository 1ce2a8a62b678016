"""Quality gates that stop a run or block publishing when checks fail."""

from pyspark.sql import DataFrame

from lakeward.functions.columns import alias_expressions
from lakeward.operators.frames import Tables, count_rows, materialize_summary
from lakeward.operators.versions import newest_rows
from lakeward.parallel import for_each_table
from lakeward.quality.checks import FAIL
from lakeward.quality.reports import run_checks
from lakeward.quality.rules import Rules
from lakeward.sources.scratch import temporary_steps, written
from lakeward.sources.zones import Zone

FAILED_METRICS = (
    f"array_join(sort_array(collect_list(IF(status = '{FAIL}', metric, NULL))), ',')"
)
"""SQL aggregate that returns a report's failed metrics as a sorted, comma-separated string."""


class ChecksFailed(RuntimeError):
    """Raised when quality checks fail and the caller requires them to pass."""


def get_failing_tables(report_df: DataFrame) -> set[str]:
    """Return the names of the tables with a failed check in a single run's report."""
    return {row.table_name for row in report_df.filter(f"status = '{FAIL}'").collect()}


def require_passing(report_df: DataFrame) -> None:
    """Raise `ChecksFailed` if any check failed."""
    if failing_tables := get_failing_tables(report_df):
        raise ChecksFailed(f"Checks failed on {', '.join(sorted(failing_tables))}")


def publish_passing(
    tables: Tables, rules: Rules, report_folder: str, trusted_zone: Zone
) -> DataFrame:
    """Check the latest row per key and publish only the passing tables to ``trusted_zone``.

    Tables without a declared key are not deduplicated. Failing tables are not written, so
    readers continue to see the last published version that passed.

    Returns one row per table with its row count, failed metrics and what this run published.
    """

    def deduplicate_table(name: str) -> DataFrame:
        key = rules.key_of(name)
        return written(newest_rows(tables[name], key=key)) if key else tables[name]

    spark = trusted_zone.spark
    with temporary_steps(spark):
        latest_tables = for_each_table(spark, tables, deduplicate_table)
        report_df = run_checks(latest_tables, rules, report_folder)
        passing = sorted(latest_tables.keys() - get_failing_tables(report_df))
        published = for_each_table(
            spark, passing, lambda name: trusted_zone.replace(name, latest_tables[name])
        )
        counts_df = materialize_summary(
            count_rows(current_rows=latest_tables, published_rows=published)
        )

    failed_metrics_df = report_df.groupBy("table_name").agg(
        *alias_expressions(failed_metrics=FAILED_METRICS)
    )
    return counts_df.join(failed_metrics_df, "table_name").selectExpr(
        "table_name",
        "current_rows",
        "failed_metrics",
        "failed_metrics = '' AS published",
        "published_rows",
    )
