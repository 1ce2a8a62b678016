"""Summary aggregations over the data quality report history.

The input has one row per run and check, regardless of the size of the checked tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.columns import alias_expressions
from lakeward.functions.ratios import percentage
from lakeward.quality.checks import COMPLETENESS, FAIL, PASS, SKIPPED, UNIQUENESS
from lakeward.quality.rules import Rules

# Pass rates in percent: the target and the lower bounds of the middle and high bands.
TARGET_PASS_RATE = 90
MIDDLE_BAND = 60
HIGH_BAND = 85

_STATUS_COUNTS = {
    "checks": "count(status)",
    "passed": f"count_if(status = '{PASS}')",
    "failed": f"count_if(status = '{FAIL}')",
    "skipped": f"count_if(status = '{SKIPPED}')",
}

# Rates have four decimal places, so exact percentiles buffer at most 10,001 distinct values.
_ERROR_RATE_STATS = {
    "mean_rate": "avg(error_rate)",
    "min_rate": "min(error_rate)",
    "q1_rate": "percentile(error_rate, 0.25)",
    "median_rate": "percentile(error_rate, 0.5)",
    "q3_rate": "percentile(error_rate, 0.75)",
    "max_rate": "max(error_rate)",
}


def scorecard(history: DataFrame) -> DataFrame:
    """Return summary metrics per run, plus an overall row labelled 'all'.

    Each run is labelled with its timestamp, or just its date if it ran at midnight.
    """
    run_label = "replace(CAST(run_ts AS string), ' 00:00:00', '')"
    band = f"""CASE WHEN pass_rate >= {HIGH_BAND} THEN 'high'
        WHEN pass_rate >= {MIDDLE_BAND} THEN 'middle' ELSE 'low' END"""
    return (
        history.selectExpr(f"explode(array({run_label}, 'all')) AS run_label", "status")
        .groupBy("run_label")
        .agg(*alias_expressions(**_STATUS_COUNTS))
        .withColumn("pass_rate", percentage("passed", "checks"))
        .selectExpr(
            "*",
            f"CAST(pass_rate - {TARGET_PASS_RATE} AS decimal(4, 1)) AS gap",
            f"{band} AS band",
        )
    )


def count_statuses(history: DataFrame) -> DataFrame:
    """Count checks per table and status. A null table name marks the total across tables."""
    grouped = history.groupingSets(
        [("table_name", "status"), ("status",)], "table_name", "status"
    )
    return grouped.agg(*alias_expressions(checks="count(*)"))


def size_and_errors(history: DataFrame) -> DataFrame:
    """Return one row per check for a scatter plot of error count against total checked."""
    return history.select("table_name", "metric", "total", "error_count", "status")


def by_table(history: DataFrame) -> DataFrame:
    """Return status counts, mean error rate and total errors per table, ranked by fewest errors."""
    error_aggs = {
        "mean_error_rate": "avg(error_rate)",
        "total_errors": "sum(error_count)",
    }
    return (
        history.groupBy("table_name")
        .agg(*alias_expressions(**_STATUS_COUNTS, **error_aggs))
        .selectExpr(
            "*", "row_number() OVER (ORDER BY total_errors, table_name) AS rank_no"
        )
    )


def by_metric(history: DataFrame) -> DataFrame:
    """Return the check count and the error rate's mean and five-number summary per metric."""
    return history.groupBy("metric").agg(
        *alias_expressions(checks="count(*)", **_ERROR_RATE_STATS)
    )


def with_all_subtotals(history: DataFrame) -> DataFrame:
    """Aggregate status counts, pass rate and error statistics over a cube of run, table and metric.

    Rolled-up dimensions are null in subtotal rows.
    """
    aggs = alias_expressions(
        **_STATUS_COUNTS, total_errors="sum(error_count)", **_ERROR_RATE_STATS
    )
    dimensions = ("run_ts", "table_name", "metric")
    pass_rate = percentage("passed", "checks")
    totals = history.cube(*dimensions).agg(*aggs).withColumn("pass_rate", pass_rate)
    return totals.select(
        *dimensions, *_STATUS_COUNTS, "pass_rate", "total_errors", *_ERROR_RATE_STATS
    )


def get_metric_names(rules: Rules) -> list[str]:
    """Return the names of all metrics that the rules can produce."""
    fk_columns = {
        column for table in rules.tables.values() for column in table.references
    }
    return [
        COMPLETENESS,
        UNIQUENESS,
        *(f"fk_{column}" for column in sorted(fk_columns)),
    ]


def rate_matrix(history: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Pivot mean error rates to one row per table and one column per metric, filling nulls with 0.

    ``metrics`` defaults to the metrics present in the history.
    """
    return (
        history.groupBy("table_name")
        .pivot("metric", metrics)
        .avg("error_rate")
        .fillna(0)
    )


def status_changes(history: DataFrame) -> DataFrame:
    """Return the checks that started failing or recovered since their previous non-skipped run."""
    check_window = "OVER (PARTITION BY table_name, metric ORDER BY run_ts)"
    return (
        history.filter(F.col("status") != SKIPPED)
        .selectExpr(
            "run_ts",
            "table_name",
            "metric",
            f"IF(status = '{FAIL}', 'broke', 'recovered') AS change_kind",
            f"lag(error_rate) {check_window} AS previous_rate",
            "error_rate",
            f"error_count - lag(error_count) {check_window} AS error_change",
            f"status != lag(status) {check_window} AS changed",
        )
        .filter("changed")
        .drop("changed")
    )


SUMMARIES_BY_NAME = {
    "scorecard": scorecard,
    "subtotals": with_all_subtotals,
    "statuses": count_statuses,
    "sizes": size_and_errors,
    "tables": by_table,
    "metrics": by_metric,
    "matrix": rate_matrix,
    "changes": status_changes,
}
