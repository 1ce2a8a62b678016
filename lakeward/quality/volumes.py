"""Volume anomaly detection: days with missing, unusually low or unusually high row counts."""

from pyspark.sql import DataFrame

from lakeward.functions.columns import ARRIVAL_COLUMN, alias_expressions, sql_text
from lakeward.operators.frames import Tables, materialize_summary, union_all


def detect_volume_anomalies(
    tables: Tables, factor: int = 3, weeks: int = 5, min_rows: int = 10
) -> DataFrame:
    """Return the days whose row count deviates from the baseline by more than ``factor``.

    The baseline is the median for the same weekday over the preceding ``weeks``, so weekends and
    a single past outlier cause no false alerts. Days are evaluated once a table has that much
    history, up to the latest upload of any table, and only if the row count or the baseline is at
    least ``min_rows``. The ``finding`` is 'missing', 'low' or 'high'. All steps after the initial
    count operate on one row per table and day.
    """
    arrivals = union_all(
        df.selectExpr(
            f"{sql_text(name)} AS table_name", f"date({ARRIVAL_COLUMN}) AS upload_day"
        )
        for name, df in tables.items()
    )
    daily_counts = materialize_summary(
        arrivals.groupBy("table_name", "upload_day").count()
    )
    date_spine = (
        daily_counts.groupBy("table_name")
        .agg(*alias_expressions(first="min(upload_day)", last="max(upload_day)"))
        .selectExpr("table_name", "first", "max(last) OVER () AS last")
        .selectExpr("table_name", "explode(sequence(first, last)) AS upload_day")
    )
    trailing_counts = f"""collect_list(row_count) OVER (PARTITION BY table_name, weekday(upload_day)
        ORDER BY upload_day ROWS BETWEEN {weeks} PRECEDING AND 1 PRECEDING)"""
    anomaly_type = f"""CASE WHEN row_count = 0 THEN 'missing'
        WHEN {factor} * row_count < usual_rows THEN 'low'
        WHEN row_count > {factor} * usual_rows THEN 'high' END"""
    return (
        date_spine.join(daily_counts, date_spine.columns, "left")
        .selectExpr(*date_spine.columns, "coalesce(count, 0) AS row_count")
        .selectExpr("*", f"sort_array({trailing_counts}) AS earlier")
        .filter(f"size(earlier) = {weeks}")
        .selectExpr("* EXCEPT (earlier)", f"get(earlier, {weeks // 2}) AS usual_rows")
        .selectExpr("*", f"{anomaly_type} AS finding")
        .filter(
            f"finding IS NOT NULL AND greatest(row_count, usual_rows) >= {min_rows}"
        )
    )
