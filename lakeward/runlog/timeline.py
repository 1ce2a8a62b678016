"""Run events ordered by event time, including late arrivals. Ties are broken by event ID."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.functions.dates import moment_sql
from lakeward.operators.numbering import number_rows

TIME_ORDER = ("logged_at", "event_id")


def number_events_by_time(events: DataFrame) -> DataFrame:
    """Add a ``row_no`` column that numbers the events chronologically."""
    return number_rows(events, TIME_ORDER, "row_no")


def time_range_predicate(start: datetime, end: datetime) -> str:
    """Return a SQL predicate for the half-open range ``[start, end)`` that supports pushdown."""
    return f"logged_at >= {moment_sql(start)} AND logged_at < {moment_sql(end)}"


def between(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the events in ``[start, end)`` with a chronological ``row_no``."""
    return number_events_by_time(events.filter(time_range_predicate(start, end)))


def get_latest_events(events: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest events, numbered newest first.

    At most ``limit`` rows per task reach the window.
    """
    sort_order = [F.desc(name) for name in TIME_ORDER]
    row_no = (
        F.row_number().over(Window.orderBy(*sort_order)).cast("bigint").alias("row_no")
    )
    return events.orderBy(*sort_order).limit(limit).select(row_no, "*")
