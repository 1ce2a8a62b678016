"""Predefined queries over the ``run_log`` table in a folder."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lakeward.runlog import health, timeline
from lakeward.runlog.log import EVENT_SCHEMA, RunLog
from lakeward.sources.scratch import new_scratch_path
from lakeward.sources.zones import TableFolder

REPORT_DAY = date(2025, 12, 15)


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``run_log`` table from the folder."""
    schemas = {"run_log": EVENT_SCHEMA}
    return TableFolder(spark, folder, only=schemas, parquet_schemas=schemas)["run_log"]


def run_log_append(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill events into a new run log, one calendar quarter at a time, and read it back."""
    events = read_events(spark, folder)
    log = RunLog(spark, new_scratch_path(spark, "run-log"))
    quarter_start = "trunc(date(logged_at), 'quarter')"
    quarters = events.selectExpr(
        f"CAST({quarter_start} AS timestamp_ntz)",
        f"CAST(add_months({quarter_start}, 3) AS timestamp_ntz)",
    )
    for start, end in sorted(quarters.distinct().collect()):
        log.append(events.filter(timeline.time_range_predicate(start, end)))
    return log.read()


def run_summary(
    spark: SparkSession, folder: str, today: date = REPORT_DAY
) -> DataFrame:
    """Return the total, failed and today's event counts and the success rate."""
    return health.summarize(read_events(spark, folder), today)


def run_calendar(
    spark: SparkSession, folder: str, today: date = REPORT_DAY
) -> DataFrame:
    """Return the event count and run status for each calendar day."""
    return health.calendar(read_events(spark, folder), today)


def recent_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 most recent events."""
    return timeline.get_latest_events(read_events(spark, folder))


def events_between(
    spark: SparkSession,
    folder: str,
    start: datetime = datetime(2025, 3, 1, 8),
    end: datetime = datetime(2025, 9, 1, 8),
) -> DataFrame:
    """Return the events in a time range, numbered chronologically."""
    return timeline.between(read_events(spark, folder), start, end)


def event_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return all events, numbered chronologically."""
    return timeline.number_events_by_time(read_events(spark, folder))


def layer_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each layer's outages (consecutive failures) and their recovery times."""
    return health.find_outages(read_events(spark, folder))


def layer_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly run durations per layer, to detect slowdowns before they cause timeouts."""
    return health.summarize_monthly_durations(read_events(spark, folder))
