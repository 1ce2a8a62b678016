"""Health metrics computed from run events. Events are not deduplicated."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.columns import alias_expressions
from lakeward.functions.ratios import percentage
from lakeward.operators.numbering import BLOCK, PLACE, range_partition_rows
from lakeward.runlog.log import FAILED, RUNNING, SUCCESS
from lakeward.runlog.timeline import TIME_ORDER


def _count_status_sql(status: str) -> str:
    return f"count_if(status = '{status}')"


def summarize(events: DataFrame, today: date) -> DataFrame:
    """Return one row with the total, failed and today's event counts and the success percentage."""
    counts = events.selectExpr(
        "count(*) AS total_runs",
        f"{_count_status_sql(FAILED)} AS failed_runs",
        f"count_if(date(logged_at) = DATE '{today}') AS runs_today",
        f"{_count_status_sql(SUCCESS)} AS successes",
    )
    success_rate = percentage("successes", "total_runs")
    return counts.withColumn("success_rate", success_rate).drop("successes")


def calendar(events: DataFrame, today: date, month: date | None = None) -> DataFrame:
    """Return the event count and status for each day of the month containing the date ``month``.

    If ``month`` is omitted, the range spans the first to the last month with an event or ``today``.
    """
    event_days = events.selectExpr("date(logged_at) AS run_day", "status")
    min_date = f"least(min(run_day), DATE '{today}')"
    max_date = f"greatest(max(run_day), DATE '{today}')"
    if month:
        min_date = max_date = f"DATE '{month}'"
        event_days = event_days.filter(
            f"run_day BETWEEN trunc({min_date}, 'month') AND last_day({max_date})"
        )
    date_spine = event_days.agg(
        *alias_expressions(
            days=f"sequence(trunc({min_date}, 'month'), last_day({max_date}))"
        )
    ).selectExpr("explode(days) AS run_day")
    daily_counts = event_days.groupBy("run_day").agg(
        *alias_expressions(
            run_count="count(*)",
            failed=_count_status_sql(FAILED),
            running=_count_status_sql(RUNNING),
        )
    )
    is_today = f"run_day = DATE '{today}'"
    status = f"""CASE
        WHEN run_day > DATE '{today}' THEN 'upcoming'
        WHEN run_count IS NULL THEN IF({is_today}, 'scheduled_today', 'none')
        WHEN failed > 0 THEN '{FAILED}'
        WHEN running > 0 AND {is_today} THEN '{RUNNING}'
        ELSE '{SUCCESS}' END"""
    return date_spine.join(daily_counts, "run_day", "left").selectExpr(
        "run_day", "coalesce(run_count, 0) AS run_count", f"{status} AS status"
    )


def summarize_daily_health(events: DataFrame) -> DataFrame:
    """Aggregate counts, mean duration and latest status per day and layer (batch or streaming)."""
    return events.groupBy(*alias_expressions(run_day="date(logged_at)"), "layer").agg(
        *alias_expressions(
            event_count="count(*)",
            success_count=_count_status_sql(SUCCESS),
            failed_count=_count_status_sql(FAILED),
            mean_seconds="avg(duration_seconds)",
            last_status=f"max_by(status, struct({', '.join(TIME_ORDER)}))",
        )
    )


def summarize_monthly_durations(events: DataFrame) -> DataFrame:
    """Aggregate successful run durations per layer and month, with the month-over-month ratio."""
    previous_mean = "lag(mean_seconds) OVER (PARTITION BY layer ORDER BY run_month)"
    return (
        events.filter(f"status = '{SUCCESS}' AND duration_seconds IS NOT NULL")
        .groupBy(
            "layer", *alias_expressions(run_month="trunc(date(logged_at), 'month')")
        )
        .agg(
            *alias_expressions(
                timed_runs="count(*)",
                mean_seconds="avg(duration_seconds)",
                max_seconds="max(duration_seconds)",
            )
        )
        .selectExpr("*", f"try_divide(mean_seconds, {previous_mean}) AS slowdown")
    )


def find_outages(events: DataFrame) -> DataFrame:
    """Return each layer's outages (consecutive failures) and their recovery times.

    There are few layers, so a window partitioned by layer would skew most of the log into a few
    tasks. Events are range-partitioned into evenly sized blocks instead. Failures with the same
    next success form one outage; only those at the end of a block need a lookup in later blocks.
    """
    completed = events.filter(F.col("status").isin(SUCCESS, FAILED))
    partitioned = range_partition_rows(
        completed.select("layer", *TIME_ORDER, "status"), ["layer", *TIME_ORDER]
    )
    sort_key = f"struct({', '.join(TIME_ORDER)})"
    first_success = f"min(IF(status = '{SUCCESS}', {sort_key}, NULL))"
    within_block_window = (
        f"PARTITION BY {BLOCK}, layer ORDER BY {PLACE} DESC ROWS UNBOUNDED PRECEDING"
    )
    later_blocks_window = f"PARTITION BY layer ORDER BY {BLOCK} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    next_success_by_block = (
        partitioned.groupBy(BLOCK, "layer")
        .agg(*alias_expressions(success=first_success))
        .selectExpr(
            BLOCK, "layer", f"min(success) OVER ({later_blocks_window}) AS beyond_block"
        )
    )
    downtime = "CAST(recovery.logged_at - first.logged_at AS decimal(20, 6))"
    return (
        partitioned.selectExpr(
            "*", f"{first_success} OVER ({within_block_window}) AS within_block"
        )
        .filter(f"status = '{FAILED}'")
        .join(next_success_by_block, [BLOCK, "layer"])
        .groupBy(
            "layer", *alias_expressions(recovery="coalesce(within_block, beyond_block)")
        )
        .agg(
            *alias_expressions(
                first=f"min({sort_key})",
                last_failed_at="max(logged_at)",
                failures="count(*)",
            )
        )
        .selectExpr(
            "layer",
            "first.event_id AS first_event_id",
            "first.logged_at AS started_at",
            "last_failed_at",
            "failures",
            "recovery.logged_at AS recovered_at",
            f"double({downtime}) AS recovery_seconds",
        )
    )
