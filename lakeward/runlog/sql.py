"""DuckDB reference queries for the run log, used by tests to verify the Spark jobs."""

from lakeward.hospital.sql import count_where, percent

_TODAY = "DATE '2025-12-15'"

RUN_LOG_APPEND = """
    SELECT row_number() OVER (ORDER BY date_trunc('quarter', logged_at), event_id) AS log_id, *
    FROM run_log"""

RUN_SUMMARY = f"""
    SELECT count(*) AS total_runs, {count_where("status = 'failed'")} AS failed_runs,
        {count_where(f"logged_at::DATE = {_TODAY}")} AS runs_today,
        {percent(count_where("status = 'success'"), "count(*)")} AS success_rate
    FROM run_log"""

RUN_CALENDAR = f"""
    WITH days AS (
        SELECT unnest(generate_series(
            date_trunc('month', least(min(logged_at::DATE), {_TODAY})),
            last_day(greatest(max(logged_at::DATE), {_TODAY})), INTERVAL 1 DAY))::DATE AS run_day
        FROM run_log)
    SELECT run_day, count(event_id) AS run_count,
        CASE WHEN run_day > {_TODAY} THEN 'upcoming'
            WHEN run_day = {_TODAY} AND run_count = 0 THEN 'scheduled_today'
            WHEN run_count = 0 THEN 'none'
            WHEN bool_or(status = 'failed') THEN 'failed'
            WHEN run_day = {_TODAY} AND bool_or(status = 'running') THEN 'running'
            ELSE 'success' END AS status
    FROM days LEFT JOIN run_log ON logged_at::DATE = run_day GROUP BY run_day"""

RECENT_EVENTS = """
    SELECT row_number() OVER (ORDER BY logged_at DESC, event_id DESC) AS row_no, *
    FROM run_log QUALIFY row_no <= 50"""

EVENT_HISTORY = (
    "SELECT row_number() OVER (ORDER BY logged_at, event_id) AS row_no, * FROM run_log"
)

EVENTS_BETWEEN = f"""{EVENT_HISTORY}
    WHERE logged_at >= TIMESTAMP '2025-03-01 08:00:00'
        AND logged_at < TIMESTAMP '2025-09-01 08:00:00'"""

LAYER_OUTAGES = f"""
    WITH ordered AS (
        SELECT *, {count_where("status = 'success'")} OVER in_layer AS successes,
            lead(logged_at) OVER in_layer AS next_at, lead(status) OVER in_layer AS next_status
        FROM run_log WHERE status IN ('success', 'failed')
        WINDOW in_layer AS (PARTITION BY layer ORDER BY logged_at, event_id))
    SELECT layer, first(event_id ORDER BY logged_at, event_id) AS first_event_id,
        min(logged_at) AS started_at, max(logged_at) AS last_failed_at, count(*) AS failures,
        max(next_at) FILTER (next_status = 'success') AS recovered_at,
        date_diff('microsecond', started_at, recovered_at) / 1e6 AS recovery_seconds
    FROM ordered WHERE status = 'failed' GROUP BY layer, successes"""

LAYER_DURATIONS = """
    SELECT *, mean_seconds / nullif(lag(mean_seconds) OVER (
        PARTITION BY layer ORDER BY run_month), 0) AS slowdown
    FROM (SELECT layer, date_trunc('month', logged_at)::DATE AS run_month, count(*) AS timed_runs,
            avg(duration_seconds) AS mean_seconds, max(duration_seconds) AS max_seconds
        FROM run_log WHERE status = 'success' AND duration_seconds IS NOT NULL GROUP BY ALL)"""
