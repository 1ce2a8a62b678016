from datetime import date, datetime, timedelta

import pytest

from lakeward.operators.frames import literal_frame
from lakeward.parallel import run_concurrently
from lakeward.runlog import health
from lakeward.runlog.log import EVENT_SCHEMA, RunLog
from tests.comparison import collect_sorted_rows

START_TIME = datetime(2024, 2, 1)


def make_event(event_id, status, day_offset=0, layer="quality"):
    return (event_id, layer, status, None, None, START_TIME + timedelta(day_offset))


def test_reopened_log_continues_id_sequence_and_rejects_missing_fields(
    frame, spark, folder
):
    RunLog(spark, folder).append(
        frame([make_event(9, "success"), make_event(4, "failed")], EVENT_SCHEMA)
    )
    with pytest.raises(ValueError):
        RunLog(spark, folder).append(
            frame([make_event(1, "success"), make_event(2, None)], EVENT_SCHEMA)
        )
    with pytest.raises(ValueError):
        RunLog(spark, folder).record("", "success")
    RunLog(spark, folder).append(frame([make_event(1, "running")], EVENT_SCHEMA))
    assert collect_sorted_rows(RunLog(spark, folder).read(), "log_id", "event_id") == [
        (1, 4),
        (2, 9),
        (3, 1),
    ]


def test_concurrent_writers_get_unique_consecutive_ids(frame, spark, folder):
    batch_df = frame([make_event(1, "success"), make_event(2, "success")], EVENT_SCHEMA)
    run_concurrently(
        spark,
        *[lambda: RunLog(spark, folder).append(batch_df)] * 2,
        *[lambda: RunLog(spark, folder).record("quality", "success")] * 3,
    )
    assert collect_sorted_rows(RunLog(spark, folder).read(), "log_id") == [
        (n,) for n in range(1, 8)
    ]


def test_stale_lock_does_not_block_log_writes(spark, tmp_path):
    (tmp_path / "_turn-0-0").touch()
    log = RunLog(spark, str(tmp_path))
    log.patience_seconds = 0.1
    log.record("quality", "success")
    assert collect_sorted_rows(log.read(), "log_id") == [(1,)]


def test_logs_every_job_attempt(spark, folder):
    log = RunLog(spark, folder)
    divisors = [0, 2, 0, 0, 1]
    assert log.run("flaky", lambda: 8 // divisors.pop(0), retries=1) == 4
    with pytest.raises(ZeroDivisionError):
        log.run("broken", lambda: 8 // divisors.pop(0), retries=1)
    events = collect_sorted_rows(
        log.read(), "log_id", "layer", "status", "message", "duration_seconds"
    )
    expected_attempts = [
        ("flaky", "failed"),
        ("flaky", "success"),
        *[("broken", "failed")] * 2,
    ]
    assert [row[1:3] for row in events] == expected_attempts
    assert events[0][3].startswith("ZeroDivisionError") and all(
        row[4] >= 0 for row in events
    )


def test_calendar_distinguishes_past_current_and_future_dates(frame):
    events = [
        make_event(1, "running"),
        make_event(2, "success", 1),
        make_event(3, "failed", 1),
    ]
    events = frame(
        [*events, make_event(4, "running", 3), make_event(5, "failed", 40)],
        EVENT_SCHEMA,
    )

    def get_first_four_statuses(today):
        days = collect_sorted_rows(
            health.calendar(events, date(2024, 2, today), month=date(2024, 2, 20))
        )
        assert len(days) == 29
        return [status for _, _, status in days[:4]]

    assert get_first_four_statuses(today=3) == [
        "success",
        "failed",
        "scheduled_today",
        "upcoming",
    ]
    assert get_first_four_statuses(today=4) == ["success", "failed", "none", "running"]


def test_outage_is_not_split_at_block_boundaries(spark_at_scale):
    events = [
        make_event(n, "success" if n in (0, 180) else "failed", n) for n in range(200)
    ]
    outages_df = health.find_outages(
        literal_frame(spark_at_scale, events, EVENT_SCHEMA)
    )
    actual = collect_sorted_rows(
        outages_df, "first_event_id", "failures", "recovery_seconds"
    )
    assert actual == [(1, 179, 179 * 86_400.0), (181, 19, None)]
