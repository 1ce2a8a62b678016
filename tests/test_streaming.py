"""Test streaming jobs, forcing a batch replay by failing between the writes and the checkpoint.

All names and addresses in these tests are synthetic.
"""

from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lakeward.privacy.keys import Key
from lakeward.privacy.policy import Policy, decrypt_columns
from lakeward.quality.rules import Rules
from lakeward.runlog.log import EVENT_SCHEMA
from lakeward.sources.tables import StoredTable
from lakeward.streaming.job import MicroBatchJob, read_file_stream
from lakeward.streaming.monitors import (
    CompletenessMonitor,
    OrphanMonitor,
    RunHealthMonitor,
    UniquenessMonitor,
)
from lakeward.streaming.tables import (
    VersionedDimensionJob,
    LatestRecordsJob,
    SecureLandingJob,
)
from lakeward.warehouse.scd import DimensionSpec
from tests.comparison import collect_sorted_rows

UPLOAD_SCHEMA = "id bigint, text string, received_at timestamp_ntz"
PERSON_SCHEMA = (
    "id bigint, name string, phone int, address string, received_at timestamp_ntz"
)
PERSON_DIMENSION = DimensionSpec(
    "people",
    "key",
    ("id",),
    ("name", "phone", "address"),
    ("name",),
    ("address",),
    ("phone",),
)
DAILY_TIMESTAMPS = [datetime(2024, 3, 8, 2, 30) + timedelta(days) for days in range(20)]


class FileStreamSource:
    def __init__(self, spark, frame, path, schema):
        path.mkdir()
        self._path = str(path)
        self._frame = frame
        self._schema = schema
        self.stream = read_file_stream(spark, self._path, schema)

    def deliver(self, *rows):
        self._frame(rows, self._schema).write.parquet(self._path, "append")


@pytest.fixture
def inbox(spark, frame, tmp_path):
    return lambda schema, name="inbox": FileStreamSource(
        spark, frame, tmp_path / name, schema
    )


def catch_up_with_replay(make_job):
    job = make_job()
    original_apply = job.apply

    def apply_then_fail(batch_df, label):
        original_apply(batch_df, label)
        raise InterruptedError("stopped for the test")

    job.apply = apply_then_fail
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job.catch_up()
    make_job().catch_up()


def run_job_on_batches(uploads, make_job, first_batch, second_batch):
    uploads.deliver(*first_batch)
    make_job().catch_up()
    uploads.deliver(*second_batch)
    catch_up_with_replay(make_job)
    return make_job()


def test_rows_are_encrypted_exactly_once_across_restarts(inbox, folder):
    uploads = inbox(UPLOAD_SCHEMA)
    key = Key.generate()
    for batch in (
        [(1, "secret", DAILY_TIMESTAMPS[0])],
        [],
        [(1, "secret", DAILY_TIMESTAMPS[0]), (None, None, DAILY_TIMESTAMPS[1])],
    ):
        uploads.deliver(*batch)
        job = SecureLandingJob(uploads.stream, folder, Policy(encrypted=("text",)), key)
        job.catch_up()
    assert (
        len(
            {
                None,
                "secret",
                *(text for (text,) in collect_sorted_rows(job.result(), "text")),
            }
        )
        == 4
    )
    decrypted_df = decrypt_columns(job.result(), ["text"], key)
    assert collect_sorted_rows(decrypted_df) == [
        (None, None, DAILY_TIMESTAMPS[1]),
        *[(1, "secret", DAILY_TIMESTAMPS[0])] * 2,
    ]


def test_only_newer_records_replace_existing_records(inbox, folder):
    uploads = inbox(UPLOAD_SCHEMA)
    job = run_job_on_batches(
        uploads,
        lambda: LatestRecordsJob(uploads.stream, folder),
        [
            (1, "kept", DAILY_TIMESTAMPS[5]),
            (2, "replaced", DAILY_TIMESTAMPS[5]),
            (3, "untouched", DAILY_TIMESTAMPS[5]),
        ],
        [
            (1, "late", DAILY_TIMESTAMPS[1]),
            (2, None, DAILY_TIMESTAMPS[6]),
            (None, "no id", DAILY_TIMESTAMPS[6]),
        ],
    )
    expected = [
        (1, "kept", DAILY_TIMESTAMPS[5]),
        (2, None, DAILY_TIMESTAMPS[6]),
        (3, "untouched", DAILY_TIMESTAMPS[5]),
    ]
    assert collect_sorted_rows(job.result()) == expected
    assert collect_sorted_rows(job.quarantine.read()) == [
        (None, "no id", DAILY_TIMESTAMPS[6])
    ]


def test_each_upload_in_batch_is_applied_as_separate_scd_load(inbox, folder):
    uploads = inbox(PERSON_SCHEMA)
    job = run_job_on_batches(
        uploads,
        lambda: VersionedDimensionJob(uploads.stream, folder, PERSON_DIMENSION),
        [
            (1, "Ash", 1, "Elm Row", DAILY_TIMESTAMPS[0]),
            (1, "Ash", 2, "Elm Row", DAILY_TIMESTAMPS[1]),
        ],
        [
            *[
                (1, "Ash", 3, None, DAILY_TIMESTAMPS[2]),
                (1, "Fir", 4, "Bay Row", DAILY_TIMESTAMPS[3]),
            ],
            *[
                (1, "Ash", 5, None, DAILY_TIMESTAMPS[4]),
                (1, "Ash", 6, "Elm Row", DAILY_TIMESTAMPS[5]),
            ],
            (1, "Ash", 7, "Late Row", DAILY_TIMESTAMPS[0]),
        ],
    )
    assert collect_sorted_rows(job.result()) == [
        (1, "Ash", 2, "Elm Row", DAILY_TIMESTAMPS[0], DAILY_TIMESTAMPS[2], False),
        (1, "Ash", 5, None, DAILY_TIMESTAMPS[2], DAILY_TIMESTAMPS[5], False),
        (1, "Ash", 6, "Elm Row", DAILY_TIMESTAMPS[5], None, True),
    ]
    expected_rejects = [
        (1, "Ash", 7, "Late Row", DAILY_TIMESTAMPS[0]),
        (1, "Fir", 4, "Bay Row", DAILY_TIMESTAMPS[3]),
    ]
    assert collect_sorted_rows(job.rejects.read()) == expected_rejects


def test_daily_completeness_is_aggregated_across_batches(inbox, folder):
    uploads = inbox(UPLOAD_SCHEMA)
    job = run_job_on_batches(
        uploads,
        lambda: CompletenessMonitor({"t": uploads.stream}, folder, Rules()),
        [(1, None, DAILY_TIMESTAMPS[0])],
        [*[(2, "", DAILY_TIMESTAMPS[0])] * 4, (3, "a", DAILY_TIMESTAMPS[1])],
    )
    assert collect_sorted_rows(job.result()) == [
        ("t", DAILY_TIMESTAMPS[0].date(), 1, 10, 0.1, "FAIL"),
        ("t", DAILY_TIMESTAMPS[1].date(), 0, 2, 0.0, "PASS"),
    ]


def test_late_events_update_metrics_for_their_event_date(inbox, folder):
    events = inbox(EVENT_SCHEMA)
    job = run_job_on_batches(
        events,
        lambda: RunHealthMonitor(events.stream, folder),
        [
            (1, "quality", "success", "", 4.0, DAILY_TIMESTAMPS[0]),
            (2, "quality", "running", "", None, DAILY_TIMESTAMPS[19]),
        ],
        [(3, "quality", "failed", None, 2.0, DAILY_TIMESTAMPS[0] - timedelta(hours=1))],
    )
    assert collect_sorted_rows(job.result()) == [
        (DAILY_TIMESTAMPS[0].date(), "quality", 2, 1, 1, 3.0, "success"),
        (DAILY_TIMESTAMPS[19].date(), "quality", 1, 0, 0, None, "running"),
    ]


def test_detects_duplicate_ids_across_batches(inbox, folder):
    uploads = inbox(UPLOAD_SCHEMA)
    job = run_job_on_batches(
        uploads,
        lambda: UniquenessMonitor(uploads.stream, folder),
        [
            (1, "a", DAILY_TIMESTAMPS[0]),
            (1, "b", DAILY_TIMESTAMPS[1]),
            (None, "c", DAILY_TIMESTAMPS[1]),
        ],
        [
            (2, "d", DAILY_TIMESTAMPS[1]),
            (1, "e", DAILY_TIMESTAMPS[19]),
            (None, "f", DAILY_TIMESTAMPS[19]),
        ],
    )
    assert [row[1:] for row in collect_sorted_rows(job.result())] == [
        (1, 1, 0),
        (3, 2, 1),
        (2, 0, 2),
    ]


def test_orphan_monitor_accepts_late_arriving_parents_until_deadline(inbox, folder):
    child_source = inbox("id bigint, ref bigint, received_at timestamp_ntz", "children")
    parent_source = inbox(UPLOAD_SCHEMA, "parent uploads")

    def make_job():
        return OrphanMonitor(
            child_source.stream, parent_source.stream, f"{folder}/job", "ref"
        )

    early_id, on_time_id, late_id, unmatched_id, null_ref_id, pending_id = range(6)
    child_source.deliver(
        *(
            (row_id, row_id, DAILY_TIMESTAMPS[1])
            for row_id in (early_id, on_time_id, late_id, unmatched_id)
        ),
        *[
            (null_ref_id, None, DAILY_TIMESTAMPS[1]),
            (pending_id, pending_id, DAILY_TIMESTAMPS[19]),
        ],
    )
    parent_source.deliver((early_id, "", DAILY_TIMESTAMPS[0]))
    job = make_job()
    job.catch_up()
    assert collect_sorted_rows(job.result(), "id") == [(null_ref_id,)]

    parent_source.deliver(
        (on_time_id, "", DAILY_TIMESTAMPS[8]),
        (late_id, "", DAILY_TIMESTAMPS[9]),
        (early_id, "again", DAILY_TIMESTAMPS[9]),
    )
    catch_up_with_replay(make_job)
    assert collect_sorted_rows(job.result(), "id", "deadline") == [
        (n, DAILY_TIMESTAMPS[8]) for n in (late_id, unmatched_id, null_ref_id)
    ]
    for _ in range(2):
        job.close()
    assert collect_sorted_rows(job.result(), "id") == [
        (late_id,),
        (unmatched_id,),
        (null_ref_id,),
        (pending_id,),
    ]


def orphan_monitor(uploads, home):
    child_df = uploads.selectExpr("id", "bigint(phone) AS ref", "received_at")
    return OrphanMonitor(child_df, uploads, home, "ref")


def dimension_feed(uploads, home):
    return VersionedDimensionJob(uploads, home, PERSON_DIMENSION)


MULTI_WRITE_JOBS = [LatestRecordsJob, dimension_feed, UniquenessMonitor, orphan_monitor]


def get_stored_tables(job):
    tables = (value for value in vars(job).values() if isinstance(value, StoredTable))
    return {Path(table.path).name: table for table in tables}


@pytest.mark.parametrize("make_job", MULTI_WRITE_JOBS)
def test_recovery_from_any_write_failure_matches_uninterrupted_run(
    inbox, folder, monkeypatch, make_job
):
    run_ids = count()
    original_writing = StoredTable.writing

    def run_scenario(failing_table=None):
        def inject_write_failure(table, *args, **kwargs):
            if Path(table.path).name == failing_table:
                return stopping_before_the_commit(
                    original_writing(table, *args, **kwargs)
                )
            return original_writing(table, *args, **kwargs)

        run_id = next(run_ids)
        uploads = inbox(PERSON_SCHEMA, f"inbox{run_id}")
        job = make_job(uploads.stream, f"{folder}/home{run_id}")
        uploads.deliver(
            (1, "Ash", 2, "Elm Row", DAILY_TIMESTAMPS[0]),
            (None, "Oak", 9, None, DAILY_TIMESTAMPS[0]),
        )
        job.catch_up()
        uploads.deliver(
            *[
                (1, "Ash", 1, "Bay Row", DAILY_TIMESTAMPS[2]),
                (1, "Fir", None, "Bay Row", DAILY_TIMESTAMPS[3]),
            ],
            *[
                (2, "Yew", 8, None, DAILY_TIMESTAMPS[4]),
                (None, "Oak", 7, None, DAILY_TIMESTAMPS[10]),
            ],
            (3, "Elm", 3, None, DAILY_TIMESTAMPS[12]),
        )
        if failing_table:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(StoredTable, "writing", inject_write_failure)
                job.catch_up()
        job.catch_up()
        return {
            name: collect_sorted_rows(table.read())
            for name, table in get_stored_tables(job).items()
        }

    baseline = run_scenario()
    assert len(baseline) > 1 and all(baseline.values())
    for name in baseline:
        assert run_scenario(failing_table=name) == baseline


@contextmanager
def stopping_before_the_commit(write):
    with write as folder:
        yield folder
        raise InterruptedError("stopped for the test")


@pytest.mark.parametrize("make_job", MULTI_WRITE_JOBS)
def test_small_batch_reads_only_matching_key_range_partition(
    inbox, folder, monkeypatch, make_job
):
    monkeypatch.setattr(MicroBatchJob, "ids_per_range", 100)
    uploads = inbox(PERSON_SCHEMA)
    input_files = []
    original_read = StoredTable.read
    job = make_job(uploads.stream, f"{folder}/home")
    uploads.deliver(
        *((n, "Ash", n, "Elm Row", DAILY_TIMESTAMPS[0]) for n in range(1000))
    )
    job.catch_up()

    def read_and_track_files(table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        input_files.extend(df.inputFiles() if table.ranges else [])
        return df

    monkeypatch.setattr(StoredTable, "read", read_and_track_files)
    uploads.deliver((512, "Ash", 534, "Bay Row", DAILY_TIMESTAMPS[1]))
    job.catch_up()
    assert len({path.name for path in Path(folder).glob("home/*/*/key_range=*")}) == 10
    assert {Path(path).parent.name for path in input_files} == {"key_range=5"}
