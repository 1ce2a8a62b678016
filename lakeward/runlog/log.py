"""The persistent run log, which assigns sequential IDs to events."""

import time
from collections.abc import Callable
from contextlib import suppress
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from lakeward.functions.dates import utc_now
from lakeward.operators.frames import literal_frame
from lakeward.operators.numbering import number_rows
from lakeward.parallel import describe_error
from lakeward.sources import files
from lakeward.sources.formats import PARQUET
from lakeward.sources.tables import APPEND, StoredTable

SUCCESS = "success"
FAILED = "failed"
RUNNING = "running"

EVENT_TYPES = {
    "event_id": "bigint",
    "layer": "string",
    "status": "string",
    "message": "string",
    "duration_seconds": "double",
    "logged_at": "timestamp_ntz",
}
EVENT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in EVENT_TYPES.items()
)

_LOG_SCHEMA = f"log_id bigint, {EVENT_SCHEMA}"

T = TypeVar("T")


class _ConcurrentAppendError(Exception):
    """Raised when another job has appended since these entries were assigned their IDs."""


class RunLog:
    """An event log with a gapless ``log_id`` starting at 1, even with concurrent writers.

    The log is append-only.
    """

    patience_seconds = 60

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._table = StoredTable(spark, path)

    def read(self) -> DataFrame:
        return self._table.read(if_missing=_LOG_SCHEMA)

    def append(self, events: DataFrame) -> None:
        """Append events in ``event_id`` order. Reject the batch if any required field is null."""
        events = events.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in EVENT_TYPES.items()
            )
        )
        if not events.filter(
            "layer IS NULL OR status IS NULL OR logged_at IS NULL"
        ).isEmpty():
            raise ValueError("Every event needs a layer, a status and a time")
        self._add(partial(number_rows, events, ["event_id"], "log_id"))

    def record(
        self,
        layer: str,
        status: str,
        message: str | None = None,
        seconds: float | None = None,
    ) -> None:
        """Append a single event with the current timestamp."""
        if not layer or not status:
            raise ValueError("Every event needs a layer and a status")
        event = (layer, status, message, seconds, utc_now())
        self._add(
            lambda max_id: literal_frame(
                self.spark, [(max_id + 1,) * 2 + event], _LOG_SCHEMA
            )
        )

    def run(
        self,
        layer: str,
        job: Callable[[], T],
        retries: int = 0,
        describe: Callable[[T], str] = lambda _: "Finished",
    ) -> T:
        """Run a job and log the status, message and duration of each attempt."""
        start_time = time.monotonic()
        try:
            result = job()
        except Exception as error:
            self.record(
                layer, FAILED, describe_error(error), time.monotonic() - start_time
            )
            if not retries:
                raise
            return self.run(layer, job, retries - 1, describe)
        self.record(layer, SUCCESS, describe(result), time.monotonic() - start_time)
        return result

    def _add(self, build_entries: Callable[[int], DataFrame]) -> None:
        """Append entries after the highest ``log_id``, retrying with new IDs on write conflicts."""
        while True:
            lock_path = self._next_turn()
            entries = build_entries(self._table.highest("log_id"))
            with suppress(_ConcurrentAppendError), self._table.writing(
                APPEND, schema=entries.schema
            ) as folder:
                PARQUET.writer(entries).save(folder)
                if files.create_if_absent(self.spark, lock_path):
                    return
                files.remove_if_owned(self.spark, folder)
                raise _ConcurrentAppendError

    def _next_turn(self) -> str:
        """Return the path of the lock file that a writer must create to make the next commit.

        An existing lock means its holder is about to commit, so wait for it. After the timeout,
        treat the lock as stale and skip it.
        """
        deadline = time.monotonic() + self.patience_seconds
        while True:
            lock_prefix = f"_turn-{len(self._table.commits())}"
            lock_files = files.glob_paths(
                self.spark, self._table.path, f"{lock_prefix}-*"
            )
            if not lock_files or time.monotonic() > deadline:
                return f"{self._table.path}/{lock_prefix}-{len(lock_files)}"
            time.sleep(0.05)
