"""Submit independent Spark jobs concurrently so small tables do not leave the cluster idle."""

import warnings
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import Generic, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

T = TypeVar("T")


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run all jobs to completion and return their results in order, or raise the first error."""
    if len(jobs) == 1:
        return [jobs[0]()]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def for_each_table(
    spark: SparkSession, names: Iterable[str], job: Callable[[str], T]
) -> dict[str, T]:
    """Run ``job`` for every table name concurrently, propagating any failure."""
    names = list(names)
    return dict(
        zip(names, run_concurrently(spark, *(partial(job, name) for name in names)))
    )


class TablesFailed(RuntimeError):
    """Raised when a job fails for tables that the caller requires."""


class TableSkipped(UserWarning):
    """Warns that a job skipped a table, even if the caller only receives a DataFrame."""

    def __init__(self, table: str, error: str):
        super().__init__(f"Table {table} failed: {error}")
        self.table = table
        self.error = error


@dataclass(frozen=True)
class TableResults(Generic[T]):
    """A job's results for successful tables and error messages for failed ones."""

    done: dict[str, T]
    failed: dict[str, str]

    def require_all(self) -> dict[str, T]:
        """Return the results, or raise `TablesFailed` if any table failed."""
        if self.failed:
            raise TablesFailed(self._errors())
        return self.done

    def require_any(self) -> dict[str, T]:
        """Return the results, or raise `TablesFailed` if every table failed."""
        return self.done or self.require_all()

    def summary(self) -> str:
        """Return a one-line summary for the run log."""
        return f"Finished without {self._errors()}" if self.failed else "Finished"

    def _errors(self) -> str:
        return "; ".join(
            f"{name}: {error}" for name, error in sorted(self.failed.items())
        )


def try_each_table(
    spark: SparkSession, names: Iterable[str], job: Callable[[str], T]
) -> TableResults[T]:
    """Like `for_each_table`, but record and warn about failures while other tables continue."""
    failed: dict[str, str] = {}

    def try_job(name: str) -> T | None:
        try:
            return job(name)
        except Exception as error:
            failed[name] = describe_error(error)
            return None

    results = for_each_table(spark, names, try_job)
    for name, error in sorted(failed.items()):
        warnings.warn(TableSkipped(name, error), stacklevel=2)
    return TableResults(
        {name: results[name] for name in results if name not in failed}, failed
    )


def describe_error(error: BaseException) -> str:
    """Return the error's type and first line, without the JVM stack trace that Spark appends."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    first_line = message.strip().partition("\n")[0]
    return f"{type(error).__name__}: {first_line}"
