"""Append-only audit log of user actions, stored as text."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeward.functions.columns import alias_expressions
from lakeward.functions.dates import as_utc, utc_now
from lakeward.operators.frames import literal_frame
from lakeward.sources.formats import TEXT
from lakeward.sources.tables import StoredTable

ENTRY_SCHEMA = "acted_at timestamp_ntz, user_name string, action_name string"


class AuditTrail:
    """An audit log with one ``timestamp | user | action`` line per entry."""

    def __init__(self, spark: SparkSession, path: str):
        self._lines = StoredTable(spark, path, TEXT)

    def record(self, user: str, action: str, timestamp: datetime | None = None) -> None:
        """Append one entry. The timestamp defaults to the current time."""
        entry = (as_utc(timestamp or utc_now()), user, action)
        self.append(literal_frame(self._lines.spark, [entry], ENTRY_SCHEMA))

    def append(self, entries_df: DataFrame) -> None:
        """Append entries that match `ENTRY_SCHEMA`.

        To prevent log injection, line breaks become spaces and pipes in user names become slashes.
        """
        timestamp_sql = "string(acted_at)"
        fields = [
            f"concat_ws('', {timestamp_sql}, substr('.000000', length({timestamp_sql}) - 18))",
            r"translate(coalesce(user_name, ''), '\r\n|', '  /')",
            r"translate(coalesce(action_name, ''), '\r\n', '  ')",
        ]
        self._lines.append(
            entries_df.selectExpr(f"concat_ws(' | ', {', '.join(fields)}) AS value")
        )

    def read(self) -> DataFrame:
        return parse_entries(self._lines.read(if_missing="value string"))


def parse_entries(lines_df: DataFrame) -> DataFrame:
    """Parse audit log lines from ``spark.read.text`` into a DataFrame of entries."""
    return lines_df.selectExpr("split(value, ' [|] ', 3) AS fields").selectExpr(
        "TRY_CAST(fields[0] AS timestamp_ntz) AS acted_at",
        "get(fields, 1) AS user_name",
        "get(fields, 2) AS action_name",
    )


def summarize_daily_activity(entries_df: DataFrame) -> DataFrame:
    """Return the entry count and first and last timestamps per day, user and action."""
    return entries_df.groupBy(
        *alias_expressions(audit_day="date(acted_at)"), "user_name", "action_name"
    ).agg(
        *alias_expressions(
            entries="count(*)", first_at="min(acted_at)", last_at="max(acted_at)"
        )
    )
