"""Date and time helpers. All timestamps are naive UTC, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from lakeward.functions.columns import as_column

TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)

# Valid dates span two centuries, so any table with one row per day has at most 73,049 rows.
FIRST_DAY, LAST_DAY = "1900-01-01", "2099-12-31"
_DATE_PATTERN = r"\A(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}\z"
_LABEL_FORMAT = "%Y%m%dT%H%M%S_%f"


def parse_date(column: Column | str) -> Column:
    """Parse a strict yyyy-MM-dd string, returning null if it is invalid or outside 1900-2099."""
    column = as_column(column)
    return F.when(column.rlike(_DATE_PATTERN), column.try_cast("date"))


def parse_date_column(df: DataFrame, name: str) -> Column:
    """Convert a string, date or timestamp column to a date, validated as in `parse_date`."""
    if not isinstance(df.schema[name].dataType, TEMPORAL_TYPES):
        return parse_date(as_column(name).cast("string"))
    date_col = as_column(name).cast("date")
    return F.when(date_col.between(FIRST_DAY, LAST_DAY), date_col)


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def as_utc(time: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be UTC already."""
    return time.astimezone(timezone.utc).replace(tzinfo=None) if time.tzinfo else time


def utc_now() -> datetime:
    return as_utc(datetime.now(timezone.utc))


def moment_sql(time: datetime) -> str:
    """Format a datetime as a SQL TIMESTAMP_NTZ literal in UTC."""
    return f"TIMESTAMP_NTZ '{as_utc(time).isoformat(' ')}'"


def timestamp_literal(time: datetime) -> Column:
    """Return a timestamp literal that, unlike ``lit``, does not depend on the system time zone."""
    return F.expr(moment_sql(time))


def format_time_label(time: datetime) -> str:
    """Format a datetime as a filename-safe label that sorts chronologically."""
    return as_utc(time).strftime(_LABEL_FORMAT)


def parse_time_label(label: str) -> datetime:
    """Parse a label produced by `format_time_label`."""
    return datetime.strptime(label, _LABEL_FORMAT)
