"""The date dimension. It has at most one row per valid date, so it is always small."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.dates import date_key, parse_date_column


def extract_dates(df: DataFrame, *columns: str) -> DataFrame:
    """Parse each value in the columns into a ``day`` row, which is null for invalid dates."""
    return df.select(
        F.explode(F.array(*(parse_date_column(df, c) for c in columns))).alias("day")
    )


def build_date_dimension(dates_df: DataFrame) -> DataFrame:
    """Build one row per date, covering the full years from the earliest to the latest ``day``."""
    date_range_sql = (
        "sequence(trunc(min(day), 'year'), make_date(year(max(day)), 12, 31))"
    )
    all_dates_df = dates_df.selectExpr(f"{date_range_sql} AS days").selectExpr(
        "explode(days) AS day"
    )
    return all_dates_df.withColumn("date_key", date_key("day")).selectExpr(
        "date_key",
        "CAST(day AS timestamp_ntz) AS full_date",
        "year(day) AS year",
        "quarter(day) AS quarter",
        "month(day) AS month",
        "day(day) AS day",
    )


def with_date_key(df: DataFrame, calendar: DataFrame, column: str) -> DataFrame:
    """Add ``<column>_key`` from the date dimension, or null if the date has no match."""
    date_keys_df = calendar.selectExpr(
        "date(full_date) AS _day", f"date_key AS {column}_key"
    )
    parsed_df = df.withColumn("_day", parse_date_column(df, column))
    return parsed_df.join(F.broadcast(date_keys_df), "_day", "left").drop("_day")
