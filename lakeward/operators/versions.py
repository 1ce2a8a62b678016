"""Select the latest or point-in-time version of a record across successive uploads."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.functions.columns import (
    ARRIVAL_COLUMN,
    content_columns,
    quoted,
    quote_columns,
)
from lakeward.functions.dates import moment_sql
from lakeward.operators.joins import salted_lookup_join


def filter_received_before(rows: DataFrame, cutoff: datetime) -> DataFrame:
    return rows.filter(f"{ARRIVAL_COLUMN} < {moment_sql(cutoff)}")


def filter_received_since(rows: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return the rows received at or after ``cutoff``, or all rows if it is None."""
    return rows.filter(f"{ARRIVAL_COLUMN} >= {moment_sql(cutoff)}") if cutoff else rows


def _ranking_struct_sql(
    rows: DataFrame, key: Sequence[str], output_columns: Sequence[str]
) -> str:
    """Return SQL for a struct that holds the output columns and sorts highest for the latest row.

    Columns after the last output column would only break ties between rows with identical
    output, so they are pruned to avoid reading and shuffling them.
    """
    sort_columns = [name for name in content_columns(rows) if name not in key]
    while sort_columns and sort_columns[-1] not in output_columns:
        sort_columns.pop()
    return f"struct({quote_columns([ARRIVAL_COLUMN, *sort_columns])})"


def newest_rows(rows: DataFrame, *columns: str, key: Sequence[str] = ()) -> DataFrame:
    """Return the latest row per non-null key, limited to the key and ``columns`` if any are given.

    The key defaults to the first column. Rows are ranked by arrival time; ties go to the greatest
    values in the other columns from left to right, nulls lowest. Partial aggregation reduces the
    duplicates of a key to one row per task before the shuffle.
    """
    key = list(key or rows.columns[:1])
    output_columns = list(dict.fromkeys([*key, *columns])) if columns else rows.columns
    keyed_df = rows.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in key))
    latest_struct = F.expr(
        f"max({_ranking_struct_sql(rows, key, output_columns)}) AS _newest"
    )
    select_exprs = [
        quoted(name) if name in key else f"_newest.{quoted(name)}"
        for name in output_columns
    ]
    return (
        keyed_df.groupBy(*map(quoted, key)).agg(latest_struct).selectExpr(*select_exprs)
    )


def get_distinct_ids(rows: DataFrame) -> DataFrame:
    """Return the distinct non-null values of the first column."""
    id_column = quoted(rows.columns[0])
    return rows.selectExpr(id_column).filter(f"{id_column} IS NOT NULL").distinct()


def with_version_as_of(
    rows: DataFrame,
    history_df: DataFrame,
    key: str,
    date_column: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add a ``version`` struct: the key's latest history row as of end of day on ``date_column``.

    The struct holds the arrival time and the given columns, and is null if nothing had arrived yet.
    Lookup dates and history are merged into a timeline with one row per key and day, so each key's
    window is bounded by the number of days, however many rows reference it.
    """
    join_keys = [key, date_column]
    versions_df = history_df.selectExpr(
        quoted(key),
        f"CAST({ARRIVAL_COLUMN} AS date) AS {quoted(date_column)}",
        f"{_ranking_struct_sql(history_df, [key], columns)} AS version",
    )
    running_window = (
        Window.partitionBy(key)
        .orderBy(date_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    timeline_df = (
        versions_df.unionByName(rows.select(*join_keys), allowMissingColumns=True)
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(F.max("version").alias("version"))
        .withColumn("version", F.last("version", ignorenulls=True).over(running_window))
    )
    return salted_lookup_join(rows, timeline_df, join_keys)
