"""Row-level profiling. Rows are duplicates if they match on every column except arrival time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.columns import (
    ARRIVAL_COLUMN,
    content_columns,
    alias_expressions,
    null_columns_sql,
    quoted,
    sql_text,
)
from lakeward.operators.cells import COLUMN_NAMES, melt
from lakeward.operators.deliveries import CONTENT_HASH_COLUMNS, fingerprint_rows
from lakeward.operators.frames import Tables, union_all


def _group_identical_rows(tables: Tables) -> DataFrame:
    arrival_aggs = {
        "first_received_at": f"min({ARRIVAL_COLUMN})",
        "last_received_at": f"max({ARRIVAL_COLUMN})",
    }
    grouped = fingerprint_rows(tables).groupBy(
        "table_name", "row_id", *CONTENT_HASH_COLUMNS, "null_cells"
    )
    return grouped.agg(*alias_expressions(copies="count(*)", **arrival_aggs))


def find_duplicates(tables: Tables) -> DataFrame:
    """Return one row per duplicate group with its id, row count and first and last arrival time."""
    return (
        _group_identical_rows(tables)
        .filter("copies > 1")
        .drop(*CONTENT_HASH_COLUMNS, "null_cells")
    )


def summarize_tables(tables: Tables) -> DataFrame:
    """Return each table's shape and its counts of complete columns, complete rows and duplicates."""
    row_stats = (
        _group_identical_rows(tables)
        .groupBy("table_name")
        .agg(
            *alias_expressions(
                row_count="sum(copies)",
                complete_rows="sum(IF(null_cells = 0, copies, 0))",
                surplus_rows="sum(copies - 1)",
            )
        )
    )
    column_stats = (
        melt(
            tables, "is_null boolean", lambda _, field: f"{quoted(field.name)} IS NULL"
        )
        .summarize(null_count="count_if(is_null)")
        .groupBy("table_name", "column_count")
        .agg(*alias_expressions(columns_with_nulls="int(count_if(null_count > 0))"))
    )
    return (
        column_stats.join(row_stats, "table_name", "left")
        .fillna(0)
        .selectExpr(
            "table_name",
            "row_count",
            "column_count",
            "column_count - columns_with_nulls AS complete_columns",
            "columns_with_nulls",
            "complete_rows",
            "surplus_rows",
        )
    )


def count_missing_patterns(tables: Tables) -> DataFrame:
    """Return the row count and share for each combination of null columns in each table.

    Columns that are null together suggest a broken form or feed rather than random missingness.
    """
    patterns = union_all(
        df.selectExpr(
            f"{sql_text(name)} table_name", f"{null_columns_sql(df)} null_columns"
        )
        for name, df in tables.items()
    )
    counts = patterns.groupBy("table_name", "null_columns").agg(
        *alias_expressions(row_count="count(*)")
    )
    totals = counts.groupBy("table_name").agg(
        *alias_expressions(all_rows="sum(row_count)")
    )
    with_totals = counts.join(F.broadcast(totals), "table_name")
    return with_totals.selectExpr(*counts.columns, "row_count / all_rows AS share")


def compute_change_rates(tables: Tables) -> DataFrame:
    """For each non-id column, compute the count and share of repeated ids whose value changed.

    Null counts as a value. The result shows which dimension attributes are static and which need
    history tracking. Values are compared by hash, so each task shuffles one small row per id.
    """

    def flag_changes_by_id(df: DataFrame) -> DataFrame:
        id_column, *value_columns = map(quoted, content_columns(df))
        hashes = [f"xxhash64({column}, {column} IS NULL)" for column in value_columns]
        change_exprs = (
            F.expr(f"IF(count(*) > 1, min({h}) < max({h}), NULL)") for h in hashes
        )
        change_flags = (
            df.filter(f"{id_column} IS NOT NULL").groupBy(id_column).agg(*change_exprs)
        )
        return change_flags.toDF(*content_columns(df)).selectExpr(*value_columns)

    flags_by_table = {
        name: flag_changes_by_id(df)
        for name, df in tables.items()
        if len(content_columns(df)) > 1
    }
    agg_exprs = {
        "repeated_count": "count(changed)",
        "changed_count": "count_if(changed)",
    }
    counts = melt(
        flags_by_table, "changed boolean", lambda _, field: quoted(field.name)
    ).summarize(**agg_exprs)
    rate_expr = "try_divide(changed_count, repeated_count) AS change_rate"
    return counts.selectExpr(*COLUMN_NAMES, *agg_exprs, rate_expr)
