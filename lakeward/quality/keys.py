"""Check that each key value matches exactly one row, using one scan per table and no joins."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from lakeward.functions.columns import common_key_type, quoted
from lakeward.operators.cells import COLUMN_NAMES, melt
from lakeward.operators.frames import Tables
from lakeward.quality.checks import FAIL, PASS


@dataclass(frozen=True)
class KeyColumn:
    """A primary key column or, if ``parent`` is set, a foreign key to that table's primary key."""

    table: str
    column: str
    parent: str | None = None
    may_be_null: bool = False


def check_keys(tables: Tables, keys: Sequence[KeyColumn]) -> DataFrame:
    """Return row, null, distinct, dangling and ambiguous counts and a status per key column.

    A value is dangling if it matches no row and ambiguous if it matches several. Either fails
    the column, as does a null in a non-nullable key. Failures are reported, not raised.
    """
    keys_by_column = {(key.table, key.column): key for key in keys}
    value_type = common_key_type(
        tables[key.table].schema[key.column].dataType for key in keys
    )

    def build_cell_sql(table: str, field: StructField) -> str | None:
        if not (key := keys_by_column.get((table, field.name))):
            return None
        value_sql = f"CAST({quoted(field.name)} AS {value_type})"
        target_table = key.parent or table
        return f"{value_sql}, {list(tables).index(target_table)}, {key.parent is None}, {key.may_be_null}"

    def with_match_count(counts_df: DataFrame) -> DataFrame:
        # The input is pre-aggregated, so even a frequent value has only one row per column here.
        match_count_sql = "sum(IF(is_own, count, 0)) OVER (PARTITION BY target, value)"
        return counts_df.selectExpr(
            "*", f"IF(value IS NULL, NULL, {match_count_sql}) AS rows_named"
        )

    aggregations = {
        "row_count": "sum(count)",
        "null_count": "sum(IF(value IS NULL, count, 0))",
        "distinct_count": "count(value)",
        "dangling_count": "sum(IF(rows_named = 0, count, 0))",
        "ambiguous_count": "sum(IF(rows_named > 1, count, 0))",
    }
    cells = melt(
        tables,
        f"value {value_type}, target int, is_own boolean, optional boolean",
        build_cell_sql,
    )
    return (
        cells.counted()
        .transform(with_match_count)
        .summarize(
            **aggregations, fails="bool_or(coalesce(rows_named != 1, NOT optional))"
        )
        .selectExpr(
            *COLUMN_NAMES, *aggregations, f"IF(fails, '{FAIL}', '{PASS}') AS status"
        )
    )
