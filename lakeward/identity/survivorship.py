"""Survivorship rules for merging a person's records into one golden record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakeward.functions.columns import (
    ARRIVAL_COLUMN,
    alias_expressions,
    quoted,
    sql_text,
)


def build_golden_records(clustered_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``master_id``, with each column's most recently received non-null value.

    Ties are broken by the highest id, which must be the first column. ``conflicts`` lists the
    columns whose values differ between records, for manual review.
    """
    order_key = f"struct({ARRIVAL_COLUMN}, {quoted(clustered_df.columns[0])})"
    exprs = {name: quoted(name) for name in columns}
    latest = {
        name: f"max_by({expr}, {order_key}) FILTER (WHERE {expr} IS NOT NULL)"
        for name, expr in exprs.items()
    }
    conflict_checks = (
        f"IF(min({expr}) < max({expr}), {sql_text(name)}, NULL)"
        for name, expr in exprs.items()
    )
    conflicts = f"concat_ws(',', {', '.join(conflict_checks)})"
    return clustered_df.groupBy("master_id").agg(
        *alias_expressions(record_count="count(*)", **latest, conflicts=conflicts)
    )
