"""Foreign key discovery from column values, for tables without declared rules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from lakeward.functions.columns import alias_expressions, quoted
from lakeward.operators.cells import COLUMN_ID, COLUMN_NAMES, melt
from lakeward.operators.frames import Tables, materialize_summary
from lakeward.quality.rules import Rules, TableRules


def discover_foreign_keys(tables: Tables, max_orphan_percent: int = 5) -> DataFrame:
    """Find integer columns whose values nearly all match the ids of another table.

    A table's first column is its id and is never a foreign key candidate. ``coverage`` is the
    share of the parent's ids that the column references. Small integers match many tables by
    chance, so ``rank_no`` ranks a column's candidate parents by coverage.

    To avoid pairwise column joins, each value is grouped with the columns that contain it, a list
    bounded by the schema size, and counted towards the overlap of those column pairs.
    """

    def cell_sql(table: str, field: StructField) -> str | None:
        if not isinstance(field.dataType, IntegralType):
            return None
        return f"CAST({quoted(field.name)} AS bigint), {field.name == tables[table].columns[0]}"

    counts = melt(tables, "value bigint, is_id boolean", cell_sql).present().counted()
    columns_by_value = counts.values.groupBy("value").agg(
        *alias_expressions(
            holders=f"collect_list(struct({COLUMN_ID}, count))",
            parents=f"collect_list({COLUMN_ID}) FILTER (WHERE is_id)",
        )
    )
    # Also pair each column with itself to get its totals.
    overlaps = materialize_summary(
        columns_by_value.selectExpr("inline(holders)", "parents")
        .selectExpr(
            "*", f"explode(array_union(parents, array({COLUMN_ID}))) AS parent_id"
        )
        .groupBy(COLUMN_ID, "parent_id")
        .agg(*alias_expressions(cells="sum(count)", ids="count(*)"))
    )
    totals = counts.describe(overlaps.filter(f"{COLUMN_ID} = parent_id"), "inner")
    child_totals = totals.filter("column_no > 1").selectExpr(
        COLUMN_ID, *COLUMN_NAMES, "cells AS present_count"
    )
    parent_totals = totals.selectExpr(
        "parent_id", "table_name AS parent_table", "ids AS parent_ids"
    )
    coverage_window = Window.partitionBy(*COLUMN_NAMES).orderBy(
        F.desc("coverage"), "parent_table"
    )
    return (
        overlaps.join(F.broadcast(child_totals), COLUMN_ID)
        .join(F.broadcast(parent_totals), "parent_id")
        .selectExpr(
            *COLUMN_NAMES,
            "parent_table",
            "present_count",
            "present_count - cells AS orphan_count",
            "ids / parent_ids AS coverage",
        )
        .filter("parent_table != table_name")
        .filter(f"100 * orphan_count <= {max_orphan_percent} * present_count")
        .withColumn("rank_no", F.row_number().over(coverage_window))
    )


def propose_rules(
    tables: Tables, candidates: DataFrame, min_coverage: float = 0.1
) -> Rules:
    """Build rules with each first column as key and the top foreign keys that meet ``min_coverage``."""
    foreign_keys: dict[str, dict[str, str]] = {name: {} for name in tables}
    for row in sorted(
        candidates.filter(f"rank_no = 1 AND coverage >= {min_coverage}").collect()
    ):
        foreign_keys[row.table_name][row.column_name] = row.parent_table
    return Rules(
        {
            name: TableRules((tables[name].columns[0],), foreign_keys[name])
            for name in tables
        }
    )
