"""Value frequency and cardinality profiling. Values are compared exactly, as strings."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from lakeward.functions.columns import ARRIVAL_COLUMN, alias_expressions, quoted
from lakeward.operators.cells import (
    COLUMN_ID,
    COLUMN_NAMES,
    Cells,
    melt,
    melt_pairs,
    melt_as_text,
)
from lakeward.operators.frames import Tables
from lakeward.operators.joins import salted_lookup_join
from lakeward.sources.scratch import written

# 2 ** 15 registers give a HyperLogLog sketch a standard error of 0.6%.
_SKETCH_BITS = 15


def summarize_values(tables: Tables) -> DataFrame:
    """Return each column's row, null and distinct counts and its mode (lowest value on ties)."""
    return summarize_value_counts(melt_as_text(tables).counted())


def summarize_value_counts(counts: Cells, **extra_aggs: str) -> DataFrame:
    """Compute the `summarize_values` result from existing value counts, appending ``extra_aggs``."""
    return counts.summarize(
        row_count="sum(count)",
        null_count="sum(IF(value IS NULL, count, 0))",
        distinct_count="count(value)",
        top="min(struct(-count AS rarity, value)) FILTER (WHERE value IS NOT NULL)",
        **extra_aggs,
    ).selectExpr(
        *COLUMN_NAMES,
        "row_count",
        "row_count - null_count AS present_count",
        "null_count",
        "try_divide(null_count, row_count) AS null_rate",
        "distinct_count",
        "try_divide(distinct_count, row_count - null_count) AS distinct_share",
        "top.value AS top_value",
        "-top.rarity AS top_count",
        *extra_aggs,
    )


def get_most_frequent_values(tables: Tables, top_n: int = 10) -> DataFrame:
    """Return each column's most frequent non-null values and their shares (lowest first on ties)."""
    counts = melt_as_text(tables).present().counted()
    # Spark applies the limit per task before the shuffle, so no task receives all of a column's values.
    rank_expr = f"row_number() OVER (PARTITION BY {COLUMN_ID} ORDER BY count DESC, value) AS rank_no"
    top_values = counts.values.selectExpr("*", rank_expr).filter(f"rank_no <= {top_n}")
    totals = counts.summarize(present_count="sum(count)")
    return top_values.join(F.broadcast(totals), COLUMN_ID).selectExpr(
        *COLUMN_NAMES,
        "rank_no",
        "value AS value_text",
        "count AS value_count",
        "count / present_count AS share",
    )


def estimate_distinct(tables: Tables) -> DataFrame:
    """Estimate each column's distinct non-null count without shuffling the values."""

    def cell_sql(_: str, field: StructField) -> str:
        # Hash the values first because sketches ignore empty strings.
        column = quoted(field.name)
        return f"IF({column} IS NULL, NULL, xxhash64({column}))"

    stats = (
        melt(tables, "value bigint", cell_sql)
        .present()
        .summarize(
            present_count="count(*)",
            distinct_count=f"hll_sketch_estimate(hll_sketch_agg(value, {_SKETCH_BITS}))",
        )
    )
    estimate_expr = "least(distinct_count, present_count) AS distinct_estimate"
    return stats.selectExpr(*COLUMN_NAMES, "present_count", estimate_expr)


def compute_cramers_v(
    tables: Tables, categorical_columns: Mapping[str, Collection[str]]
) -> DataFrame:
    """Compute Cramer's V (0 to 1) for each pair of a table's ``categorical_columns``.

    Only rows where both columns are non-null are used. The result is null if either column is
    constant over those rows. Columns may have any cardinality.
    """

    def cell_sql(table: str, field: StructField) -> str | None:
        return (
            f"string({quoted(field.name)})"
            if field.name in categorical_columns[table]
            else None
        )

    def add_marginal_totals(counts: DataFrame) -> DataFrame:
        joined = counts = written(counts)
        for side in "ab":
            marginals = counts.groupBy(COLUMN_ID, side).agg(
                F.sum("count").alias(f"{side}_rows")
            )
            joined = salted_lookup_join(
                joined, marginals, [COLUMN_ID, side], keys_from=counts
            )
        return joined

    phi_squared = "greatest(sum(count / a_rows * count / b_rows) - 1, 0)"
    # Each value's cell shares sum to one, so these sums equal the distinct counts.
    degrees_of_freedom = "round(least(sum(count / a_rows), sum(count / b_rows))) - 1"
    selected_tables = {name: tables[name] for name in categorical_columns}
    crosstabs = (
        melt_pairs(selected_tables, "string", cell_sql)
        .counted()
        .transform(add_marginal_totals)
    )
    return crosstabs.summarize(
        pair_count="sum(count)",
        cramers_v=f"round(sqrt(try_divide({phi_squared}, {degrees_of_freedom})), 6)",
    ).drop(COLUMN_ID)


def compute_monthly_drift(
    tables: Tables, monitored_columns: Mapping[str, Collection[str]]
) -> DataFrame:
    """Compute the null rate and distribution drift per monitored column and arrival month.

    ``distance`` is the total variation distance from the whole table's distribution, treating null
    as a value. Positive and negative share differences cancel out, so summing the positive ones is
    enough, and those occur only for values present in the month.
    """

    def cell_sql(table: str, field: StructField) -> str | None:
        month_and_value = (
            f"trunc(date({ARRIVAL_COLUMN}), 'month'), string({quoted(field.name)})"
        )
        return month_and_value if field.name in monitored_columns[table] else None

    selected_tables = {name: tables[name] for name in monitored_columns}
    counts = melt(
        selected_tables, "upload_month date, value string", cell_sql
    ).counted()
    month_keys = [COLUMN_ID, "upload_month"]
    monthly_totals = (
        counts.values.groupBy(*month_keys)
        .agg(*alias_expressions(row_count="sum(count)"))
        .selectExpr("*", f"sum(row_count) OVER (PARTITION BY {COLUMN_ID}) AS all_rows")
    )
    drift_stats = (
        counts.values.selectExpr(
            "*", f"sum(count) OVER (PARTITION BY {COLUMN_ID}, value) AS usual"
        )
        .join(F.broadcast(monthly_totals), month_keys)
        .groupBy(*month_keys, "row_count")
        .agg(
            *alias_expressions(
                null_rate="sum(IF(value IS NULL, count, 0)) / row_count",
                distance="sum(greatest(count / row_count - usual / all_rows, 0))",
            )
        )
    )
    return counts.describe(drift_stats, "inner").selectExpr(
        *COLUMN_NAMES, *drift_stats.columns[1:]
    )
