"""Value-level quality checks: validity, consistency, accuracy and timeliness."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.functions.columns import (
    ARRIVAL_COLUMN,
    as_column,
    alias_expressions,
    quoted,
)
from lakeward.functions.dates import parse_date_column
from lakeward.functions.ratios import error_rate
from lakeward.functions.text import normalize_text
from lakeward.operators.cells import COLUMN_NAMES, melt
from lakeward.operators.frames import Tables, union_all
from lakeward.operators.joins import salted_lookup_join
from lakeward.operators.versions import newest_rows

ValidityPredicate = Callable[[Column], Column]

_RESULT_COLUMNS = ("error_count", "total", "error_rate")


def _count_errors(error_flags: Tables) -> DataFrame:
    """Count errors per flag column, where true is an error, false a pass and null not evaluated."""
    cells = melt(error_flags, "is_error boolean", lambda _, field: quoted(field.name))
    return (
        cells.summarize(
            error_count="count_if(is_error)", judged_count="count(is_error)"
        )
        .withColumnRenamed("judged_count", "total")
        .withColumn("error_rate", error_rate())
    )


def count_invalid(
    tables: Tables, validity_rules: Mapping[str, Mapping[str, ValidityPredicate]]
) -> DataFrame:
    """Count the non-null values that fail their validity rule, per table and column."""

    def is_invalid(name: str, is_valid: ValidityPredicate) -> Column:
        value = as_column(name)
        return F.when(value.isNotNull(), ~is_valid(value)).alias(name)

    error_flags = {
        table: tables[table].select(*(is_invalid(*rule) for rule in rules.items()))
        for table, rules in validity_rules.items()
    }
    return _count_errors(error_flags).select(*COLUMN_NAMES, *_RESULT_COLUMNS)


@dataclass(frozen=True)
class RowConsistencyRule:
    """A consistency rule between two columns of the same row."""

    table: str
    columns: tuple[str, str]
    contradict: Callable[[Column, Column], Column]

    @property
    def tables(self) -> tuple[str, ...]:
        return (self.table,)

    def verdicts(self, latest_tables: Tables) -> DataFrame:
        """Return an ``is_error`` flag per row, null where the rule does not apply."""
        first, second = map(as_column, self.columns)
        is_error = F.when(
            first.isNotNull() & second.isNotNull(), self.contradict(first, second)
        )
        return latest_tables[self.table].select(is_error.alias("is_error"))


@dataclass(frozen=True)
class ParentConsistencyRule:
    """A rule that a column must match between a child row and the parent row it references."""

    table: str
    reference: str
    parent: str
    column: str

    @property
    def tables(self) -> tuple[str, ...]:
        return (self.table, self.parent)

    def verdicts(self, latest_tables: Tables) -> DataFrame:
        """Return an ``is_error`` flag per matched row, null where the rule does not apply."""
        parent_df = latest_tables[self.parent]
        column = quoted(self.column)
        fk_column = quoted(self.reference)
        child_values = latest_tables[self.table].selectExpr(
            f"{fk_column} AS id", f"{column} AS a"
        )
        parent_values = parent_df.selectExpr(
            f"{quoted(parent_df.columns[0])} AS id", f"{column} AS b"
        )
        return salted_lookup_join(
            child_values, parent_values, ["id"], "inner"
        ).selectExpr("a != b AS is_error")


def count_inconsistent(
    tables: Tables, rules: Mapping[str, RowConsistencyRule | ParentConsistencyRule]
) -> DataFrame:
    """Count violations of each named rule among the latest rows where both values are non-null."""
    required_tables = {name for rule in rules.values() for name in rule.tables}
    latest_tables = {name: newest_rows(tables[name]) for name in required_tables}
    error_flags = {name: rule.verdicts(latest_tables) for name, rule in rules.items()}
    return _count_errors(error_flags).selectExpr(
        "table_name AS rule_name", *_RESULT_COLUMNS
    )


def count_inaccurate(
    df: DataFrame, reference_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Count each column's mismatches against a trusted reference table with one row per key.

    Only values that are non-null on both sides are compared. ``cosmetic_count`` counts the
    mismatches that differ only in case or leading and trailing spaces.
    """
    expected_df = reference_df.select(key, F.struct(*columns).alias("_trusted"))
    joined = salted_lookup_join(df.select(key, *columns), expected_df, [key], "inner")
    pair_exprs = {
        name: f"CAST({quoted(name)} AS string), CAST(_trusted.{quoted(name)} AS string)"
        for name in columns
    }
    cells = melt(
        {"": joined},
        "found string, wanted string",
        lambda _, field: pair_exprs.get(field.name),
    )
    is_cosmetic = F.expr("found != wanted") & (
        normalize_text("found") == normalize_text("wanted")
    )
    counts = cells.summarize(
        F.count_if(is_cosmetic).alias("cosmetic_count"),
        error_count="count_if(found != wanted)",
        judged_count="count(found = wanted)",
    )
    return counts.selectExpr(
        "column_name", "error_count", "cosmetic_count", "judged_count AS total"
    ).withColumn("error_rate", error_rate())


def count_late_arrivals(
    tables: Tables, event_date_columns: Mapping[str, str], allowed_lag_days: int
) -> DataFrame:
    """Return the late-arrival count and lag stats of the latest rows, per table and event month."""

    def select_dates(name: str, column: str) -> DataFrame:
        latest_df = newest_rows(tables[name], column, ARRIVAL_COLUMN)
        return latest_df.select(
            F.lit(name).alias("table_name"),
            parse_date_column(latest_df, column),
            ARRIVAL_COLUMN,
        )

    dates_df = union_all(
        select_dates(*item) for item in event_date_columns.items()
    ).toDF("table_name", "day", "came")
    return (
        dates_df.selectExpr(
            "table_name",
            "trunc(day, 'month') AS event_month",
            "datediff(CAST(came AS date), day) AS lag",
        )
        .groupBy("table_name", "event_month")
        .agg(
            *alias_expressions(
                error_count=f"count_if(lag > {allowed_lag_days})",
                total="count(lag)",
                mean_lag_days="avg(lag)",
                max_lag_days="max(lag)",
            )
        )
        .filter("total > 0")
        .withColumn("error_rate", error_rate())
        .select(
            "table_name",
            "event_month",
            *_RESULT_COLUMNS,
            "mean_lag_days",
            "max_lag_days",
        )
    )
