"""Trim spaces, normalize null placeholders, dates and casing, and drop exact duplicates."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from lakeward.functions.columns import quoted, sql_text
from lakeward.operators.cells import COLUMN_ID, COLUMN_NAMES, melt
from lakeward.operators.frames import Tables
from lakeward.parallel import for_each_table
from lakeward.sources.zones import Zone

_YEAR = "(?:19|20)[0-9]{2}"
_TWO_DIGITS = "[0-9]{2}"

# Regex for each accepted date format, mapped to the 1-based offsets of its year, month and day.
_DATE_FORMATS = {
    f"{_YEAR}-{_TWO_DIGITS}-{_TWO_DIGITS}": (1, 6, 9),
    f"{_TWO_DIGITS}/{_TWO_DIGITS}/{_YEAR}": (7, 4, 1),
    f"{_YEAR}{_TWO_DIGITS}{_TWO_DIGITS}": (1, 5, 7),
}


@dataclass(frozen=True)
class Repairs:
    """Rules applied to every string column after trimming leading and trailing spaces.

    Attributes:
        fillers: Placeholder values that are replaced with null on an exact match.
        dates: Date columns by table. Valid dates in 1900-2099 formatted as yyyy-MM-dd,
            dd/MM/yyyy or yyyyMMdd are normalized to yyyy-MM-dd. Other values become null.
        spellings: Canonical values by table and column. They replace any value that differs
            only in ASCII case.
    """

    fillers: Collection[str] = ("", "NA", "null", "UNKNOWN", "0", "-")
    dates: Mapping[str, Collection[str]] = field(default_factory=dict)
    spellings: Mapping[str, Mapping[str, Sequence[str]]] = field(default_factory=dict)

    def sql(self, table: str, column: str) -> str:
        """Return an idempotent SQL expression that cleanses the column."""
        trimmed = cleansed = f"trim({quoted(column)})"
        if column in self.dates.get(table, ()):
            cleansed = _normalize_date_sql(trimmed)
        elif canonical_values := self.spellings.get(table, {}).get(column):
            cases = (
                f"WHEN {_ascii_lower_sql(value)} THEN {value}"
                for value in map(sql_text, canonical_values)
            )
            cleansed = (
                f"CASE {_ascii_lower_sql(trimmed)} {' '.join(cases)} ELSE {trimmed} END"
            )
        null_placeholders = ", ".join(["NULL", *map(sql_text, self.fillers)])
        return f"IF({trimmed} IN ({null_placeholders}), NULL, {cleansed})"


def cleanse_table(name: str, table: DataFrame, rules: Repairs) -> DataFrame:
    """Cleanse the table's string columns, then drop exact duplicate rows."""

    def build_column_expr(schema_field: StructField) -> str:
        return (
            rules.sql(name, schema_field.name)
            if _is_string_field(schema_field)
            else quoted(schema_field.name)
        )

    return (
        table.selectExpr(*map(build_column_expr, table.schema))
        .toDF(*table.columns)
        .distinct()
    )


def cleanse_tables(tables: Tables, rules: Repairs, clean_zone: Zone) -> DataFrame:
    """Run `cleanse_table` on each table, overwrite its clean copy, and report per string column.

    ``repaired_count`` and ``nulled_count`` count source values changed to another string or to null.
    ``row_count``, ``null_count`` and ``distinct_count`` describe the output column.
    """

    def cleanse_and_write(name: str) -> DataFrame:
        return clean_zone.replace(name, cleanse_table(name, tables[name], rules))

    def build_comparison_exprs(table: str, schema_field: StructField) -> str | None:
        return (
            f"{quoted(schema_field.name)}, {rules.sql(table, schema_field.name)}"
            if _is_string_field(schema_field)
            else None
        )

    cleansed_tables = for_each_table(clean_zone.spark, tables, cleanse_and_write)
    change_counts = melt(
        tables, "before string, after string", build_comparison_exprs
    ).summarize(
        repaired_count="count_if(before != after)",
        nulled_count="count(before) - count(after)",
    )
    string_values = melt(
        cleansed_tables,
        "value string",
        lambda _, f: quoted(f.name) if _is_string_field(f) else None,
    )
    column_stats = string_values.counted().per_column(
        row_count="sum(count)",
        null_count="sum(IF(value IS NULL, count, 0))",
        distinct_count="count(value)",
    )
    report = change_counts.join(column_stats, COLUMN_ID, "left").fillna(0)
    return report.select(
        *COLUMN_NAMES, "repaired_count", "nulled_count", *column_stats.columns[1:]
    )


def _is_string_field(schema_field: StructField) -> bool:
    return isinstance(schema_field.dataType, StringType)


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _normalize_date_sql(expr: str) -> str:
    def build_when_clause(pattern: str, offsets: Sequence[int]) -> str:
        parts = (
            f"substr({expr}, {start}, {length})"
            for start, length in zip(offsets, (4, 2, 2))
        )
        anchored_pattern = sql_text(rf"\A{pattern}\z")
        return f"WHEN {expr} RLIKE {anchored_pattern} THEN concat_ws('-', {', '.join(parts)})"

    cases = " ".join(
        build_when_clause(*date_format) for date_format in _DATE_FORMATS.items()
    )
    return f"string(TRY_CAST(CASE {cases} END AS date))"
