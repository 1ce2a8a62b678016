"""DuckDB reference query for the cleansing report, used in tests to validate the Spark job."""

from lakeward.hospital.sql import count_where, day, normalize_text_sql, union
from lakeward.hospital.tables import COLUMN_TYPES, DATE_STRING_COLUMNS, ENUM_VALUES

_NULL_PLACEHOLDERS = "'', 'NA', 'null', 'UNKNOWN', '0', '-'"


def cleanse_column_sql(table: str, column: str) -> str:
    if COLUMN_TYPES[table][column] != "string":
        return column
    trimmed = f"trim({column}, ' ')"
    if column in DATE_STRING_COLUMNS.get(table, ()):
        slash_to_iso = (
            rf"regexp_replace({trimmed}, '^(\d\d)/(\d\d)/(\d\d\d\d)$', '\3-\2-\1')"
        )
        compact_to_iso = (
            rf"regexp_replace({trimmed}, '^(\d\d\d\d)(\d\d)(\d\d)$', '\1-\2-\3')"
        )
        return f"coalesce({day(slash_to_iso)}, {day(compact_to_iso)})::VARCHAR"
    canonical_values = ENUM_VALUES.get(table, {}).get(column, ())
    cases = " ".join(
        f"WHEN {normalize_text_sql(column)} = '{value.lower()}' THEN '{value}'"
        for value in canonical_values
    )
    return (
        f"CASE {cases} WHEN {trimmed} NOT IN ({_NULL_PLACEHOLDERS}) THEN {trimmed} END"
    )


def _change_counts_sql(table: str) -> str:
    cleansed_columns = ", ".join(
        f"{cleanse_column_sql(table, name)} AS clean_{name}"
        for name in COLUMN_TYPES[table]
    )
    column_stats_sql = union(
        f"""SELECT '{table}' AS table_name, '{name}' AS column_name, *
        FROM (SELECT {count_where(f"{name} <> clean_{name}")} AS repaired_count,
                {count_where(f"{name} IS NOT NULL AND clean_{name} IS NULL")} AS nulled_count
            FROM compared),
            (SELECT count(*) AS row_count, {count_where(f"clean_{name} IS NULL")} AS null_count,
                count(DISTINCT clean_{name}) AS distinct_count FROM clean)"""
        for name, data_type in COLUMN_TYPES[table].items()
        if data_type == "string"
    )
    return f"""WITH compared AS MATERIALIZED (SELECT *, {cleansed_columns} FROM {table}),
        clean AS MATERIALIZED (SELECT DISTINCT received_at, COLUMNS('^clean_') FROM compared)
        FROM ({column_stats_sql})"""


CLEANSING_CHANGES = union(map(_change_counts_sql, COLUMN_TYPES))
