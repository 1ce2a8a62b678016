"""Lossless type inference and casting for tables that were read as strings.

Spark's built-in inference reads the phone number ``01012345678`` as a number and needs a second
pass over the file. Here a type is inferred only if all values in the column match that type's
canonical format. A single aggregation over the parsed strings checks this for all tables.
"""

from collections.abc import Mapping, Sequence
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from lakeward.functions.columns import quoted, sql_text
from lakeward.operators.cells import melt
from lakeward.operators.frames import Tables

Schema = StructType | str

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?"

_TYPE_PRECEDENCE = (
    "boolean",
    "int",
    "bigint",
    "double",
    "date",
    "timestamp_ntz",
    "timestamp",
)
_TYPE_BITS = {name: 1 << index for index, name in enumerate(_TYPE_PRECEDENCE)}

# Value patterns, most common first, mapped to the types that represent them losslessly.
_TYPES_BY_PATTERN = {
    "0|-?[1-9][0-9]{0,8}": ("int", "bigint", "double"),
    _DATE_PATTERN: ("date", "timestamp_ntz"),
    "(?i)true|false": ("boolean",),
    "-?[1-9][0-9]{9,14}": ("bigint", "double"),
    "-?[1-9][0-9]{15,18}": ("bigint",),
    r"-?(0|[1-9][0-9]{0,14})\.[0-9]{1,19}([eE][-+]?[0-9]{1,2})?": ("double",),
    f"{_DATE_PATTERN}{_TIME_PATTERN}": ("timestamp_ntz",),
    f"{_DATE_PATTERN}{_TIME_PATTERN}(Z|[-+][0-9]{{2}}:[0-9]{{2}})": ("timestamp",),
}


def cast_tables(
    raw_tables: Tables, schemas: Mapping[str, Schema] | None = None
) -> Tables:
    """Cast string columns to declared or inferred types. All-null columns default to string.

    ``schemas`` maps table names to full or partial schemas. Raises `ValueError` if a declared
    column is missing or a value cannot be cast to its declared type.
    """
    declared_types = {
        (name, field.name): field.dataType.simpleString()
        for name, schema in (schemas or {}).items()
        for field in (StructType.fromDDL(schema) if isinstance(schema, str) else schema)
        if name in raw_tables
    }
    if missing := [
        f"{table}.{c}"
        for table, c in declared_types
        if c not in raw_tables[table].columns
    ]:
        raise ValueError(f"Declared but not uploaded: {', '.join(missing)}")

    def build_cell_sql(table: str, field: StructField) -> str:
        value = quoted(field.name)
        target_type = declared_types.get((table, field.name))
        if target_type:
            return f"string(NULL), {value} IS NOT NULL AND TRY_CAST({value} AS {target_type}) IS NULL"
        return f"{value}, false"

    column_stats = melt(
        raw_tables, "value string, is_misfit boolean", build_cell_sql
    ).summarize(
        misfit_count="count_if(is_misfit)",
        fitting=f"bit_and({_compatible_types_sql()})",
    )
    column_types = {}
    for row in column_stats.collect():
        column_key = row.table_name, row.column_name
        if row.misfit_count:
            raise ValueError(
                f"{row.misfit_count} of {'.'.join(column_key)} are no {declared_types[column_key]}"
            )
        column_types[column_key] = next(
            (name for name in _TYPE_BITS if _TYPE_BITS[name] & (row.fitting or 0)),
            "string",
        )
    column_types |= declared_types

    def build_cast_sql(table: str, column: str) -> str:
        return (
            f"CAST({quoted(column)} AS {column_types.get((table, column), 'string')})"
        )

    return {
        name: df.selectExpr(*(build_cast_sql(name, c) for c in df.columns)).toDF(
            *df.columns
        )
        for name, df in raw_tables.items()
    }


def with_inferred_types(raw_df: DataFrame) -> DataFrame:
    """Apply `cast_tables` to all columns of a single DataFrame, regardless of their names."""
    if not raw_df.columns:
        return raw_df
    positional_df = raw_df.toDF(*(f"c{index}" for index in range(len(raw_df.columns))))
    return cast_tables({"table": positional_df})["table"].toDF(*raw_df.columns)


def _compatible_types_sql() -> str:
    """Return SQL for the `_TYPE_BITS` bitmask of types compatible with ``value`` (null if null)."""

    def build_when_clause(pattern: str, types: Sequence[str]) -> str:
        anchored_regex = sql_text(rf"\A(?:{pattern})\z")
        bitmask = sum(_TYPE_BITS[name] for name in types)
        return f"WHEN value RLIKE {anchored_regex} AND TRY_CAST(value AS {types[0]}) IS NOT NULL THEN {bitmask}"

    return f"CASE {' '.join(starmap(build_when_clause, _TYPES_BY_PATTERN.items()))} WHEN value IS NOT NULL THEN 0 END"
