"""Project multiple tables to a common schema so whole rows can be compared in a single shuffle."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import AtomicType, StructField

from lakeward.functions.columns import (
    ARRIVAL_COLUMN,
    content_fields,
    common_key_type,
    null_count_sql,
    quoted,
    sql_text,
)
from lakeward.operators.frames import Tables, union_all

CONTENT_HASH_COLUMNS = ("content_high", "content_low")


def common_id_type(tables: Tables) -> str:
    """Return a type that can represent the first column of every table."""
    return common_key_type(df.schema[0].dataType for df in tables.values())


def arrival_or_null_sql(df: DataFrame) -> str:
    """Return SQL for the arrival timestamp column, or a typed null if the table has none."""
    return (
        ARRIVAL_COLUMN
        if ARRIVAL_COLUMN in df.columns
        else f"CAST(NULL AS timestamp_ntz) AS {ARRIVAL_COLUMN}"
    )


def fingerprint(fields: Iterable[StructField]) -> list[str]:
    """Return SQL expressions that hash the fields into `CONTENT_HASH_COLUMNS`."""
    hash_inputs = ", ".join(map(_hash_input_sql, fields))
    return [
        f"xxhash64({seed}, {hash_inputs}) AS {column}"
        for seed, column in enumerate(CONTENT_HASH_COLUMNS)
    ]


def fingerprint_rows(tables: Tables) -> DataFrame:
    """Return ``table_name``, ``row_id``, content hash, ``null_cells`` and arrival time per row.

    `CONTENT_HASH_COLUMNS` hold a null-safe 128-bit fingerprint of all values except the arrival
    time. The hash replaces the row's content, so long strings are read in full but never shuffled.
    """
    row_id_type = common_id_type(tables)

    def fingerprint_table(name: str, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            f"{sql_text(name)} AS table_name",
            f"CAST({quoted(df.columns[0])} AS {row_id_type}) AS row_id",
            *fingerprint(content_fields(df)),
            f"{null_count_sql(df)} AS null_cells",
            arrival_or_null_sql(df),
        )

    return union_all(fingerprint_table(name, df) for name, df in tables.items())


def _hash_input_sql(field: StructField) -> str:
    # xxhash64 skips nulls, so hash an explicit null indicator as well.
    column = quoted(field.name)
    value = column if isinstance(field.dataType, AtomicType) else f"to_json({column})"
    return f"{value}, {column} IS NULL"
