"""Helpers for column names, quoting and data types.

Operators that process every column of every table build their expressions as SQL strings: parsing
a string takes a single JVM call, whereas the equivalent chain of ``Column`` methods takes dozens.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructField

ARRIVAL_COLUMN = "received_at"
"""When the upload that brought a row was landed. It describes the delivery, not the record."""


def content_fields(df: DataFrame) -> list[StructField]:
    """Return the schema fields, excluding the arrival timestamp."""
    return [field for field in df.schema if field.name != ARRIVAL_COLUMN]


def content_columns(df: DataFrame) -> list[str]:
    return [field.name for field in content_fields(df)]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_columns(names: Iterable[str]) -> str:
    return ", ".join(map(quoted, names))


def sql_text(text: str) -> str:
    """Escape and quote a Python string as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def as_column(value: Column | str) -> Column:
    """Resolve a string as an exact top-level column name, or return a Column unchanged."""
    return F.expr(quoted(value)) if isinstance(value, str) else value


def alias_expressions(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, using each keyword as the alias."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def common_key_type(types: Iterable[DataType]) -> str:
    """Return a common key type whose equality matches string comparison.

    Integers are equal exactly when their strings are, so they use the cheaper numeric type.
    """
    return (
        "bigint"
        if all(isinstance(data_type, IntegralType) for data_type in types)
        else "string"
    )


def null_count_sql(df: DataFrame) -> str:
    """Build a SQL expression that counts the nulls in a row."""
    terms = [f"int({quoted(name)} IS NULL)" for name in content_columns(df)] or ["0"]
    # Sum pairwise: a chain over hundreds of columns would overflow the analyzer's stack.
    while len(terms) > 1:
        terms = [f"({' + '.join(terms[i : i + 2])})" for i in range(0, len(terms), 2)]
    return terms[0]


def null_columns_sql(df: DataFrame) -> str:
    """Build a SQL expression that lists a row's null columns, comma-separated in schema order."""
    exprs = (
        f"IF({quoted(c)} IS NULL, {sql_text(c)}, NULL)" for c in content_columns(df)
    )
    return f"concat_ws(',', {', '.join(exprs)})"
