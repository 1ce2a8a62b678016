"""DuckDB SQL fragments that each package's ``sql`` module uses to define its expected results."""

from collections.abc import Collection, Iterable

from lakeward.hospital.tables import COLUMN_TYPES, PRIMARY_KEYS, FOREIGN_KEYS

INTEGER_TYPES = ("int", "bigint")

ALL_FOREIGN_KEYS = [
    (table, column, parent)
    for table, foreign_keys in FOREIGN_KEYS.items()
    for column, parent in foreign_keys.items()
]


def columns(types: Collection[str] | None = None) -> list[tuple[str, str]]:
    """Return all (table, column) pairs, optionally filtered by data type."""
    return [
        (table, column)
        for table, column_types in COLUMN_TYPES.items()
        for column, data_type in column_types.items()
        if types is None or data_type in types
    ]


def union(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def newest(table: str, where: str = "true", source: str | None = None) -> str:
    """Build a subquery that selects the latest record for each non-null primary key."""
    order_by = ", ".join(
        f"{name} DESC NULLS LAST" for name in ["received_at", *COLUMN_TYPES[table]]
    )
    return f"""(
        SELECT * FROM {source or table} WHERE {PRIMARY_KEYS[table]} IS NOT NULL AND {where}
        QUALIFY row_number() OVER (PARTITION BY {PRIMARY_KEYS[table]} ORDER BY {order_by}) = 1)"""


def day(expr: str) -> str:
    pattern = "(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}"
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DATE) END)"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def rate(numerator: str = "error_count", denominator: str = "total") -> str:
    return f"coalesce((20000 * {numerator} + {denominator}) // nullif(2 * {denominator}, 0), 0) / 10000::DOUBLE"


def percent(numerator: str, denominator: str) -> str:
    tenths = f"coalesce((2000 * {numerator} + {denominator}) // nullif(2 * {denominator}, 0), 0)"
    return f"({tenths} * 0.1)::DECIMAL(4, 1)"


def mask(expr: str) -> str:
    return f"""(CASE WHEN length({expr}::VARCHAR) > 2 THEN left({expr}::VARCHAR, 2) || '****'
        WHEN {expr} IS NOT NULL THEN '****' END)"""


def normalize_text_sql(expr: str) -> str:
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return f"translate(trim({expr}, ' '), '{letters}', '{letters.lower()}')"


def label(expr: str) -> str:
    return f"coalesce(nullif({normalize_text_sql(expr)}, ''), 'unknown')"


def null_cells(names: Iterable[str]) -> str:
    """Build a SQL expression that counts the nulls in a row."""
    return "(" + " + ".join(f"({name} IS NULL)::INT" for name in names) + ")"


def null_columns(names: Iterable[str]) -> str:
    """Build a SQL expression that lists a row's null columns, comma-separated."""
    return (
        "concat_ws(',', "
        + ", ".join(f"if({n} IS NULL, '{n}', NULL)" for n in names)
        + ")"
    )
