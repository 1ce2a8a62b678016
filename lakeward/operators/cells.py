"""Unpivot multiple tables into a single long-format table of cells.

With one row per cell, a statistic over every column of every table is a single aggregation: one
scan and one stage, with a plan that does not grow with the number of columns.
"""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, NumericType, StructField

from lakeward.functions.columns import content_fields, alias_expressions, quoted
from lakeward.operators.frames import (
    Tables,
    empty_frame,
    literal_frame,
    get_spark_session,
    union_all,
)

COLUMN_ID = "column_id"
COLUMN_NAMES = ("table_name", "column_name")

ColumnPredicate = Callable[[str, str], bool]
"""A predicate on a table name and a column name."""

CellSql = Callable[[str, StructField], str | None]
"""Maps a table name and a field to the SQL for a cell's fields, or None to skip the column."""


@dataclass(frozen=True)
class Cells:
    """Unpivoted ``values`` (one row per cell) and their column ``catalog``, joined on `COLUMN_ID`."""

    catalog: DataFrame
    values: DataFrame

    def per_column(self, *columns: Column, **aggregates: str) -> DataFrame:
        """Aggregate cells by source column. Columns with no cells are omitted."""
        return self.values.groupBy(COLUMN_ID).agg(
            *columns, *alias_expressions(**aggregates)
        )

    def with_figures(self, stats_df: DataFrame) -> "Cells":
        """Join per-column statistics to the cells. The statistics are small, so broadcast them."""
        return Cells(self.catalog, self.values.join(F.broadcast(stats_df), COLUMN_ID))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Cells":
        return Cells(self.catalog, func(self.values))

    def present(self) -> "Cells":
        """Return the cells whose ``value`` is not null."""
        return Cells(self.catalog, self.values.filter("value IS NOT NULL"))

    def counted(self) -> "Cells":
        """Return one row per distinct value in each column, with its ``count``."""
        return Cells(self.catalog, self.values.groupBy(*self.values.columns).count())

    def describe(self, stats_df: DataFrame, how: str = "left") -> DataFrame:
        """Join the catalog to the statistics. By default, columns without statistics get nulls."""
        return self.catalog.join(stats_df, COLUMN_ID, how)

    def summarize(self, *columns: Column, **aggregates: str) -> DataFrame:
        """Return metadata and aggregates per column. ``*_count`` is 0 for columns with no cells."""
        stats_df = self.per_column(*columns, **aggregates)
        count_columns = [name for name in stats_df.columns if name.endswith("_count")]
        return self.describe(stats_df).fillna(0, count_columns)


def melt(tables: Tables, schema: str, cell_sql: CellSql) -> Cells:
    """Unpivot the tables' content columns into cells with the fields of ``schema``."""
    entries = []
    for name, table in tables.items():
        fields = content_fields(table)
        for position, field in enumerate(fields, start=1):
            if (sql := cell_sql(name, field)) is not None:
                data_type = field.dataType.simpleString()
                entries.append(
                    (sql, (name, field.name, position, len(fields), data_type))
                )
    metadata_schema = (
        "column_name string, column_no int, column_count int, data_type string"
    )
    return _stack(tables, entries, schema, metadata_schema)


def melt_pairs(tables: Tables, data_type: str, cell_sql: CellSql) -> Cells:
    """Like `melt`, but unpivot each pair of columns within a table.

    Produces a cell with the values ``a`` and ``b`` for every row in which both are non-null.
    """
    entries = []
    for name, table in tables.items():
        exprs = {
            f.name: sql for f in content_fields(table) if (sql := cell_sql(name, f))
        }
        entries += [
            (f"{exprs[a]}, {exprs[b]}", (name, a, b)) for a, b in combinations(exprs, 2)
        ]
    schema = f"a {data_type}, b {data_type}"
    pairs = _stack(tables, entries, schema, "column_a string, column_b string")
    return pairs.transform(lambda df: df.dropna())


def _stack(
    tables: Tables, entries: list[tuple[str, tuple]], schema: str, metadata_schema: str
) -> Cells:
    """Assign ids to (cell SQL, catalog row) entries and unpivot. Rows start with the table name."""
    spark = get_spark_session(tables)
    exprs_by_table = defaultdict(list)
    for column_id, (sql, (name, *_)) in enumerate(entries):
        exprs_by_table[name].append(f"{column_id}, {sql}")
    value_dfs = [empty_frame(spark, f"{COLUMN_ID} int, {schema}")] + [
        tables[name].selectExpr(f"stack({len(exprs)}, {', '.join(exprs)})")
        for name, exprs in exprs_by_table.items()
    ]
    catalog_rows = [(column_id, *row) for column_id, (_, row) in enumerate(entries)]
    catalog_schema = f"{COLUMN_ID} int, table_name string, {metadata_schema}"
    return Cells(
        literal_frame(spark, catalog_rows, catalog_schema), union_all(value_dfs)
    )


def melt_as_text(tables: Tables) -> Cells:
    """Unpivot the tables, casting every ``value`` to string."""
    return melt(
        tables, "value string", lambda _, field: f"CAST({quoted(field.name)} AS string)"
    )


def any_column(table: str, column: str) -> bool:
    return True


def common_numeric_type(tables: Tables, include: ColumnPredicate = any_column) -> str:
    """Return double if any included column is fractional, otherwise bigint, which is exact."""
    fields = (
        f
        for name, table in tables.items()
        for f in table.schema
        if include(name, f.name)
    )
    return (
        "double"
        if any(isinstance(f.dataType, FractionalType) for f in fields)
        else "bigint"
    )


def numeric_cast_sql(field: StructField, target_type: str) -> str | None:
    """Return SQL to cast a field, or None if it is not numeric. NaN and infinities become null."""
    if not isinstance(field.dataType, NumericType):
        return None
    cast_sql = f"CAST({quoted(field.name)} AS {target_type})"
    if isinstance(field.dataType, FractionalType):
        return f"IF(abs({cast_sql}) < double('inf'), {cast_sql}, NULL)"
    return cast_sql


def melt_numeric(tables: Tables) -> Cells:
    """Unpivot numeric columns, casting ``value`` to the `common_numeric_type` and dropping nulls."""
    target_type = common_numeric_type(tables)
    return melt(
        tables,
        f"value {target_type}",
        lambda _, field: numeric_cast_sql(field, target_type),
    ).present()
