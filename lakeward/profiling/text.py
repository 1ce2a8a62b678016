"""Text column profiling: type inference, string statistics and date ranges."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType, StructField

from lakeward.functions.columns import quoted
from lakeward.functions.dates import TEMPORAL_TYPES, parse_date
from lakeward.functions.text import matches_pattern
from lakeward.operators.cells import COLUMN_NAMES, melt
from lakeward.operators.frames import Tables

MAX_CATEGORIES = 50

_DECLARED_KINDS = {
    "boolean": BooleanType,
    "numeric": NumericType,
    "temporal": TEMPORAL_TYPES,
}


def infer_column_types(tables: Tables) -> DataFrame:
    """Count each column's boolean, numeric and date values and infer its ``kind``.

    The kind is the first that matches all values: empty, boolean, numeric, temporal, categorical
    (at most `MAX_CATEGORIES` distinct values) or text.
    """

    def cell_sql(_: str, field: StructField) -> str:
        column = quoted(field.name)
        for kind, types in _DECLARED_KINDS.items():
            if isinstance(field.dataType, types):
                return f"IF({column} IS NULL, NULL, '{kind}'), string(NULL)"
        return f"IF({column} IS NULL, NULL, 'text'), string({column})"

    inferred_type = (
        F.when(matches_pattern("value", "(?i)true|false"), "boolean")
        .when(matches_pattern("value", r"[+-]?[0-9]+(\.[0-9]+)?"), "numeric")
        .when(parse_date("value").isNotNull(), "temporal")
        .otherwise(F.col("form"))
    )
    cells = melt(tables, "form string, value string", cell_sql).transform(
        lambda df: df.filter("form IS NOT NULL").withColumn("form", inferred_type)
    )
    # A theta sketch is exact up to its capacity, which is well above the category limit.
    sketch_expr = "theta_sketch_agg(IF(value IS NULL, NULL, xxhash64(value)), 8)"
    count_exprs = {
        "present_count": "count(*)",
        "boolean_count": "count_if(form = 'boolean')",
        "numeric_count": "count_if(form = 'numeric')",
        "date_count": "count_if(form = 'temporal')",
    }
    kind_expr = f"""CASE present_count
        WHEN 0 THEN 'empty'
        WHEN boolean_count THEN 'boolean'
        WHEN numeric_count THEN 'numeric'
        WHEN date_count THEN 'temporal'
        ELSE IF(variety <= {MAX_CATEGORIES}, 'categorical', 'text') END AS kind"""
    stats = cells.summarize(
        **count_exprs, variety=f"theta_sketch_estimate({sketch_expr})"
    )
    return stats.selectExpr(*COLUMN_NAMES, kind_expr, *count_exprs)


def describe_text_columns(tables: Tables) -> DataFrame:
    """Return empty, padded and non-ASCII counts, length stats and word count per string column."""

    def cell_sql(_: str, field: StructField) -> str | None:
        column = quoted(field.name)
        return (
            f"{column}, length({column})"
            if isinstance(field.dataType, StringType)
            else None
        )

    agg_exprs = {
        "present_count": "count(*)",
        "empty_count": "count_if(size = 0)",
        "padded_count": "count_if(startswith(value, ' ') OR endswith(value, ' '))",
        "non_ascii_count": "count_if(octet_length(value) > size)",
        "min_length": "min(size)",
        "mean_length": "avg(size)",
        "max_length": "max(size)",
        "word_count": r"sum(regexp_count(value, r'[^ \t\n\r]+'))",
    }
    cells = melt(tables, "value string, size int", cell_sql).present()
    return cells.summarize(**agg_exprs).selectExpr(*COLUMN_NAMES, *agg_exprs)


def describe_date_columns(
    tables: Tables, date_string_columns: Mapping[str, Collection[str]] | None = None
) -> DataFrame:
    """Return the date range and valid and invalid counts per temporal or date string column."""

    def cell_sql(table: str, field: StructField) -> str | None:
        column = quoted(field.name)
        if isinstance(field.dataType, TEMPORAL_TYPES):
            return f"date({column}), string(NULL)"
        is_date_string = field.name in (date_string_columns or {}).get(table, ())
        return f"date(NULL), string({column})" if is_date_string else None

    agg_exprs = {
        "valid_count": "count(day)",
        "invalid_count": "count_if(day IS NULL AND text IS NOT NULL)",
        "earliest": "min(day)",
        "latest": "max(day)",
        "span_days": "datediff(max(day), min(day))",
    }
    cells = melt(tables, "day date, text string", cell_sql).transform(
        lambda df: df.withColumn("day", F.coalesce("day", parse_date("text")))
    )
    return cells.summarize(**agg_exprs).selectExpr(*COLUMN_NAMES, *agg_exprs)
