"""Helpers for creating, unioning and counting DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeward.functions.columns import alias_expressions

Tables = Mapping[str, DataFrame]


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small set of local rows, such as configuration.

    Converting through Arrow produces a relation whose size is known to the planner and that can
    be read without a Python worker.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Collect a small summary (a few rows per column or rule) so later plans can reuse it."""
    return literal_frame(
        summary_df.sparkSession, summary_df.collect(), summary_df.schema
    )


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return literal_frame(spark, [], schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by position, keeping the column names of the first."""
    return reduce(lambda acc, df: acc.union(df), dfs)


def get_spark_session(tables: Tables) -> SparkSession:
    if not tables:
        raise ValueError("At least one table is needed")
    return next(iter(tables.values())).sparkSession


def count_rows(**table_sets: Tables) -> DataFrame:
    """Return one row per ``table_name`` with its row count in each named set, or 0 if absent.

    All tables are counted in a single stage.
    """
    table_keys = [
        (kind, name) for kind, tables in table_sets.items() for name in tables
    ]
    tagged_df = union_all(
        table_sets[kind][name].selectExpr(f"{index} AS place")
        for index, (kind, name) in enumerate(table_keys)
    )
    catalog_df = literal_frame(
        tagged_df.sparkSession,
        [(index, *table_key) for index, table_key in enumerate(table_keys)],
        "place int, kind string, table_name string",
    )
    counts_df = catalog_df.join(tagged_df.groupBy("place").count(), "place", "left")
    total_exprs = {
        kind: f"sum(IF(kind = '{kind}', coalesce(count, 0), 0))" for kind in table_sets
    }
    return counts_df.groupBy("table_name").agg(*alias_expressions(**total_exprs))
