"""Moments and correlations of numeric columns.

Doubles cannot distinguish adjacent large 64-bit IDs. To preserve precision, an offset (``anchor``)
is subtracted from each value before casting to double. The offset is the point in the column's
range closest to zero, so the subtraction is exact and cannot overflow.
"""

from pyspark.sql import DataFrame

from lakeward.operators.cells import (
    COLUMN_ID,
    COLUMN_NAMES,
    numeric_cast_sql,
    melt_pairs,
    common_numeric_type,
    melt_numeric,
)
from lakeward.operators.frames import Tables

_DECIMAL_PLACES = 6


def _centering_offset_sql(column: str) -> str:
    return f"greatest(min({column}), least(max({column}), 0))"


def describe_numeric_columns(tables: Tables) -> DataFrame:
    """Return one row per numeric column with its counts, sum, range, moments, minimum and maximum.

    Variance and standard deviation are sample statistics. Skewness and excess kurtosis are
    population statistics, and are null for constant columns. Integer sums and ranges are exact.
    """
    widened_type = (
        "decimal(38, 0)" if common_numeric_type(tables) == "bigint" else "double"
    )
    centered_sql = "double(value - anchor)"
    non_constant_sql = "min(value) < max(value)"
    aggregations = {
        "value_count": "count(*)",
        "zero_count": "count_if(value = 0)",
        "negative_count": "count_if(value < 0)",
        "sum_value": f"sum(CAST(value AS {widened_type}))",
        "mean_value": f"min(anchor) + avg({centered_sql})",
        "range_value": f"CAST(max(value) AS {widened_type}) - CAST(min(value) AS {widened_type})",
        "variance_value": f"var_samp({centered_sql})",
        "stddev_value": f"sqrt(var_samp({centered_sql}))",
        "skewness": f"IF({non_constant_sql}, round(skewness({centered_sql}), {_DECIMAL_PLACES}), NULL)",
        "kurtosis": f"IF({non_constant_sql}, round(kurtosis({centered_sql}), {_DECIMAL_PLACES}), NULL)",
        "min_value": "min(value)",
        "max_value": "max(value)",
    }
    cells = melt_numeric(tables)
    cells_with_offsets = cells.with_figures(
        cells.per_column(anchor=_centering_offset_sql("value"))
    )
    return cells_with_offsets.summarize(**aggregations).selectExpr(
        *COLUMN_NAMES, *aggregations
    )


def compute_correlations(tables: Tables) -> DataFrame:
    """Compute the Pearson correlation for each pair of numeric columns within a table.

    Only rows with both values are used. The result is null if either column is constant in them.
    """
    value_type = common_numeric_type(tables)
    pairs = melt_pairs(
        tables, value_type, lambda _, field: numeric_cast_sql(field, value_type)
    )
    pairs_with_offsets = pairs.with_figures(
        pairs.per_column(
            anchor_a=_centering_offset_sql("a"), anchor_b=_centering_offset_sql("b")
        )
    )
    x = "double(a - anchor_a)"
    y = "double(b - anchor_b)"
    pearson_sql = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return pairs_with_offsets.summarize(
        pair_count="count(*)",
        coefficient=f"IF(min(a) < max(a) AND min(b) < max(b), round({pearson_sql}, {_DECIMAL_PLACES}), NULL)",
    ).drop(COLUMN_ID)
