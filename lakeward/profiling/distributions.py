"""Histograms and percentiles, computed without sorting, shuffling or materializing full columns."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from lakeward.functions.columns import alias_expressions, quoted
from lakeward.functions.dates import TEMPORAL_TYPES, parse_date_column
from lakeward.operators.cells import (
    COLUMN_ID,
    COLUMN_NAMES,
    Cells,
    numeric_cast_sql,
    melt,
    common_numeric_type,
    melt_numeric,
)
from lakeward.operators.frames import Tables, literal_frame

PERCENTILES = (5, 25, 50, 75, 95)

_SEARCH_BINS = 4096
# A KLL sketch of this size has a rank error below 0.1%.
_SKETCH_SIZE = 4096


def _bin_index_sql(num_bins: int, value_type: str) -> str:
    """Build SQL for the zero-based equal-width bin index of ``value`` between ``low`` and ``high``.

    Integers are binned exactly. The fallback formula is used only where the first would overflow.
    """
    if value_type == "double":
        index_sql = f"""floor({num_bins} * IF(high - low < double('inf'),
            (value - low) / (high - low), (value / 2 - low / 2) / (high / 2 - low / 2)))"""
    else:
        decimal_low_sql = "CAST(low AS decimal(20, 0))"
        index_sql = f"""IF(double(high) - double(low) < {2**62 // num_bins},
            {num_bins} * (value - low) DIV (high - low),
            {num_bins} * (value - {decimal_low_sql}) DIV (high - {decimal_low_sql}))"""
    return f"CAST(IF(low = high, 0, least({index_sql}, {num_bins - 1})) AS int)"


def compute_histograms(
    tables: Tables,
    date_string_columns: Mapping[str, Collection[str]] | None = None,
    num_bins: int = 20,
) -> DataFrame:
    """Compute an equal-width histogram for each numeric and temporal column, omitting empty bins.

    Dates are binned as days since 1970-01-01. ``date_string_columns`` lists each table's string
    columns to parse as dates.
    """
    value_type = common_numeric_type(tables)

    def value_sql(_: str, field: StructField) -> str | None:
        if isinstance(field.dataType, TEMPORAL_TYPES):
            return (
                f"CAST(unix_date(CAST({quoted(field.name)} AS date)) AS {value_type})"
            )
        return numeric_cast_sql(field, value_type)

    parsed_tables = dict(tables)
    for name in tables.keys() & (date_string_columns or {}).keys():
        parsed_dates = {
            column: parse_date_column(tables[name], column)
            for column in date_string_columns[name]
        }
        parsed_tables[name] = tables[name].withColumns(parsed_dates)
    cells = melt(parsed_tables, f"value {value_type}", value_sql).present()
    counts_df = (
        cells.with_figures(cells.per_column(low="min(value)", high="max(value)"))
        .values.groupBy(
            COLUMN_ID,
            "low",
            "high",
            *alias_expressions(bin=_bin_index_sql(num_bins, value_type)),
        )
        .count()
    )
    bin_width_sql = (
        f"coalesce(double(try_subtract(high, low)), double(high) - low) / {num_bins}"
    )
    return cells.describe(counts_df, "inner").selectExpr(
        *COLUMN_NAMES,
        "bin + 1 AS bin_no",
        f"low + bin * {bin_width_sql} AS bin_start",
        f"low + (bin + 1) * {bin_width_sql} AS bin_end",
        "count AS value_count",
    )


def compute_exact_percentiles(
    tables: Tables, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute ``value_count`` and linearly interpolated percentiles (``p05``, ...) per numeric column.

    Each target rank is bracketed by a value range. Every pass bins the values in each range and
    narrows it to the bin containing the rank, until a single value remains. The search converges
    in two passes for a range of 16 million integers, and in at most six for any integer range.
    """
    cells = melt_numeric(tables)
    scaled_rank_sql = "pct * (value_count - 1)"
    ranges_df = (
        cells.per_column(value_count="count(*)", low="min(value)", high="max(value)")
        .selectExpr("*", f"explode(array({', '.join(map(str, percentiles))})) AS pct")
        .selectExpr(
            "*",
            f"explode(array({scaled_rank_sql} DIV 100, ({scaled_rank_sql} + 99) DIV 100)) AS rank",
        )
    )
    while True:
        # Safe to collect: two rows per column and percentile, regardless of table size.
        range_rows = ranges_df.collect()
        ranges_df = literal_frame(ranges_df.sparkSession, range_rows, ranges_df.schema)
        unresolved_ranges = {
            (row[COLUMN_ID], row.low, row.high)
            for row in range_rows
            if row.low < row.high
        }
        if not unresolved_ranges:
            break
        ranges_df = _narrow_search_ranges(
            ranges_df, cells, unresolved_ranges, common_numeric_type(tables)
        )

    interpolation_sql = (
        f"min(low) + (double(max(low)) - min(low)) * ({scaled_rank_sql} % 100) / 100"
    )
    aggregations = {
        f"p{pct:02d}": f"max(IF(pct = {pct}, value, NULL))" for pct in percentiles
    }
    percentiles_df = (
        ranges_df.coalesce(1)
        .groupBy(COLUMN_ID, "value_count", "pct")
        .agg(*alias_expressions(value=interpolation_sql))
        .groupBy(COLUMN_ID, "value_count")
        .agg(*alias_expressions(**aggregations))
    )
    count_sql = "coalesce(value_count, 0) AS value_count"
    return cells.describe(percentiles_df).selectExpr(
        *COLUMN_NAMES, count_sql, *aggregations
    )


def _narrow_search_ranges(
    ranges_df: DataFrame, cells: Cells, unresolved_ranges: set[tuple], value_type: str
) -> DataFrame:
    """Run one pass of the percentile search. ``rank`` is zero-based within its range."""
    range_keys = [COLUMN_ID, "low", "high"]
    unresolved_df = literal_frame(
        ranges_df.sparkSession, unresolved_ranges, ranges_df.select(*range_keys).schema
    )
    window_sql = (
        f"PARTITION BY {', '.join(range_keys)} ORDER BY bin ROWS UNBOUNDED PRECEDING"
    )
    bins_df = (
        cells.with_figures(unresolved_df)
        .values.filter("value BETWEEN low AND high")
        .groupBy(
            *range_keys,
            *alias_expressions(bin=_bin_index_sql(_SEARCH_BINS, value_type)),
        )
        .agg(
            *alias_expressions(
                size="count(*)", bin_low="min(value)", bin_high="max(value)"
            )
        )
        .selectExpr("*", f"sum(size) OVER ({window_sql}) - size AS below")
    )
    narrowed_df = (
        bins_df.join(F.broadcast(ranges_df), range_keys)
        .filter("rank - below BETWEEN 0 AND size - 1")
        .selectExpr(
            COLUMN_ID,
            "value_count",
            "bin_low AS low",
            "bin_high AS high",
            "pct",
            "rank - below AS rank",
        )
    )
    return narrowed_df.unionByName(ranges_df.filter("low = high"))


def count_outliers(tables: Tables, reach: float = 1.5) -> DataFrame:
    """Count values more than ``reach`` times the IQR below Q1 or above Q3 in each numeric column."""
    cells = melt_numeric(tables)
    margin_sql = f"{reach}D * (p75 - p25)"
    fences_df = (
        compute_exact_percentiles(tables, (25, 75))
        .join(cells.catalog, list(COLUMN_NAMES))
        .selectExpr(
            COLUMN_ID, f"p25 - {margin_sql} AS low", f"p75 + {margin_sql} AS high"
        )
    )
    aggregations = {
        "value_count": "count(*)",
        "lower_fence": "min(low)",
        "upper_fence": "min(high)",
        "below_count": "count_if(value < low)",
        "above_count": "count_if(value > high)",
    }
    return (
        cells.with_figures(fences_df)
        .summarize(**aggregations)
        .selectExpr(*COLUMN_NAMES, *aggregations)
    )


def estimate_percentiles(
    tables: Tables, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles in a single pass using a KLL sketch.

    Returns one row per numeric column and ``pct``. Every ``estimate`` occurs in its column.
    """
    value_type = common_numeric_type(tables)
    cells = melt_numeric(tables)
    probabilities_sql = ", ".join(f"{pct / 100}D" for pct in percentiles)
    sketch_sql = f"kll_sketch_agg_{value_type}(value, {_SKETCH_SIZE})"
    estimates_df = cells.summarize(
        value_count="count(*)",
        estimates=f"kll_sketch_get_quantile_{value_type}({sketch_sql}, array({probabilities_sql}))",
    )
    return estimates_df.selectExpr(
        "*", f"posexplode(array({', '.join(map(str, percentiles))})) AS (place, pct)"
    ).selectExpr(*COLUMN_NAMES, "pct", "value_count", "estimates[place] AS estimate")
