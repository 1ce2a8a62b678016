"""Ratios of counts, rounded half up in integer arithmetic to avoid floating-point error on ties."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeward.functions.columns import quoted


def _scaled_ratio_sql(scale: int, numerator: str, denominator: str) -> str:
    numerator, denominator = (
        f"CAST({quoted(name)} AS decimal(20, 0))" for name in (numerator, denominator)
    )
    return f"coalesce(({2 * scale} * {numerator} + {denominator}) DIV nullif(2 * {denominator}, 0), 0)"


def error_rate(error_col: str = "error_count", total_col: str = "total") -> Column:
    """Return ``error_col / total_col`` to four decimal places, or 0 if the total is 0."""
    return F.expr(f"{_scaled_ratio_sql(10_000, error_col, total_col)} / 10000D")


def percentage(numerator: str, denominator: str) -> Column:
    """Return the percentage as a decimal rounded to one place, or 0 if the denominator is 0."""
    return F.expr(
        f"CAST({_scaled_ratio_sql(1_000, numerator, denominator)} * 0.1BD AS decimal(4, 1))"
    )
