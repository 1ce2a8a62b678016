"""String normalization and matching. Lengths and positions are measured in code points."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeward.functions.columns import as_column


def normalize_text(column: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters. Non-ASCII characters are unchanged."""
    return F.translate(F.trim(column), ascii_uppercase, ascii_lowercase)


def category(column: Column | str) -> Column:
    """Return a grouping label using `normalize_text`, or 'unknown' for null and blank values."""
    return F.coalesce(F.nullif(normalize_text(column), F.lit("")), F.lit("unknown"))


def matches_pattern(column: Column | str, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches the regex."""
    return as_column(column).rlike(rf"\A(?:{pattern})\z")
