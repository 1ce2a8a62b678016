"""The profile that is kept for every loaded table."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from lakeward.functions.columns import quoted
from lakeward.operators.cells import COLUMN_NAMES, as_number, melt, number_type
from lakeward.operators.frames import Tables, session_of
from lakeward.profiling.values import describe_counts
from lakeward.sources.tables import StoredTable

# Each alert's condition on a column's profile, and the share of rows or values that it reports.
_ALERTS = {
    "constant": ("distinct_count = 1", "1 - null_rate"),
    "unique": (
        "distinct_count > 1 AND distinct_count = present_count",
        "1 - null_rate",
    ),
    "often_missing": ("5 * null_count >= greatest(row_count, 1)", "null_rate"),
    "catch_all_value": (
        "100 * top_count >= present_count AND top_count >= 100 * (present_count / distinct_count)",
        "top_count / present_count",
    ),
}


def profile_columns(tables: Tables) -> DataFrame:
    """Per column: missing and different values, the commonest one, and statistics of numbers.

    Everything follows from the count of each value, so each table is scanned once. Numbers are
    measured from a value near their mean, because doubles cannot tell 64-bit neighbours apart.
    """
    target = number_type(tables)

    def cell(_: str, field: StructField) -> str:
        number = as_number(field, target) or f"CAST(NULL AS {target})"
        return f"CAST({quoted(field.name)} AS string), {number}"

    counts = melt(tables, f"value string, number {target}", cell).counted()
    size = "sum(IF(number IS NULL, NULL, count))"
    rough_mean = f"TRY_CAST(sum(count * double(number)) / {size} AS {target})"
    centres = counts.per_column(
        centre=f"least(greatest({rough_mean}, min(number)), max(number))"
    )
    offset = "coalesce(double(try_subtract(number, centre)), double(number) - double(centre))"
    total = f"sum(count * {offset})"
    squares = f"sum(count * {offset} * {offset})"
    return describe_counts(
        counts.with_figures(centres),
        mean_value=f"min(centre) + {total} / {size}",
        stddev_value=f"sqrt(abs(try_divide({squares} - {total} * {total} / {size}, {size} - 1)))",
        min_value="min(number)",
        max_value="max(number)",
    )


def save_profiles(tables: Tables, folder: str) -> DataFrame:
    """Save each table's profile in a subfolder of its own, in place of the last ones.

    Returns all profiles together, as read back.
    """
    profiles = StoredTable(session_of(tables), folder, partition_by=["table_name"])
    profiles.replace(profile_columns(tables))
    return profiles.read()


def raise_alerts(profiles: DataFrame) -> DataFrame:
    """What deserves a look in the column profiles, one row per column and ``alert``.

    A column is often missing from a fifth of the rows on. A catch-all value holds at least 1% of
    its column and a hundred times as much as the average value.
    """
    shares = (
        f"'{name}', IF({holds}, {share}, NULL)"
        for name, (holds, share) in _ALERTS.items()
    )
    alerts = f"stack({len(_ALERTS)}, {', '.join(shares)}) AS (alert, share)"
    return profiles.selectExpr(*COLUMN_NAMES, alerts).filter("share IS NOT NULL")
