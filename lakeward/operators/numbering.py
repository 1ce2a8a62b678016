"""Global sorting and row numbering without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from lakeward.functions.columns import alias_expressions, quoted
from lakeward.sources.scratch import checkpoint_frame

BLOCK, PLACE = "_block", "_place"


def range_partition_rows(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows into sorted partitions of similar size.

    The partition id `BLOCK` and row id `PLACE` increase with the sort order, and `PLACE` is
    consecutive within a partition. Range boundaries are sampled, so the result is checkpointed:
    every consumer, and every retry after executor loss, must see the same partitions.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return checkpoint_frame(
        sorted_df.selectExpr(
            "*",
            f"spark_partition_id() AS {BLOCK}",
            f"monotonically_increasing_id() AS {PLACE}",
        )
    )


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], name: str, after: int = 0
) -> DataFrame:
    """Prepend a column ``name`` of consecutive row numbers in sort order, from ``after + 1``.

    If the sort order has no ties, the numbers do not depend on the input partitioning.
    """
    partitioned_df = range_partition_rows(rows, order)
    offsets_sql = ", ".join(
        f"{after + 1 + offset}L"
        for offset in _compute_partition_offsets(partitioned_df)
    )
    row_number_sql = f"{PLACE} + array({offsets_sql})[{BLOCK}] AS {quoted(name)}"
    return partitioned_df.selectExpr(row_number_sql, *map(quoted, rows.columns))


def _compute_partition_offsets(partitioned_df: DataFrame) -> list[int]:
    """Return the offset for each partition that converts `PLACE` to a global row index."""
    offsets = [0] * max(partitioned_df.rdd.getNumPartitions(), 1)
    if len(offsets) > 1:
        sizes_df = partitioned_df.groupBy(BLOCK).agg(
            *alias_expressions(first=f"min({PLACE})", size="count(*)")
        )
        preceding_rows = 0
        for partition_id, first_row_id, size in sorted(sizes_df.collect()):
            offsets[partition_id] = preceding_rows - first_row_id
            preceding_rows += size
    return offsets
