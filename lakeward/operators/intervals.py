"""Operators on half-open date intervals, from ``first_day`` (inclusive) to ``end_day`` (exclusive).

Both use a sweep line over start and end events. Events are aggregated by day before windowing, so
window size is bounded by the number of days, however many intervals share a resource.
"""

from pyspark.sql import DataFrame

from lakeward.functions.columns import alias_expressions
from lakeward.operators.joins import salted_lookup_join
from lakeward.sources.scratch import written


def find_overlapping_intervals(intervals: DataFrame) -> DataFrame:
    """Find intervals that overlap others on the same resource, without enumerating pairs.

    Expects a unique ``span_id``, ``resource``, ``first_day`` and a later ``end_day``. Returns
    ``span_id``, ``resource``, ``overlap_count`` and ``first_other_id``, the lowest overlapping id.
    """
    overlapping_df = written(_count_overlaps(intervals).filter("overlap_count > 0"))
    # Two intervals overlap if and only if both cover a day on which one of them starts.
    covered_starts_df = overlapping_df.selectExpr(
        "* EXCEPT (first_start, last_start)",
        "explode(sequence(first_start, last_start)) AS start",
    )
    rank_sql = "row_number() OVER (PARTITION BY resource, start ORDER BY span_id)"
    lowest_two_ids_df = covered_starts_df.selectExpr(
        "resource", "start", "span_id AS other_id", f"{rank_sql} AS place"
    ).filter("place <= 2")
    return (
        salted_lookup_join(
            covered_starts_df, lowest_two_ids_df, ["resource", "start"], "inner"
        )
        .groupBy("span_id", "resource", "overlap_count")
        .agg(*alias_expressions(first_other_id="min(nullif(other_id, span_id))"))
    )


def _count_overlaps(intervals: DataFrame) -> DataFrame:
    """Return each interval's ``overlap_count`` and the index range of the start days it covers."""
    running_window = (
        "OVER (PARTITION BY resource ORDER BY day ROWS UNBOUNDED PRECEDING)"
    )
    timeline_df = (
        intervals.selectExpr(
            "resource", "stack(2, first_day, 1, 0, end_day, 0, 1) AS (day, up, down)"
        )
        .groupBy("resource", "day")
        .agg(*alias_expressions(starts="sum(up)", ends="sum(down)"))
        .selectExpr(
            "resource",
            "day",
            f"sum(starts) {running_window} - starts AS started_before",
            f"sum(ends) {running_window} AS ended_by",
            f"sum(int(starts > 0)) {running_window} - int(starts > 0) AS start_days_before",
        )
    )
    start_lookup_df = timeline_df.selectExpr(
        "resource", "day AS first_day", "ended_by", "start_days_before AS first_start"
    )
    end_lookup_df = timeline_df.selectExpr(
        "resource",
        "day AS end_day",
        "started_before",
        "start_days_before - 1 AS last_start",
    )
    joined_df = salted_lookup_join(
        intervals, start_lookup_df, ["resource", "first_day"]
    )
    joined_df = salted_lookup_join(
        joined_df, end_lookup_df, ["resource", "end_day"], keys_from=intervals
    )
    return joined_df.selectExpr(
        "span_id",
        "resource",
        "started_before - ended_by - 1 AS overlap_count",
        "first_start",
        "last_start",
    )


def compute_daily_occupancy(intervals: DataFrame) -> DataFrame:
    """Count active intervals and distinct occupied resources per pool and day.

    Expects ``pool``, ``resource`` (null if unknown), ``first_day``, a later ``end_day`` and
    ``flagged``. Returns ``day``, ``pool``, ``span_count``, ``flagged_count`` and
    ``resource_count`` for the covered days. The cost does not grow with interval length.
    """
    resource_window = (
        "OVER (PARTITION BY pool, resource ORDER BY day ROWS UNBOUNDED PRECEDING)"
    )
    pool_window_spec = "PARTITION BY pool ORDER BY day"
    pool_window = f"OVER ({pool_window_spec} ROWS UNBOUNDED PRECEDING)"
    occupancy_delta = "IF(resource IS NULL, 0, int(held > 0) - int(held - spans > 0))"
    return (
        intervals.selectExpr(
            "pool",
            "resource",
            "flagged",
            "stack(2, first_day, 1, end_day, -1) AS (day, step)",
        )
        .groupBy("pool", "resource", "day")
        .agg(*alias_expressions(spans="sum(step)", flagged="sum(step * int(flagged))"))
        .selectExpr("*", f"sum(spans) {resource_window} AS held")
        .groupBy("pool", "day")
        .agg(
            *alias_expressions(
                spans="sum(spans)",
                flagged="sum(flagged)",
                taken=f"sum({occupancy_delta})",
            )
        )
        .selectExpr(
            "pool",
            "day",
            f"lead(day) OVER ({pool_window_spec}) AS next_change",
            f"sum(spans) {pool_window} AS span_count",
            f"sum(flagged) {pool_window} AS flagged_count",
            f"sum(taken) {pool_window} AS resource_count",
        )
        .filter("span_count > 0")
        .selectExpr(
            "explode(sequence(day, next_change - 1)) AS day",
            "pool",
            "span_count",
            "flagged_count",
            "resource_count",
        )
    )
