import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lakeward.operators.components import find_component_roots
from lakeward.operators.frames import count_rows, literal_frame
from lakeward.operators.intervals import (
    compute_daily_occupancy,
    find_overlapping_intervals,
)
from lakeward.operators.joins import fan_out_join, salted_lookup_join
from lakeward.operators.numbering import number_rows
from lakeward.operators.versions import newest_rows
from lakeward.parallel import TablesFailed, TableSkipped, try_each_table
from tests.comparison import get_query_plan, collect_sorted_rows

EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 1, 2)


def get_max_partition_size(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_newest_rows_keeps_latest_received_and_breaks_ties_by_greatest_value(frame):
    uploads_df = frame(
        [
            *[(1, "z", True, EARLY), (1, None, None, LATE)],
            *[(2, None, True, LATE), (2, "", None, LATE), (2, "", False, LATE)],
            *[(3, "～", True, LATE), (3, "\U00020bb7", False, LATE)],
            (None, "a", True, LATE),
        ],
        "id bigint, text string, flag boolean, received_at timestamp_ntz",
    )
    expected = [
        (1, None, None, LATE),
        (2, "", False, LATE),
        (3, "\U00020bb7", False, LATE),
    ]
    assert collect_sorted_rows(newest_rows(uploads_df)) == expected
    assert collect_sorted_rows(newest_rows(uploads_df, "flag")) == [
        (1, None),
        (2, False),
        (3, False),
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark_at_scale, how):
    df = spark_at_scale.range(300).selectExpr(
        "id", "nullif(IF(id < 200, id % 2, id), 1) AS key"
    )
    lookup_df = spark_at_scale.range(0, 250, 2).selectExpr("id AS key", "-id AS value")
    salted_df = salted_lookup_join(df, lookup_df, ["key"], how)
    assert "_salt" in get_query_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        df.join(lookup_df, ["key"], how)
    )


@pytest.mark.parametrize("hot_key", ["7L", "CAST(NULL AS bigint)"])
def test_salted_join_spreads_identical_hot_key_rows_across_partitions(
    spark_at_scale, hot_key
):
    ids_df = spark_at_scale.range(0, 3200, numPartitions=32)
    skewed_df = ids_df.selectExpr(f"IF(id < 0, id, {hot_key}) AS k")
    lookup_df = spark_at_scale.range(10).selectExpr("id AS k", "id AS value")
    assert get_max_partition_size(skewed_df.join(lookup_df, "k", "left")) == 3200
    assert (
        get_max_partition_size(salted_lookup_join(skewed_df, lookup_df, ["k"])) <= 1600
    )


def test_skips_salting_for_small_lookup_table(spark):
    df = spark.range(10**9).selectExpr("id % 5 AS id")
    assert "_salt" not in get_query_plan(salted_lookup_join(df, spark.range(5), ["id"]))


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_fan_out_join_spreads_single_key_across_partitions(request, session):
    spark = request.getfixturevalue(session)
    df = spark.range(200).distinct().selectExpr("id", "id DIV 1000 AS key")
    pairs_df = fan_out_join(
        df, spark.range(50).selectExpr("id AS other", "id DIV 1000 AS key"), ["key"]
    )
    assert pairs_df.distinct().count() == 200 * 50
    assert get_max_partition_size(pairs_df) < 200 * 50


def test_row_numbers_follow_sort_order_regardless_of_partitioning(spark_at_scale):
    df = spark_at_scale.range(500).selectExpr(
        "IF(id < 300, NULL, id % 7) AS a", "-id AS b"
    )
    expected = [
        (row_number, *row)
        for row_number, row in enumerate(collect_sorted_rows(df), start=41)
    ]
    for num_partitions in (1, 13):
        assert (
            collect_sorted_rows(
                number_rows(df.repartition(num_partitions), ["a", "b"], "n", after=40)
            )
            == expected
        )
    assert collect_sorted_rows(number_rows(df.limit(0), ["a", "b"], "n")) == []


def test_salts_and_row_numbers_are_deterministic_after_shuffle_output_loss(
    spark_at_scale,
):
    df = spark_at_scale.range(400).selectExpr("id", "IF(id < 300, 0, id) AS key")
    numbered_df = number_rows(df, [F.desc("id")], "number")
    joined_df = salted_lookup_join(
        numbered_df, spark_at_scale.range(350).toDF("key"), ["key"], "inner"
    )
    initial_rows = collect_sorted_rows(joined_df)
    map_output_tracker = spark_at_scale.sparkContext._jsc.sc().env().mapOutputTracker()
    map_output_tracker.removeOutputsOnExecutor(
        spark_at_scale.conf.get("spark.executor.id")
    )
    assert collect_sorted_rows(joined_df) == initial_rows and len(initial_rows) == 350


def test_long_chain_and_star_each_form_one_connected_component(spark_at_scale):
    ids = random.Random(1).sample(range(2**62, 2**62 + 10_000), 1500)
    chain = ids[:1200]
    star = ids[1200:-1]
    loop_node = ids[-1]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        (loop_node, loop_node),
    ]
    roots_df = find_component_roots(
        literal_frame(spark_at_scale, edges, "a bigint, b bigint")
    )
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in sorted(component)[1:]
    ]
    assert collect_sorted_rows(roots_df) == sorted(expected)


@pytest.fixture
def spans():
    rng, durations = random.Random(2), [1, 1, 2, 30]
    start_dates = [date(2024, 1, 1) + timedelta(rng.randrange(200)) for _ in range(150)]
    return [
        (
            span_id,
            rng.choice([1, 1, 2, 3]),
            start,
            start + timedelta(rng.choice(durations)),
        )
        for span_id, start in enumerate(start_dates)
    ]


SPAN_SCHEMA = "span_id bigint, resource bigint, first_day date, end_day date"


def test_overlapping_intervals_match_pairwise_comparison(spark_at_scale, spans):
    expected = []
    for span_id, resource, start, end in spans:
        overlapping_ids = {
            other_id
            for other_id, r, s, e in spans
            if r == resource and s < end and start < e
        }
        other_ids = overlapping_ids - {span_id}
        if other_ids:
            expected.append((span_id, resource, len(other_ids), min(other_ids)))
    assert (
        collect_sorted_rows(
            find_overlapping_intervals(
                literal_frame(spark_at_scale, spans, SPAN_SCHEMA)
            )
        )
        == expected
    )


def test_daily_occupancy_matches_brute_force_count(frame, spans):
    occupied_days = [
        (s + timedelta(n), r) for _, r, s, e in spans for n in range((e - s).days)
    ]
    resource_counts = Counter(
        day for day, resource in set(occupied_days) if resource != 3
    )
    df = frame(spans, SPAN_SCHEMA).replace(3, None, "resource")
    occupancy_df = compute_daily_occupancy(
        df.selectExpr("*", "'all' AS pool", "false AS flagged")
    )
    span_counts = Counter(day for day, _ in occupied_days)
    expected = sorted(
        (day, count, resource_counts[day]) for day, count in span_counts.items()
    )
    assert (
        collect_sorted_rows(occupancy_df, "day", "span_count", "resource_count")
        == expected
    )


def test_row_count_is_zero_for_empty_and_missing_tables(spark):
    counts_df = count_rows(
        old={"a": spark.range(3), "b": spark.range(0)}, new={"a": spark.range(5)}
    )
    assert collect_sorted_rows(counts_df) == [("a", 3, 5), ("b", 0, 0)]


def test_try_each_table_isolates_failures(spark):
    with pytest.warns(TableSkipped, match="Table x failed"):
        outcome = try_each_table(spark, ["1", "x", "3"], int)
    assert outcome.done == {"1": 1, "3": 3}
    with pytest.raises(TablesFailed, match="x: ValueError"):
        outcome.require_all()
