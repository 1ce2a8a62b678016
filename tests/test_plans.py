"""Tests for the physical plan properties that jobs need to scale to large tables."""

from datetime import datetime

import pytest

from lakeward.analytics import queries as analytics
from lakeward.hospital.tables import FOREIGN_KEYS, open_hospital_tables
from lakeward.operators.versions import newest_rows, filter_received_since
from lakeward.privacy import queries as privacy
from lakeward.profiling import queries as profiling
from lakeward.profiling.jobs import profile_columns
from lakeward.quality import queries as quality
from lakeward.runlog import queries as runlog
from lakeward.runlog import timeline
from lakeward.warehouse import queries as warehouse
from tests.comparison import get_query_plan

NEW_YEAR = datetime(2025, 1, 1)


@pytest.mark.parametrize(
    "query",
    [
        analytics.daily_bed_occupancy,
        analytics.point_in_time_lookup,
        analytics.readmission_rates,
        quality.orphan_rows,
        quality.repeated_keys,
        warehouse.care_team_view,
        warehouse.location_view,
    ],
)
def test_large_lookups_are_salted_equi_joins_in_the_jvm(
    spark_at_scale, sample_tables, query
):
    plan = get_query_plan(query(spark_at_scale, sample_tables))
    assert "_salt" in plan
    for forbidden in ("Cartesian", "NestedLoop", "SinglePartition", "Python"):
        assert forbidden not in plan


@pytest.mark.parametrize(
    "query",
    [
        privacy.encrypt_columns,
        privacy.hash_identifiers,
        privacy.mask_columns,
        quality.incomplete_rows,
        runlog.recent_events,
        warehouse.staging_rejects,
    ],
)
def test_row_level_jobs_do_not_shuffle(spark, sample_tables, query):
    assert "Exchange" not in get_query_plan(query(spark, sample_tables))


def test_frequency_profile_applies_top_n_limit_before_shuffle(spark, sample_tables):
    plan = get_query_plan(profiling.profile_frequencies(spark, sample_tables))
    assert "row_number(), 10, Partial" in plan


def test_newest_rows_prunes_unused_columns(spark, sample_tables):
    appointments_df = open_hospital_tables(spark, sample_tables)["appointments"]
    plan = get_query_plan(newest_rows(appointments_df, "status"), "formatted")
    assert "partial_max" in plan and "notes" not in plan


def get_final_plan(df):
    df.collect()
    return get_query_plan(df).partition("== Initial Plan ==")[0]


def test_profiling_scans_each_table_once(spark, sample_tables):
    profiles_df = profile_columns(open_hospital_tables(spark, sample_tables).load())
    assert get_final_plan(profiles_df).count("FileScan") == 11


def test_orphan_rows_scans_each_child_table_once_without_shuffle(spark, sample_tables):
    plan = get_final_plan(quality.orphan_rows(spark, sample_tables))
    assert (
        plan.count("FileScan") == len(FOREIGN_KEYS) + 1
        and "hashpartitioning" not in plan
    )


def test_large_key_sample_is_not_broadcast(spark_at_scale, sample_tables):
    plan = get_query_plan(quality.approx_orphan_rates(spark_at_scale, sample_tables))
    assert "SortMergeJoin [parent_no" in plan


def test_time_range_predicates_are_pushed_down(spark, sample_tables):
    recent_df = filter_received_since(
        open_hospital_tables(spark, sample_tables)["patients"], NEW_YEAR
    )
    assert "GreaterThanOrEqual(received_at" in get_query_plan(
        newest_rows(recent_df), "formatted"
    )
    events_df = runlog.read_events(spark, sample_tables)
    january_df = events_df.filter(
        timeline.time_range_predicate(NEW_YEAR, datetime(2025, 2, 1))
    )
    assert "LessThan(logged_at" in get_query_plan(january_df, "formatted")
