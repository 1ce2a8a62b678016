"""Test reports against hand-calculated expected values. All personal data is synthetic."""

from datetime import date, datetime, timedelta

import pytest

from lakeward.analytics import stays, visits
from lakeward.analytics.dashboard import compute_dashboard_metrics
from lakeward.identity.survivorship import build_golden_records
from lakeward.plans.lake import Lake
from lakeward.privacy.audit import ENTRY_SCHEMA, summarize_daily_activity
from lakeward.profiling.distributions import count_outliers
from lakeward.profiling.jobs import generate_alerts
from lakeward.profiling.queries import profile_associations
from lakeward.profiling.rows import compute_change_rates, count_missing_patterns
from lakeward.profiling.values import compute_cramers_v, summarize_values
from lakeward.quality.content import count_inaccurate
from lakeward.quality.volumes import detect_volume_anomalies
from lakeward.runlog.health import summarize_monthly_durations
from lakeward.runlog.log import EVENT_SCHEMA
from lakeward.warehouse.star import count_facts_by_month, stage_and_load
from tests.comparison import collect_sorted_rows

JANUARY = datetime(2024, 1, 1)
MARCH = datetime(2024, 3, 1)


@pytest.fixture
def hospital(made_tables):
    def make_records(columns, *rows):
        return [dict(zip(columns.split(), row)) for row in rows]

    return made_tables(
        doctors=make_records("doctor_id specialization", (1, " Surgery")),
        rooms=make_records("room_id room_type", (1, "ICU")),
        patients=make_records(
            "patient_id address received_at",
            (1, "Elm Row", JANUARY),
            (1, "Bay Row", MARCH),
            (2, None, MARCH),
        ),
        admissions=make_records(
            "admission_id patient_id room_id bed_id admission_date discharge_date total_cost",
            (1, 1, 1, 7, "2024-03-29", "2024-03-31", 100),
            (2, 2, 1, 7, "2024-03-30", "2024-03-31", 50),
            (3, 1, 1, 8, "2024-04-01", None, None),
        ),
        appointments=make_records(
            "appointment_id patient_id doctor_id scheduled_day appointment_date no_show",
            (1, 1, 1, "2024-01-10", "2024-01-10", True),
            (2, 2, 1, "2024-01-03", "2024-01-11", None),
            (3, 1, 1, "2024-02-22", "2024-03-01", False),
        ),
        notifications=make_records(
            "notification_id appointment_id", (1, 3), (1, 3), (2, 3)
        ),
    )


def test_cost_rollup(hospital):
    assert collect_sorted_rows(stays.compute_cost_rollup(hospital)) == [
        (0, None, None, None, 3, 2, 150, 1.5),
        (1, 2024, None, None, 3, 2, 150, 1.5),
        (2, 2024, 1, None, 2, 2, 150, 1.5),
        (2, 2024, 2, None, 1, 1, None, None),
        (3, 2024, 1, "ICU", 2, 2, 150, 1.5),
        (3, 2024, 2, "ICU", 1, 1, None, None),
    ]


def test_occupancy_and_readmissions(hospital):
    assert collect_sorted_rows(
        stays.compute_bed_occupancy(hospital, date(2024, 4, 2))
    ) == [
        (date(2024, 3, 29), "icu", 1, 0, 1),
        (date(2024, 3, 30), "icu", 2, 0, 1),
        (date(2024, 4, 1), "icu", 1, 1, 1),
        (date(2024, 4, 2), "icu", 1, 1, 1),
    ]
    assert collect_sorted_rows(stays.compute_readmission_rates(hospital)) == [
        ("unknown", 2, 1, 0.5)
    ]


def test_no_show_reports(hospital):
    assert collect_sorted_rows(visits.aggregate_no_shows_by_specialty(hospital)) == [
        ("surgery", date(2024, 1, 1), 2, 1, 1, 1.0, 1.0),
        ("surgery", date(2024, 3, 1), 1, 1, 0, 0.0, 0.5),
    ]
    expected_by_reminders = [("0", 0, 1, 1, 1.0), ("8-30", 2, 1, 0, 0.0)]
    assert (
        collect_sorted_rows(visits.aggregate_no_shows_by_reminders(hospital))
        == expected_by_reminders
    )


def test_patient_reports(hospital):
    as_of_addresses = collect_sorted_rows(
        visits.join_patient_as_of_appointment(hospital), "appointment_id", "address"
    )
    assert as_of_addresses == [(1, "Elm Row"), (2, None), (3, "Bay Row")]
    assert collect_sorted_rows(visits.aggregate_patient_activity(hospital)) == [
        (1, 2, 1, 2, 100, 0, 2, date(2024, 3, 1)),
        (2, 1, 0, 1, 50, 0, 0, date(2024, 1, 11)),
    ]


def test_control_totals_and_dashboard(hospital, spark, folder):
    lake = Lake(spark, folder)
    stage_and_load(hospital, lake.staging, lake.warehouse, MARCH)
    assert collect_sorted_rows(count_facts_by_month(lake.warehouse)) == [
        ("fact_admissions", 202403, 2, 2, 2, 150),
        ("fact_admissions", 202404, 1, 1, 1, None),
        ("fact_appointments", 202401, 2, 2, 2, None),
        ("fact_appointments", 202403, 1, 1, 1, None),
    ]
    totals_df = compute_dashboard_metrics(lake.warehouse).filter(
        "month_key IS NULL AND segment IS NULL"
    )
    assert dict(collect_sorted_rows(totals_df, "measure", "value")) == {
        **{"admissions": 3, "open_stays": 1, "mean_nights": 1.5},
        **{"total_cost": 150, "mean_cost": 75},
        **{"appointments": 3, "cancellations": 0, "no_shows": 1, "no_show_rate": 0.5},
        **{"patients": 2, "address_changes": 0},
    }


def test_cramers_v_for_high_cardinality_columns(spark_at_scale):
    columns = {
        "a": "id % 200",
        "same": "-id % 200",
        "apart": "id DIV 200",
        "constant": "1",
    }
    tables = {
        "wide": spark_at_scale.range(400).selectExpr(*columns.values()).toDF(*columns),
        "weak": spark_at_scale.range(8).selectExpr(
            "id < 4 AS a", "id IN (0, 1, 2, 4) AS b", "id"
        ),
    }
    associations_df = compute_cramers_v(tables, {"wide": columns, "weak": "ab"}).filter(
        "column_a = 'a'"
    )
    assert collect_sorted_rows(associations_df) == [
        ("weak", "a", "b", 8, 0.5),
        ("wide", "a", "apart", 400, 0.0),
        ("wide", "a", "constant", 400, None),
        ("wide", "a", "same", 400, 1.0),
    ]


def test_association_pairs_are_independent_of_scale_factor(spark, data_folder):
    results = (
        profile_associations(spark, f"{data_folder}/sf{scale_factor}")
        for scale_factor in (0.001, 0.1)
    )
    small_pairs, large_pairs = (
        collect_sorted_rows(df, "table_name", "column_a", "column_b") for df in results
    )
    assert small_pairs == large_pairs and len(small_pairs) == 16


def test_alerts(spark):
    df = spark.range(1000).selectExpr(
        "id",
        "IF(id < 200, NULL, 1) AS flag",
        "IF(id < 300, 0, id) AS ref",
        "id % 2 AS plain",
    )
    assert collect_sorted_rows(generate_alerts(summarize_values({"t": df}))) == [
        ("t", "flag", "constant", 0.8),
        ("t", "flag", "often_missing", 0.2),
        ("t", "id", "unique", 1.0),
        ("t", "ref", "catch_all_value", 0.3),
    ]


def test_inaccurate_values(frame):
    schema = "id int, name string"
    df = frame(
        [(1, "Ash"), (1, " ASH"), (1, "Fir"), (1, None), (2, "Oak"), (3, "Yew")], schema
    )
    reference_df = frame([(1, "Ash"), (2, None)], schema)
    assert collect_sorted_rows(count_inaccurate(df, reference_df, "id", ["name"])) == [
        ("name", 2, 1, 3, 0.6667)
    ]


def test_daily_audit_activity(frame):
    morning = JANUARY.replace(hour=8)
    night = JANUARY.replace(hour=23, minute=59)
    entries_df = frame(
        [(timestamp, "eve", "read") for timestamp in (night, morning, MARCH)],
        ENTRY_SCHEMA,
    )
    assert collect_sorted_rows(summarize_daily_activity(entries_df)) == [
        (JANUARY.date(), "eve", "read", 2, morning, night),
        (MARCH.date(), "eve", "read", 1, MARCH, MARCH),
    ]


def test_layer_durations(frame):
    runs = [
        ("success", 1.0, JANUARY),
        ("success", 3.0, JANUARY),
        ("success", 6.0, MARCH),
    ]
    runs += [("failed", 90.0, MARCH), ("success", None, MARCH)]
    events_df = frame(
        [(0, "load", status, "", *rest) for status, *rest in runs], EVENT_SCHEMA
    )
    assert collect_sorted_rows(summarize_monthly_durations(events_df)) == [
        ("load", JANUARY.date(), 2, 2.0, 3.0, None),
        ("load", MARCH.date(), 1, 6.0, 6.0, 3.0),
    ]


def test_change_rates(frame):
    rows = [
        (1, "a", 1),
        (1, "a", None),
        (2, "b", 5),
        (2, "b", 5),
        (3, "c", 7),
        (None, "d", 8),
    ]
    tables = {"t": frame([*rows, (None, "e", 9)], "id int, kept string, changed int")}
    assert collect_sorted_rows(compute_change_rates(tables)) == [
        ("t", "changed", 2, 1, 0.5),
        ("t", "kept", 2, 0, 0),
    ]


def test_volume_anomalies(frame):
    daily_counts = [2 if day % 7 > 4 else 12 for day in range(45)]
    daily_counts[3], daily_counts[36:39], daily_counts[40] = 90, [0, 3, 37], 7
    days = [JANUARY + timedelta(day) for day in range(46)]
    schema = "received_at timestamp_ntz"
    busy_df = frame(
        [
            (day,)
            for day, row_count in zip(days, daily_counts)
            for _ in range(row_count)
        ],
        schema,
    )
    assert collect_sorted_rows(
        detect_volume_anomalies(
            {"busy": busy_df, "new": frame([(days[45],)] * 99, schema)}
        )
    ) == [
        ("busy", days[36].date(), 0, 12, "missing"),
        ("busy", days[37].date(), 3, 12, "low"),
        ("busy", days[38].date(), 37, 12, "high"),
        ("busy", days[45].date(), 0, 12, "missing"),
    ]


def test_golden_records(frame):
    rows = [
        (1, 1, "Ash", "1", JANUARY),
        (2, 1, "Ashe", None, MARCH),
        (3, 1, "Asha", None, MARCH),
    ]
    schema = (
        "id int, master_id int, name string, phone string, received_at timestamp_ntz"
    )
    golden_df = build_golden_records(
        frame([*rows, (4, 4, None, "2", MARCH)], schema), ["name", "phone"]
    )
    assert collect_sorted_rows(golden_df) == [
        (1, 3, "Asha", "1", "name"),
        (4, 1, None, "2", ""),
    ]
