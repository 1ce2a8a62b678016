from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest

from lakeward.hospital.rules import QUALITY_RULES
from lakeward.hospital.tables import open_hospital_tables
from lakeward.quality import queries, sql, summaries
from lakeward.quality.checks import check_tables
from lakeward.quality.discovery import discover_foreign_keys, propose_rules
from lakeward.quality.estimates import estimate_frequent_keys, estimate_orphan_rates
from lakeward.quality.findings import find_cascading_orphans, find_orphans
from lakeward.quality.publishing import ChecksFailed, publish_passing, require_passing
from lakeward.quality.reports import (
    SAVED_REPORT_SCHEMA,
    backfill_checks,
    read_reports,
    run_checks,
    summarize_reports,
)
from lakeward.quality.rules import Rules, TableRules
from lakeward.sources.zones import Zone
from tests.comparison import get_query_plan, collect_sorted_rows, run_sql

RULES = Rules(
    {"parent": TableRules(("id",)), "child": TableRules(references={"ref": "parent"})}
)
JANUARY, FEBRUARY, MARCH = (datetime(2025, month, 1) for month in (1, 2, 3))


def verdicts(tables, rules=RULES):
    return {
        (row[0], row[1]): row[2:]
        for row in collect_sorted_rows(check_tables(tables, rules))
    }


def test_completeness_fails_at_threshold_and_foreign_key_fails_above_threshold(spark):
    def make_df_with_nulls(count):
        return spark.range(100).selectExpr(f"IF(id < {count}, NULL, id) AS ref")

    children = {f"child_{count}": make_df_with_nulls(count) for count in (5, 6, 9, 10)}
    rules = Rules({**RULES.tables, **dict.fromkeys(children, RULES.tables["child"])})
    results = verdicts({"parent": spark.range(100), **children}, rules)
    assert results["child_9", "completeness"] == (9, 100, 0.09, "PASS")
    assert results["child_10", "completeness"] == (10, 100, 0.1, "FAIL")
    assert results["child_5", "fk_ref"] == (5, 100, 0.05, "PASS")
    assert results["child_6", "fk_ref"] == (6, 100, 0.06, "FAIL")


def test_duplicate_keys_count_once_and_null_foreign_keys_are_orphans(frame):
    tables = {
        "parent": frame([(1,), (1,), (1,), (2,), (None,), (None,)], "id int"),
        "child": frame([(1,), (2,), (9,), (None,)], "ref bigint"),
    }
    results = verdicts(tables)
    assert results["parent", "uniqueness"] == (2, 6, 0.3333, "FAIL")
    assert results["child", "fk_ref"] == (2, 4, 0.5, "FAIL")
    nullable_rules = replace(RULES, null_is_orphan=False)
    assert verdicts(tables, nullable_rules)["child", "fk_ref"] == (1, 3, 0.3333, "FAIL")
    assert collect_sorted_rows(
        find_orphans(tables, nullable_rules), "missing_value"
    ) == [(9,)]


def test_status_uses_unrounded_error_rate(spark):
    one_duplicate_df = spark.range(100_000).selectExpr("greatest(id, 1) AS id")
    assert verdicts({"parent": one_duplicate_df})["parent", "uniqueness"] == (
        1,
        100_000,
        0.0,
        "FAIL",
    )


def test_keys_are_compared_as_strings_by_default(frame):
    tables = {
        "parent": frame([(1,)], "id int"),
        "child": frame([(1.0,), (1.5,)], "ref double"),
    }
    assert verdicts(tables)["child", "fk_ref"][0] == 2
    assert (
        verdicts(tables, replace(RULES, keys_as_text=False))["child", "fk_ref"][0] == 1
    )


def test_check_is_skipped_for_missing_column_and_omitted_for_missing_parent(spark):
    child_df = spark.range(1).toDF("ref")
    results = verdicts({"parent": spark.range(1).toDF("renamed"), "child": child_df})
    assert (
        results["parent", "uniqueness"]
        == results["child", "fk_ref"]
        == (0, 0, 0.0, "SKIPPED")
    )
    assert list(verdicts({"child": child_df})) == [("child", "completeness")]


def test_rules_from_dict_parses_and_validates_config():
    tables = {"parent": {"key": ["id"]}, "child": {"references": {"ref": "parent"}}}
    assert Rules.from_dict({"tables": tables}) == RULES
    with pytest.raises(ValueError, match="one-column key"):
        Rules.from_dict({"tables": {"child": tables["child"]}})


def test_report_scans_each_table_once_and_joins_only_aggregated_rows(
    spark, sample_tables
):
    plan = get_query_plan(
        check_tables(open_hospital_tables(spark, sample_tables), QUALITY_RULES)
    )
    (join,) = [line for line in plan.splitlines() if "Join" in line]
    assert "tally" in join and plan.count("FileScan") == 11


def test_report_supports_mixed_key_schemas_and_self_references(frame):
    tables = {
        "staff": frame([(1, None), (2, 1), (3, 9)], "id int, boss int"),
        "shifts": frame(
            [("a", 1), ("a", None), ("a", None), ("1", 1)], "ward string, day int"
        ),
    }
    staff_rules = TableRules(("id",), {"boss": "staff"})
    shift_rules = TableRules(("ward", "day"))
    results = verdicts(tables, Rules({"staff": staff_rules, "shifts": shift_rules}))
    assert (results["staff", "fk_boss"][:2], results["shifts", "uniqueness"][:2]) == (
        (2, 3),
        (1, 4),
    )


def test_report_writes_preserve_history_and_are_idempotent(spark, tmp_path):
    folder = str(tmp_path)
    tables = {"parent": spark.range(3)}
    with pytest.raises(FileNotFoundError):
        read_reports(spark, folder)
    with pytest.raises(FileNotFoundError):
        read_reports(spark, f"{folder}/missing")
    (tmp_path / "kept_by_hand.csv").write_text(
        "Table,Metric,Error_Count,Total,Error_Rate,Status,run_id,timestamp\n"
        "parent,uniqueness,1,2,0.5,FAIL,old,2025-01-01 08:30:00.123456\n"
    )
    for _ in range(2):
        require_passing(run_checks(tables, RULES, folder, MARCH, "new"))
        backfill_checks(tables, RULES, folder, [FEBRUARY])
    run_counts_df = read_reports(spark, folder).groupBy("run_ts").count()
    assert collect_sorted_rows(run_counts_df) == [
        (datetime(2025, 1, 1, 8, 30, 0, 123456), 1),
        (FEBRUARY, 2),
        (MARCH, 2),
    ]
    assert (
        collect_sorted_rows(read_reports(spark, folder, latest_only=True), "run_id")
        == [("new",)] * 2
    )
    with pytest.raises(ChecksFailed, match="parent"):
        require_passing(read_reports(spark, folder))


def test_rerun_on_corrected_data_overwrites_report(spark, folder):
    duplicated_df = spark.range(2).union(spark.range(1))
    corrected_df = spark.range(2)
    with pytest.raises(ChecksFailed):
        require_passing(
            run_checks({"parent": duplicated_df}, RULES, folder, MARCH, "same")
        )
    require_passing(run_checks({"parent": corrected_df}, RULES, folder, MARCH, "same"))
    assert collect_sorted_rows(read_reports(spark, folder), "status") == [("PASS",)] * 2


def test_summaries_read_only_saved_reports(spark, folder):
    run_checks({"parent": spark.range(4)}, RULES, folder, JANUARY)
    run_checks({"parent": spark.range(3).union(spark.range(1))}, RULES, folder, MARCH)
    results = {
        name: summarize_reports(spark, folder, name)
        for name in summaries.SUMMARIES_BY_NAME
    }
    for summary_df in results.values():
        assert not summary_df.isEmpty() and all(
            folder in path for path in summary_df.inputFiles()
        )
    grand_total, *subtotals = collect_sorted_rows(results["subtotals"])
    assert grand_total == (
        None,
        None,
        None,
        4,
        3,
        1,
        0,
        75,
        1,
        0.0625,
        0,
        0,
        0,
        0.0625,
        0.25,
    )
    assert len(subtotals) == 3 * 2 * 3 - 1
    assert collect_sorted_rows(results["matrix"]) == [("parent", 0, 0.125)]
    assert collect_sorted_rows(results["tables"]) == [
        ("parent", 4, 3, 1, 0, 0.0625, 1, 1)
    ]


def test_discovers_foreign_keys_from_values_and_proposes_rules(spark):
    tables = {
        "shops": spark.range(10).union(spark.range(10)),
        "items": spark.range(100).selectExpr(
            "id", "IF(id < 6, 1000, id) AS too_many_orphans"
        ),
        "sales": spark.range(40).selectExpr(
            "string(id) AS code",
            "int(IF(id < 2, -1, id % 5)) AS x",
            "bigint(NULL) AS empty",
        ),
    }
    candidates_df = discover_foreign_keys(tables)
    assert collect_sorted_rows(candidates_df) == [
        ("sales", "x", "items", 40, 2, 0.05, 2),
        ("sales", "x", "shops", 40, 2, 0.5, 1),
    ]
    assert propose_rules(tables, candidates_df).tables["sales"] == TableRules(
        ("code",), {"x": "shops"}
    )


def test_skipped_checks_lower_pass_rate_without_masking_status_changes(frame):
    runs = [
        (JANUARY, 0, "PASS"),
        (FEBRUARY, 0, "SKIPPED"),
        (MARCH.replace(hour=7), 4, "FAIL"),
    ]
    rows = [
        ("t", "m", errors, 8, errors / 8, status, "", run_ts)
        for run_ts, errors, status in runs
    ]
    history_df = frame(rows, SAVED_REPORT_SCHEMA)
    scorecard = {
        row[0]: row[1:] for row in collect_sorted_rows(summaries.scorecard(history_df))
    }
    assert list(scorecard) == ["2025-01-01", "2025-02-01", "2025-03-01 07:00:00", "all"]
    assert scorecard["all"] == (3, 1, 1, 1, Decimal("33.3"), Decimal("-56.7"), "low")
    changes = collect_sorted_rows(summaries.status_changes(history_df))
    assert changes == [(runs[2][0], "t", "m", "broke", 0.0, 0.5, 4)]


def test_failing_table_is_not_published_to_trusted_zone(frame, spark, folder):
    tables = {
        "parent": frame(
            [(1, JANUARY), (1, MARCH)], "id bigint, received_at timestamp_ntz"
        ),
        "child": frame(
            [(5, 9, JANUARY)], "id bigint, ref bigint, received_at timestamp_ntz"
        ),
    }
    trusted_zone = Zone(spark, f"{folder}/trusted")
    summary_df = publish_passing(tables, RULES, f"{folder}/reports", trusted_zone)
    assert collect_sorted_rows(summary_df) == [
        ("child", 1, "fk_ref", False, 0),
        ("parent", 1, "", True, 1),
    ]
    assert list(trusted_zone.tables()) == ["parent"]
    assert read_reports(spark, f"{folder}/reports").count() == 4


def test_deduplication_uses_declared_keys(frame, spark, folder):
    timestamp_ddl = "received_at timestamp_ntz"
    tables = {
        "orders": frame(
            [("x", 1, MARCH), ("x", 2, MARCH)], f"shop string, id int, {timestamp_ddl}"
        ),
        "lines": frame(
            [(1, 1, MARCH), (1, 2, MARCH), (3, 1, MARCH)],
            f"id int, no int, {timestamp_ddl}",
        ),
    }
    line_rules = TableRules(("id", "no"), {"id": "orders"})
    rules = Rules({"orders": TableRules(("id",)), "lines": line_rules})
    summary_df = publish_passing(
        tables, rules, f"{folder}/reports", Zone(spark, f"{folder}/good")
    )
    assert collect_sorted_rows(summary_df, "table_name", "current_rows") == [
        ("lines", 3),
        ("orders", 2),
    ]
    assert collect_sorted_rows(find_cascading_orphans(tables, rules)) == [
        ("lines", "{3, 1}", 1)
    ]


def test_estimates_are_accurate_when_table_far_exceeds_sketch_and_sample_size(spark):
    foreign_key_expr = """CASE WHEN id % 3 = 0 THEN 0 WHEN id % 300 IN (1, 2, 4) THEN -1
        WHEN id % 300 = 5 THEN -2 WHEN id % 300 = 7 THEN NULL ELSE id END AS ref"""
    tables = {
        "parent": spark.range(800_000),
        "child": spark.range(900_000).selectExpr(foreign_key_expr),
    }
    frequent_keys = collect_sorted_rows(
        estimate_frequent_keys(tables, RULES), "key_value", "count_estimate"
    )
    assert frequent_keys == [
        (-1, pytest.approx(9_000, abs=900)),
        (0, pytest.approx(300_000, abs=900)),
    ]

    errors, total, _, status = verdicts(tables)["child", "fk_ref"]
    expected_rate = pytest.approx(errors / total, abs=0.005)
    assert collect_sorted_rows(estimate_orphan_rates(tables, RULES)) == [
        ("child", "ref", total, 3_000, expected_rate, status)
    ]


@pytest.mark.parametrize("setting", ["sample", "hostile", "empty"])
def test_estimates_match_exact_counts_on_hospital_tables(settings, setting):
    spark, folder = settings[setting]
    exact_counts = collect_sorted_rows(run_sql(sql.REFERENCE_VALUE_COUNTS, folder))
    frequent_keys = set(
        collect_sorted_rows(queries.approx_frequent_keys(spark, folder))
    )
    assert {row for row in exact_counts if row[3] >= 0.01 * row[4]} <= frequent_keys
    assert frequent_keys <= {row for row in exact_counts if row[3] >= 0.005 * row[4]}

    exact_report = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(run_sql(sql.QUALITY_REPORT, folder))
    }
    estimates = collect_sorted_rows(queries.approx_orphan_rates(spark, folder))
    assert len(estimates) == 14
    for table, column, total, _, rate, status in estimates:
        assert exact_report[table, f"fk_{column}"][1:] == (
            total,
            pytest.approx(rate, abs=1e-4),
            status,
        )
