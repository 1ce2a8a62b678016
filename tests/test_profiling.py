from bisect import bisect_left, bisect_right
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest

from lakeward.profiling import distributions, numbers, queries, rows, sql, text, values
from lakeward.profiling.jobs import save_profiles
from tests.comparison import collect_sorted_rows, run_sql

LOWEST, HIGHEST = -(2**63), 2**63 - 1


def one_column(frame, column_values, data_type="bigint"):
    return {"t": frame([(value,) for value in column_values], f"v {data_type}")}


@pytest.mark.parametrize(
    ("data_type", "column"),
    [
        ("bigint", [LOWEST, HIGHEST, *(2**power for power in range(62)), *[5] * 40]),
        (
            "double",
            [-1e308, 1e308, *(0.1**power for power in range(60)), 5e-324, 0.0]
            + [0.0] * 4,
        ),
        ("bigint", [7]),
    ],
)
def test_percentiles_are_exact_regardless_of_distribution(frame, data_type, column):
    (actual,) = collect_sorted_rows(
        distributions.compute_exact_percentiles(one_column(frame, column, data_type))
    )
    expected = np.percentile(np.array(column, dtype=float), distributions.PERCENTILES)
    assert actual[2] == len(column)
    assert actual[3:] == pytest.approx(tuple(expected), rel=1e-12, abs=1e-320)


def test_profiles_full_bigint_range_without_overflow_or_precision_loss(frame):
    tables = one_column(frame, [LOWEST, -1, 0, HIGHEST, HIGHEST])
    bins = collect_sorted_rows(
        distributions.compute_histograms(tables), "bin_no", "value_count"
    )
    assert bins == [(1, 1), (10, 1), (11, 1), (20, 2)]
    stats = collect_sorted_rows(
        numbers.describe_numeric_columns(tables), "sum_value", "range_value"
    )
    assert stats == [(HIGHEST - 2, HIGHEST - LOWEST)]
    near_max_tables = one_column(frame, [HIGHEST - 2, HIGHEST - 1, HIGHEST])
    assert collect_sorted_rows(
        numbers.describe_numeric_columns(near_max_tables), "variance_value"
    ) == [(1.0,)]


def test_constant_columns_have_null_skewness_kurtosis_and_correlation(spark):
    tables = {"t": spark.range(9).selectExpr("id AS a", "7 AS b", "-2 * id AS c")}
    moments = collect_sorted_rows(
        numbers.describe_numeric_columns(tables), "column_name", "skewness", "kurtosis"
    )
    assert moments == [("a", 0.0, -1.23), ("b", None, None), ("c", 0.0, -1.23)]
    correlations = collect_sorted_rows(
        numbers.compute_correlations(tables), "column_a", "column_b", "coefficient"
    )
    assert correlations == [("a", "b", None), ("a", "c", -1.0), ("b", "c", None)]


def test_infers_column_types_from_all_values(spark):
    df = spark.range(102).selectExpr(
        "IF(id = 0, 'TRUE', 'false') AS boolean",
        "concat('c', id % 50) AS categorical",
        "string(NULL) AS empty",
        "concat('-', id, '.5') AS numeric",
        "string(DATE '2024-01-01' + int(id)) AS temporal",
        "concat('c', id % 51) AS text",
    )
    inferred_types = collect_sorted_rows(
        text.infer_column_types({"t": df}), "column_name", "kind"
    )
    assert inferred_types == [(name, name) for name in df.columns]


def test_profiles_tables_with_arbitrary_schemas(frame, folder):
    mixed_types_df = frame(
        [
            (1.5, Decimal("2.50"), [1], {"k": 1}, datetime(2024, 1, 1)),
            (1.5, Decimal("2.50"), [1], {"k": 1}, datetime(2024, 1, 1)),
            (float("nan"), None, None, {"k": 2}, None),
        ],
        "`a.b` double, price decimal(5,2), list array<int>, tags map<string,int>, at timestamp_ntz",
    )
    save_profiles({"gone": mixed_types_df}, folder)
    tables = {"odd": mixed_types_df, "words": frame([("x",)], "word string")}
    profile = collect_sorted_rows(
        save_profiles(tables, folder), "column_name", "distinct_count", "mean_value"
    )
    assert profile == [
        *[("a.b", 2, 1.5), ("at", 1, None), ("list", 1, None)],
        *[("price", 1, 2.5), ("tags", 2, None), ("word", 1, None)],
    ]
    assert collect_sorted_rows(
        rows.find_duplicates(tables), "table_name", "copies"
    ) == [("odd", 2)]


def test_rows_with_same_values_in_different_columns_are_not_duplicates(frame):
    distinct_rows = [
        (1, "a", None),
        (1, None, "a"),
        (1, "a", ""),
        (1, "", "a"),
        (1, None, None),
    ]
    assert (
        collect_sorted_rows(
            rows.find_duplicates(
                {"t": frame(distinct_rows, "id int, x string, y string")}
            )
        )
        == []
    )


def test_sketches_are_accurate_at_high_cardinality(spark):
    tables = {"t": spark.range(2**60, 2**60 + 600_000, 2)}
    assert collect_sorted_rows(values.estimate_distinct(tables)) == [
        ("t", "id", 300_000, pytest.approx(300_000, rel=0.05))
    ]
    for _, _, pct, _, estimate in collect_sorted_rows(
        distributions.estimate_percentiles(tables)
    ):
        assert estimate % 2 == 0
        assert (estimate - 2**60) / 6_000 == pytest.approx(pct, abs=0.5)


@pytest.mark.parametrize("setting", ["sample", "hostile", "empty"])
def test_sketches_match_exact_profiles_of_hospital_tables(settings, setting):
    spark, folder = settings[setting]
    exact_profile = run_sql(sql.PROFILE_ALL_TABLES, folder)
    assert collect_sorted_rows(queries.approx_distinct_profile(spark, folder)) == [
        (*fields, pytest.approx(distinct_count, rel=0.05, abs=min(distinct_count, 2)))
        for *fields, distinct_count in collect_sorted_rows(
            exact_profile,
            "table_name",
            "column_name",
            "present_count",
            "distinct_count",
        )
    ]

    estimates = collect_sorted_rows(queries.approx_quantile_profile(spark, folder))
    tables = {
        name: run_sql(f"FROM {name}", folder) for name in {row[0] for row in estimates}
    }
    assert len(estimates) == 33 * len(distributions.PERCENTILES)
    for table, column, pct, count, estimate in estimates:
        sorted_values = sorted(tables[table][column].drop_null().to_pylist())
        assert count == len(sorted_values) and estimate in (sorted_values or [None])
        assert bisect_left(sorted_values, estimate) <= count * (pct + 0.5) / 100 + 1
        assert bisect_right(sorted_values, estimate) >= count * (pct - 0.5) / 100 - 1
