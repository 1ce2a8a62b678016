from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from lakeward.functions.columns import null_count_sql, quoted, sql_text
from lakeward.functions.dates import (
    date_key,
    timestamp_literal,
    parse_date,
    parse_date_column,
)
from lakeward.functions.ratios import error_rate, percentage
from lakeward.functions.text import category
from tests.comparison import collect_sorted_rows
from tests.hostile import EDGE_CASE_DATES


def test_parse_date_accepts_only_valid_iso_dates(frame):
    valid_dates = ["1900-01-01", "2024-02-29", "2099-12-31"]
    df = frame(
        [(text,) for text in [*valid_dates, *EDGE_CASE_DATES, "٢٠٢٤-01-01", None]],
        "text string",
    )
    parsed_df = df.select(parse_date("text").alias("day")).dropna()
    assert collect_sorted_rows(parsed_df) == [
        (date.fromisoformat(text),) for text in valid_dates
    ]


def test_derives_date_key_from_timestamp(frame):
    df = frame(
        [(datetime(2024, 2, 29, 13),), (datetime(2100, 1, 1),)], "time timestamp_ntz"
    )
    assert collect_sorted_rows(df.select(date_key(parse_date_column(df, "time")))) == [
        (None,),
        (20240229,),
    ]


def test_timestamp_literals_are_utc_regardless_of_session_timezone(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    tz_aware_time = datetime(2024, 3, 10, 4, 30, tzinfo=timezone(timedelta(hours=2)))
    df = (
        spark.range(1)
        .select(timestamp_literal(dst_gap_time), timestamp_literal(tz_aware_time))
        .toDF("a", "b")
    )
    assert collect_sorted_rows(df) == [(dst_gap_time,) * 2]


def test_ratios_round_half_up(frame):
    counts = [(0, 0), (1, 16), (1, 32), (3, 20_000), (2**62, 2**63 - 1)]
    ratios_df = frame(counts, "error_count bigint, total bigint").withColumns(
        {"rate": error_rate(), "percent": percentage("error_count", "total")}
    )
    assert [row[2:] for row in collect_sorted_rows(ratios_df)] == [
        (0.0, Decimal("0.0")),
        (0.0625, Decimal("6.3")),
        (0.0313, Decimal("3.1")),
        (0.0002, Decimal("0.0")),
        (0.5, Decimal("50.0")),
    ]


def test_category_trims_only_spaces_and_lowercases_only_ascii(frame):
    df = frame([(" ICU ",), ("É\t",), ("  ",), (None,)], "text string")
    assert collect_sorted_rows(df.select(category("text"))) == [
        ("icu",),
        *[("unknown",)] * 2,
        ("É\t",),
    ]


def test_escapes_special_characters_in_identifiers_and_literals(spark):
    special_chars = "a.b `c` 'd' \\"
    assert (
        spark.range(1).toDF(special_chars).selectExpr(quoted(special_chars)).first()[0]
        == 0
    )
    assert (
        spark.range(1).selectExpr(sql_text(special_chars)).first()[0] == special_chars
    )


def test_counts_nulls_across_wide_row(spark):
    wide_df = spark.range(1).selectExpr(
        *(f"nullif({n % 2}, id) AS c{n}" for n in range(600))
    )
    assert wide_df.selectExpr(f"{null_count_sql(wide_df)} AS nulls").first()[0] == 300
