from lakeward.cleansing.repairs import Repairs, cleanse_tables, cleanse_table
from lakeward.hospital.rules import CLEANSING_RULES
from lakeward.hospital.tables import open_hospital_tables
from lakeward.sources.zones import Zone
from tests.comparison import collect_sorted_rows

REPAIR_CONFIG = Repairs(
    dates={"t": ["day"]}, spellings={"t": {"kind": ["In use", "ICU"]}}
)


def test_normalizes_valid_dates_and_nulls_invalid_dates(frame):
    inputs_by_expected = {
        "2024-02-29": ["2024-02-29", " 29/02/2024 ", "20240229"],
        None: [
            "2023-02-29",
            "02/13/2024",
            "18991231",
            "2024-2-29",
            "20240229\n",
            "٢٠٢٤٠٢٢٩",
            "0",
        ],
    }
    cases = [
        (text, expected)
        for expected, texts in inputs_by_expected.items()
        for text in texts
    ]
    df = frame([(n, text) for n, (text, _) in enumerate(cases)], "n int, day string")
    assert collect_sorted_rows(cleanse_table("t", df, REPAIR_CONFIG)) == [
        (n, d) for n, (_, d) in enumerate(cases)
    ]


def test_report_counts_changes_in_source_and_values_in_cleansed_table(
    frame, spark, folder
):
    rows = [
        (1, " IN USE", " a "),
        (1, "In use", "a"),
        (2, "İcu", " NA"),
        (2, "İcu", None),
        (3, "-", "\tna"),
    ]
    clean_zone = Zone(spark, folder)
    report = cleanse_tables(
        {"t": frame(rows, "id int, kind string, note string")},
        REPAIR_CONFIG,
        clean_zone,
    )
    assert collect_sorted_rows(clean_zone.tables()["t"]) == [
        (1, "In use", "a"),
        (2, "İcu", None),
        (3, None, "\tna"),
    ]
    assert collect_sorted_rows(report) == [
        ("t", "kind", 1, 1, 3, 1, 2),
        ("t", "note", 1, 1, 3, 1, 2),
    ]


def test_cleansing_is_idempotent(spark, hostile_tables, folder):
    first_zone = Zone(spark, f"{folder}/first")
    second_zone = Zone(spark, f"{folder}/second")
    first_report = collect_sorted_rows(
        cleanse_tables(
            open_hospital_tables(spark, hostile_tables).load(),
            CLEANSING_RULES,
            first_zone,
        )
    )
    second_report = collect_sorted_rows(
        cleanse_tables(first_zone.tables().load(), CLEANSING_RULES, second_zone)
    )
    assert (
        second_report
        == [(*row[:2], 0, 0, *row[4:]) for row in first_report]
        != first_report
    )
