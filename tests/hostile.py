"""Generate small hospital tables covering edge cases in uploads. All data is synthetic.

Low cardinality makes nearly every row a duplicate, conflict or tie. A third of foreign keys point
to one hot key, IDs exceed double precision, and arrival times fall on load boundaries.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lakeward.hospital.tables import (
    COLUMN_TYPES,
    DATE_STRING_COLUMNS,
    PRIMARY_KEYS,
    FOREIGN_KEYS,
)
from lakeward.runlog.log import EVENT_TYPES

FIRST_ID = 2**53

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

ID_COUNTS = dict.fromkeys(PRIMARY_KEYS, 12) | {
    "departments": 6,
    "patients": 60,
    "admissions": 150,
    "appointments": 150,
    "notifications": 200,
}

# Strings chosen to stress parsing, escaping, Unicode handling and length limits.
EDGE_CASE_TEXT = [
    *(
        "",
        " ",
        "  ",
        " Ab",
        "ab ",
        "AB",
        "ab",
        "NA",
        "null",
        "TRUE",
        "false",
        "-1.50",
        "10",
        "9",
    ),
    *(
        'say "hi", ok',
        "back\\slash\\",
        '\\"',
        "a|b | c",
        "tab\there",
        "two\nlines",
        "cr\r\nlf",
    ),
    *("\U00020bb7\U00020bb7", "\U00020bb7x\U00020bb7", "～", "ét", "İß", "12\n"),
    *("x" * 50, "\U00020bb7" * 50, "x" * 51, "y " * 160),
]
EDGE_CASE_DATES = [
    *(
        "",
        "unknown",
        "2024-02-30",
        "2023-02-29",
        "1899-12-31",
        "2100-01-01",
        "9999-12-31",
    ),
    *(
        "20240331",
        "31/03/2024",
        "2024-3-31",
        " 2024-03-31",
        "2024-03-31 ?",
        "2024-03-31\n",
    ),
]
TYPICAL_TEXT = {
    "gender": ["Female", "Male"],
    "status": ["Completed", "Missed", "Available"],
    "room_type": ["ICU", "Normal", " icu"],
    "national_id": [f"ZN{number:010d}" for number in range(45)] + ["ZN0000000001\n"],
    "insurance_number": [f"PL-{number:010d}" for number in range(45)]
    + ["ZN0000000001"],
}
EDGE_CASE_TIMESTAMPS = [
    *(datetime(2024, 1, 1), datetime(2024, 3, 10, 2, 30), datetime(2024, 4, 1)),
    *(datetime(2024, 7, 1), datetime(2024, 9, 1, 11), datetime(2024, 9, 1, 12)),
    *(
        datetime(2024, 12, 25),
        datetime(2024, 12, 31, 23, 59, 59, 999999),
        datetime(2025, 1, 1),
    ),
    *(datetime(2025, 3, 1, 8), datetime(2025, 6, 30, 23), datetime(2025, 7, 1)),
    *(datetime(2025, 9, 1, 8), datetime(2025, 12, 15), datetime(2025, 12, 31, 23)),
]


def write_edge_case_tables(
    output_dir: Path, seed: int = 0, empty: bool = False
) -> None:
    rng = random.Random(seed)
    for name, types in COLUMN_TYPES.items():
        rows = [] if empty else _generate_uploads(rng, name)
        _write(output_dir, name, rows, types | {"received_at": "timestamp_ntz"})
    _write(output_dir, "run_log", [] if empty else _generate_events(rng), EVENT_TYPES)


def _write(
    output_dir: Path, name: str, rows: list[dict], types: dict[str, str]
) -> None:
    schema = pa.schema(
        {column: ARROW_TYPES[data_type] for column, data_type in types.items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet")


def _generate_uploads(rng: random.Random, table: str) -> list[dict]:
    rows, last_row_by_id = [], {}
    for _ in range(4 * ID_COUNTS[table]):
        random_row = {
            column: _value(rng, table, column) for column in COLUMN_TYPES[table]
        }
        previous_row = last_row_by_id.get(random_row[PRIMARY_KEYS[table]], random_row)
        row = {
            column: (random_row if rng.random() < 0.15 else previous_row)[column]
            for column in random_row
        }
        last_row_by_id[row[PRIMARY_KEYS[table]]] = row
        rows.append(row | {"received_at": rng.choice(EDGE_CASE_TIMESTAMPS)})
    return rows


def _value(rng: random.Random, table: str, column: str) -> object:
    data_type = COLUMN_TYPES[table][column]
    if rng.random() < 0.08:
        return None
    if data_type == "bigint":
        id_count = ID_COUNTS[FOREIGN_KEYS.get(table, {}).get(column, table)]
        return FIRST_ID + (0 if rng.random() < 1 / 3 else rng.randrange(id_count))
    if data_type == "int":
        return rng.choice([0, 7, -3, 9, 10, 51234, 2**31 - 1, -(2**31)])
    if data_type == "boolean":
        return rng.random() < 0.3
    if data_type == "date":
        return rng.choice([date(1850, 1, 1), date(1990, 5, 5), date(2024, 2, 29)])
    use_edge_case = rng.random() < 0.15
    if column in DATE_STRING_COLUMNS.get(table, ()):
        offset = timedelta(rng.choice([-1, 0, 1, 7, 30, 31]))
        day = rng.choice(EDGE_CASE_TIMESTAMPS[-9:]).date() + offset
        return rng.choice(EDGE_CASE_DATES) if use_edge_case else day.isoformat()
    return rng.choice(
        EDGE_CASE_TEXT if use_edge_case else TYPICAL_TEXT.get(column, EDGE_CASE_TEXT)
    )


def _generate_events(rng: random.Random) -> list[dict]:
    return [
        {
            "event_id": FIRST_ID + offset,
            "layer": rng.choice(
                ["quality"] * 4 + ["dashboard", "Quality", "", "a | b\r\n "]
            ),
            "status": rng.choice(["success", "failed", "failed", "running", "FAILED"]),
            "message": rng.choice([None, *EDGE_CASE_TEXT]),
            "duration_seconds": rng.choice([None, 0.0, 1.5, 1800.25]),
            "logged_at": rng.choice(EDGE_CASE_TIMESTAMPS)
            + timedelta(microseconds=rng.randint(-1, 1)),
        }
        for offset in rng.sample(range(1000), 400)
    ]
