"""Data quality and cleansing rules for the hospital tables."""

from pyspark.sql import Column

from lakeward.cleansing.repairs import Repairs
from lakeward.functions.dates import parse_date
from lakeward.functions.text import matches_pattern
from lakeward.hospital.tables import (
    DATE_STRING_COLUMNS,
    IDENTIFIER_PATTERNS,
    PRIMARY_KEYS,
    ENUM_VALUES,
    FOREIGN_KEYS,
)
from lakeward.quality.content import RowConsistencyRule, ParentConsistencyRule
from lakeward.quality.rules import Rules, TableRules

QUALITY_RULES = Rules(
    {
        table: TableRules((key,), FOREIGN_KEYS.get(table, {}))
        for table, key in PRIMARY_KEYS.items()
    }
)

CLEANSING_RULES = Repairs(dates=DATE_STRING_COLUMNS, spellings=ENUM_VALUES)


def _is_valid_date(text: Column) -> Column:
    return parse_date(text).isNotNull()


def _is_earlier_date(first: Column, second: Column) -> Column:
    return parse_date(first) < parse_date(second)


ACCEPTED_VALUES = {
    "patients": {
        "date_of_birth": _is_valid_date,
        "gender": lambda value: value.isin(*ENUM_VALUES["patients"]["gender"]),
        "national_id": lambda value: matches_pattern(
            value, IDENTIFIER_PATTERNS["national_id"]
        ),
    },
    "admissions": {
        "admission_date": _is_valid_date,
        "discharge_date": _is_valid_date,
        "total_cost": lambda value: value >= 0,
    },
    "appointments": {
        "appointment_date": _is_valid_date,
        "status": lambda value: value.isin(*ENUM_VALUES["appointments"]["status"]),
    },
    "doctors": {"salary": lambda value: value > 0},
    "rooms": {
        "room_type": lambda value: value.isin(*ENUM_VALUES["rooms"]["room_type"]),
        "capacity": lambda value: value > 0,
        "status": lambda value: value.isin(*ENUM_VALUES["rooms"]["status"]),
    },
}

CONSISTENCY_RULES = {
    "discharge_before_admission": RowConsistencyRule(
        "admissions", ("discharge_date", "admission_date"), _is_earlier_date
    ),
    "booked_after_visit": RowConsistencyRule(
        "appointments", ("appointment_date", "scheduled_day"), _is_earlier_date
    ),
    "joined_before_birth": RowConsistencyRule(
        "doctors",
        ("join_date", "birth_date"),
        lambda join_date, birth_date: join_date < birth_date,
    ),
    "completed_no_show": RowConsistencyRule(
        "appointments",
        ("status", "no_show"),
        lambda status, no_show: (status == "Completed") & no_show,
    ),
    "bed_in_other_room": ParentConsistencyRule(
        "admissions", "bed_id", "beds", "room_id"
    ),
    "history_of_other_patient": ParentConsistencyRule(
        "medical_history", "appointment_id", "appointments", "patient_id"
    ),
}

# Patient columns that can be verified against a person registry keyed by national id.
REGISTRATION_COLUMNS = (
    "first_name",
    "last_name",
    "date_of_birth",
    "gender",
    "insurance_number",
)

# Event date column per table, and the maximum lag in days between the event and its arrival.
EVENT_DATE_COLUMNS = {
    "admissions": "discharge_date",
    "appointments": "appointment_date",
}
ALLOWED_LAG_DAYS = 2
