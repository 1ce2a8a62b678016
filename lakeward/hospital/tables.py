"""Schemas and metadata for the hospital network's eleven source tables.

Uploads enforce no constraints: they may contain null or duplicate primary keys, duplicate rows and
orphaned foreign keys. Updates arrive as full records with the same primary key (the first column).
"""

from pyspark.sql import SparkSession

from lakeward.functions.columns import ARRIVAL_COLUMN
from lakeward.sources.zones import TableFolder

_CONTENT_SCHEMAS = {
    "departments": (
        "department_id bigint, department_name string, floor_number int, head_doctor_id bigint, "
        "budget int"
    ),
    "doctors": (
        "doctor_id bigint, first_name string, last_name string, phone string, "
        "specialization string, birth_date date, salary int, join_date date, department_id bigint"
    ),
    "nurses": "nurse_id bigint, nurse_name string, phone string, department_id bigint",
    "equipment": "equipment_id bigint, equipment_name string, status string, department_id bigint",
    "rooms": (
        "room_id bigint, room_number int, room_type string, capacity int, status string, "
        "room_floor int, maintenance_date date, department_id bigint"
    ),
    "beds": "bed_id bigint, bed_number string, room_id bigint",
    "patients": (
        "patient_id bigint, first_name string, last_name string, date_of_birth string, "
        "gender string, phone string, address string, national_id string, "
        "insurance_number string, department_id bigint"
    ),
    "admissions": (
        "admission_id bigint, admission_date string, discharge_date string, diagnosis string, "
        "total_cost int, patient_id bigint, room_id bigint, bed_id bigint"
    ),
    "appointments": (
        "appointment_id bigint, appointment_date string, status string, notes string, "
        "no_show boolean, scheduled_day string, patient_id bigint, doctor_id bigint"
    ),
    "medical_history": (
        "history_id bigint, description string, patient_id bigint, appointment_id bigint"
    ),
    "notifications": "notification_id bigint, message string, appointment_id bigint",
}

SCHEMAS = {
    name: f"{ddl}, {ARRIVAL_COLUMN} timestamp_ntz"
    for name, ddl in _CONTENT_SCHEMAS.items()
}

COLUMN_TYPES = {
    name: dict(column.split() for column in ddl.split(", "))
    for name, ddl in _CONTENT_SCHEMAS.items()
}

PRIMARY_KEYS = {name: next(iter(columns)) for name, columns in COLUMN_TYPES.items()}

# Foreign key columns of each table, mapped to their parent tables.
FOREIGN_KEYS = {
    "doctors": {"department_id": "departments"},
    "nurses": {"department_id": "departments"},
    "equipment": {"department_id": "departments"},
    "rooms": {"department_id": "departments"},
    "beds": {"room_id": "rooms"},
    "patients": {"department_id": "departments"},
    "admissions": {"patient_id": "patients", "room_id": "rooms", "bed_id": "beds"},
    "appointments": {"patient_id": "patients", "doctor_id": "doctors"},
    "medical_history": {"patient_id": "patients", "appointment_id": "appointments"},
    "notifications": {"appointment_id": "appointments"},
}

# String columns expected to contain yyyy-MM-dd dates.
DATE_STRING_COLUMNS = {
    "patients": ("date_of_birth",),
    "admissions": ("admission_date", "discharge_date"),
    "appointments": ("appointment_date", "scheduled_day"),
}

# Allowed values for enum columns, in their canonical spelling.
ENUM_VALUES = {
    "equipment": {"status": ("In use", "Spare", "In repair", "Retired")},
    "rooms": {"room_type": ("ICU", "Normal"), "status": ("Available", "Occupied")},
    "patients": {"gender": ("Female", "Male", "Other")},
    "appointments": {"status": ("Scheduled", "Completed", "Cancelled", "Missed")},
}

# Columns that represent categories rather than measures.
CATEGORICAL_COLUMNS = {
    "departments": ("department_name", "floor_number"),
    "doctors": ("specialization", "department_id"),
    "equipment": ("equipment_name", "status", "department_id"),
    "rooms": ("room_type", "capacity", "status", "room_floor"),
    "patients": ("gender", "department_id"),
    "admissions": ("diagnosis", "room_id"),
    "appointments": ("status", "no_show", "doctor_id"),
}

# Regex patterns for the two personal identifiers.
IDENTIFIER_PATTERNS = {"national_id": "ZN[0-9]{10}", "insurance_number": "PL-[0-9]{10}"}


def open_hospital_tables(spark: SparkSession, folder: str) -> TableFolder:
    """Open the hospital tables with their declared schemas, ignoring other tables in the folder."""
    return TableFolder(
        spark, folder, only=SCHEMAS, parquet_schemas=SCHEMAS
    ).require_tables()


def open_raw_tables(spark: SparkSession, folder: str) -> TableFolder:
    """Open the hospital tables with the schemas found in their files.

    Use this for jobs that must detect schema drift, such as missing or new columns.
    """
    return TableFolder(spark, folder, only=SCHEMAS).require_tables()
