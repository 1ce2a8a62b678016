"""Staging schemas, dimensions and facts for the hospital warehouse."""

from lakeward.warehouse.scd import DimensionSpec
from lakeward.warehouse.staging import STAGING_DATE_TYPE, StagingField
from lakeward.warehouse.store import FactSpec

ID, MONEY = "bigint", "decimal(18,2)"

# Columns of each staging table, with data types, maximum string lengths and source column names.
STAGING_SCHEMAS = {
    "departments": (
        StagingField("department_id", ID),
        StagingField("department_name", width=300),
        StagingField("floor_number", "int"),
        StagingField("budget", MONEY, may_be_text=True),
    ),
    "doctors": (
        StagingField("doctor_id", ID),
        StagingField("first_name", width=300),
        StagingField("last_name", width=300),
        StagingField("phone", width=20),
        StagingField("specialty", width=100, renames="specialization"),
        StagingField("birth_date", "date", may_be_text=True),
        StagingField("salary", MONEY, may_be_text=True),
        StagingField("join_date", "date", may_be_text=True),
        StagingField("department_id", ID),
    ),
    "nurses": (
        StagingField("nurse_id", ID),
        StagingField("nurse_name", width=50),
        StagingField("phone", width=50),
        StagingField("department_id", ID),
    ),
    "equipment": (
        StagingField("equip_id", ID, renames="equipment_id"),
        StagingField("equipment_name", width=100),
        StagingField("type", width=50, renames="status"),
        StagingField("department_id", ID),
    ),
    "rooms": (
        StagingField("room_id", ID),
        StagingField("room_number"),
        StagingField("room_type", width=50),
        StagingField("capacity", "int"),
        StagingField("status", width=50),
        StagingField("room_floor", "int"),
        StagingField("maint_date", "date", renames="maintenance_date"),
        StagingField("department_id", ID),
    ),
    "beds": (
        StagingField("bed_id", ID),
        StagingField("bed_num", width=50, renames="bed_number"),
        StagingField("room_id", ID),
    ),
    "patients": (
        StagingField("patient_id", ID),
        StagingField("first_name", width=50),
        StagingField("last_name", width=50),
        StagingField("date_of_birth", width=10),
        StagingField("gender", width=50),
        StagingField("phone", width=50),
        StagingField("address", width=100),
        StagingField("national_id", width=150),
        StagingField("insurance_number", width=150),
        StagingField("department_id", ID),
    ),
    "admissions": (
        StagingField("admission_id", ID),
        StagingField("admission_date", STAGING_DATE_TYPE),
        StagingField("discharge_date", STAGING_DATE_TYPE),
        StagingField("diagnosis"),
        StagingField("total_cost", MONEY),
        StagingField("patient_id", ID),
        StagingField("room_id", ID),
        StagingField("bed_id", ID),
    ),
    "appointments": (
        StagingField("appointment_id", ID),
        StagingField("appointment_date", STAGING_DATE_TYPE),
        StagingField("status", width=50),
        StagingField("notes"),
        StagingField("no_show", "boolean"),
        StagingField("scheduled_day", width=50),
        StagingField("patient_id", ID),
        StagingField("doctor_id", ID),
    ),
    "medical_history": (
        StagingField("history_id", ID),
        StagingField("description", width=200),
        StagingField("patient_id", ID),
        StagingField("appointment_id", ID),
    ),
    "notifications": (
        StagingField("notification_id", ID),
        StagingField("sms_received", width=100, renames="message"),
        StagingField("appointment_id", ID),
    ),
}

PATIENT = DimensionSpec(
    name="dim_patient",
    key="patient_key",
    business_key=("patient_id",),
    attributes=("first_name", "last_name", "dob", "gender", "phone", "address"),
    fixed=("first_name", "last_name", "dob", "gender"),
    versioned=("address",),
    overwritten=("phone",),
)

CARE_TEAM = DimensionSpec(
    name="dim_healthcare",
    key="healthcare_key",
    business_key=("doctor_id", "equip_id"),
    attributes=(
        "doctor_name",
        "specialty",
        "nurse_id",
        "nurse_name",
        "department_id",
        "department_name",
        "floor_number",
        "equip_name",
        "equip_type",
    ),
    fixed=("department_id", "equip_name", "equip_type", "floor_number", "nurse_name"),
    versioned=("department_name", "specialty"),
)

LOCATION = DimensionSpec(
    name="dim_location",
    key="location_key",
    business_key=("room_id", "bed_id"),
    attributes=("room_number", "room_type", "capacity", "room_floor", "bed_num"),
    append_only=True,
)

ADMISSIONS = FactSpec(
    name="fact_admissions",
    columns=(
        "admission_id",
        "patient_key",
        "location_key",
        "admission_date_key",
        "discharge_date_key",
        "total_cost",
    ),
    dated_by="admission_date_key",
)

APPOINTMENTS = FactSpec(
    name="fact_appointments",
    columns=(
        "appointment_id",
        "patient_key",
        "healthcare_key",
        "appointment_date_key",
        "status",
        "no_show",
    ),
    dated_by="appointment_date_key",
)
