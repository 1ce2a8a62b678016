"""Source views for the hospital dimension and fact tables.

Every view takes tables with the staging column names and uses the latest row for each ID.
"""

from pyspark.sql import DataFrame

from lakeward.functions.columns import ARRIVAL_COLUMN, alias_expressions
from lakeward.functions.dates import parse_date_column
from lakeward.hospital.model import MONEY, PATIENT
from lakeward.operators.frames import Tables
from lakeward.operators.joins import fan_out_join, salted_lookup_join
from lakeward.operators.versions import newest_rows

ADMISSION_COLUMNS = (
    "admission_id",
    "patient_id",
    "room_id",
    "bed_id",
    "admission_date",
    "discharge_date",
    "total_cost",
)


def select_patient_details(df: DataFrame) -> DataFrame:
    """Select the patient dimension columns and arrival time from a batch or streaming DataFrame."""
    return df.withColumnRenamed("date_of_birth", "dob").selectExpr(
        *PATIENT.columns, ARRIVAL_COLUMN
    )


def patients(staged: Tables) -> DataFrame:
    """Return the latest row per patient, excluding the identifier columns."""
    return newest_rows(select_patient_details(staged["patients"]))


def care_teams(staged: Tables) -> DataFrame:
    """Return one row per doctor and equipment item in their department, with its lowest-ID nurse.

    A doctor whose department has no equipment gets one row with null equipment columns.
    """
    join_keys = ["department_id"]
    doctors = newest_rows(staged["doctors"]).selectExpr(
        "doctor_id",
        "concat_ws(' ', first_name, last_name) AS doctor_name",
        "specialty",
        *join_keys
    )
    first_nurses = (
        newest_rows(staged["nurses"])
        .groupBy(*join_keys)
        .agg(
            *alias_expressions(
                nurse_id="min(nurse_id)", nurse_name="min_by(nurse_name, nurse_id)"
            )
        )
    )
    departments = newest_rows(staged["departments"], "department_name", "floor_number")
    equipment = newest_rows(staged["equipment"]).selectExpr(
        *join_keys, "equip_id", "equipment_name AS equip_name", "type AS equip_type"
    )
    teams = salted_lookup_join(
        salted_lookup_join(doctors, first_nurses, join_keys),
        departments,
        join_keys,
        keys_from=doctors,
    ).select(
        "doctor_id",
        "doctor_name",
        "specialty",
        "nurse_id",
        "nurse_name",
        *departments.columns
    )
    return fan_out_join(teams, equipment, join_keys).select(
        *teams.columns, *equipment.columns[1:]
    )


def locations(staged: Tables) -> DataFrame:
    """Return one row per room and bed. A room with no beds gets one row with null bed columns."""
    rooms = newest_rows(
        staged["rooms"], "room_number", "room_type", "capacity", "room_floor"
    )
    rooms = rooms.withColumn("room_number", rooms["room_number"].cast("string"))
    beds = newest_rows(staged["beds"])
    rooms_with_beds = salted_lookup_join(beds, rooms, ["room_id"], "inner").select(
        *rooms.columns, "bed_id", "bed_num"
    )
    rooms_without_beds = rooms.join(
        beds.select("room_id").distinct(), "room_id", "left_anti"
    )
    return rooms_with_beds.unionByName(rooms_without_beds, allowMissingColumns=True)


def admissions(staged: Tables) -> DataFrame:
    """Return the latest row per admission, excluding the diagnosis."""
    latest_df = newest_rows(staged["admissions"], *ADMISSION_COLUMNS)
    return latest_df.withColumn("total_cost", latest_df["total_cost"].cast(MONEY))


def appointments(staged: Tables) -> DataFrame:
    """Return the latest row per appointment, excluding the notes."""
    columns = ("patient_id", "doctor_id", "appointment_date", "status", "no_show")
    return newest_rows(staged["appointments"], *columns)


def appointments_with_latest_notification(staged: Tables) -> DataFrame:
    """Return `appointments` with parsed dates and ``sms_received`` from the latest notification."""
    latest_notifications = (
        newest_rows(staged["notifications"])
        .groupBy("appointment_id")
        .agg(*alias_expressions(sms_received="max_by(sms_received, notification_id)"))
    )
    appointments_df = appointments(staged)
    parsed_date = parse_date_column(appointments_df, "appointment_date").cast(
        "timestamp_ntz"
    )
    return appointments_df.withColumn("appointment_date", parsed_date).join(
        latest_notifications, "appointment_id", "left"
    )
