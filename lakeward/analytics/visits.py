"""Appointment and patient activity reports, computed from the latest record for each ID."""

from pyspark.sql import DataFrame

from lakeward.functions.columns import ARRIVAL_COLUMN, alias_expressions
from lakeward.functions.dates import parse_date_column
from lakeward.functions.text import category
from lakeward.operators.frames import Tables
from lakeward.operators.joins import salted_lookup_join
from lakeward.operators.versions import newest_rows, with_version_as_of

MAX_REMINDERS = 5


def get_dated_appointments(tables: Tables) -> DataFrame:
    """Return appointments with ``visit_day`` and ``wait_days`` since booking, null if invalid."""
    appointments = newest_rows(tables["appointments"]).drop("notes")
    date_columns = {
        "visit_day": parse_date_column(appointments, "appointment_date"),
        "booking_day": parse_date_column(appointments, "scheduled_day"),
    }
    return appointments.withColumns(date_columns).selectExpr(
        "*", "datediff(visit_day, booking_day) AS wait_days"
    )


def with_reminder_counts(appointments: DataFrame, tables: Tables) -> DataFrame:
    """Add a ``reminders`` count. Notifications are pre-aggregated so the join is one-to-one."""
    counts = (
        newest_rows(tables["notifications"])
        .groupBy("appointment_id")
        .agg(*alias_expressions(reminders="count(*)"))
    )
    return appointments.join(counts, "appointment_id", "left").fillna(0, ["reminders"])


def get_doctor_specialties(tables: Tables) -> DataFrame:
    """Return each doctor's ``specialty``, normalized for grouping."""
    doctors = newest_rows(tables["doctors"], "specialization")
    return doctors.select("doctor_id", category("specialization").alias("specialty"))


def aggregate_no_shows_by_specialty(tables: Tables) -> DataFrame:
    """Compute monthly appointments and no-show rates per specialty, with a 3-month moving rate."""
    appointments = get_dated_appointments(tables).filter("visit_day IS NOT NULL")
    appointments = appointments.selectExpr(
        "doctor_id", "trunc(visit_day, 'month') AS visit_month", "no_show"
    )
    moving_window = """OVER (PARTITION BY specialty ORDER BY 12 * year(visit_month) + month(visit_month)
        RANGE 2 PRECEDING)"""
    return (
        salted_lookup_join(
            appointments, get_doctor_specialties(tables), ["doctor_id"], "inner"
        )
        .groupBy("specialty", "visit_month")
        .agg(
            *alias_expressions(
                appointment_count="count(*)",
                known_count="count(no_show)",
                no_show_count="count_if(no_show)",
            )
        )
        .selectExpr(
            "*",
            "try_divide(no_show_count, known_count) AS no_show_rate",
            f"try_divide(sum(no_show_count) {moving_window}, sum(known_count) {moving_window}) AS moving_rate",
        )
    )


def aggregate_no_shows_by_reminders(tables: Tables) -> DataFrame:
    """Compute no-show rates by booking lead time and reminder count, capped at five reminders."""
    appointments = get_dated_appointments(tables).filter(
        "no_show IS NOT NULL AND wait_days >= 0"
    )
    wait_band_expr = """CASE WHEN wait_days = 0 THEN '0' WHEN wait_days <= 7 THEN '1-7'
        WHEN wait_days <= 30 THEN '8-30' ELSE '31+' END"""
    return (
        with_reminder_counts(appointments, tables)
        .groupBy(
            *alias_expressions(
                wait_band=wait_band_expr,
                reminders=f"int(least(reminders, {MAX_REMINDERS}))",
            )
        )
        .agg(
            *alias_expressions(
                appointment_count="count(*)", no_show_count="count_if(no_show)"
            )
        )
        .selectExpr("*", "no_show_count / appointment_count AS no_show_rate")
    )


def join_patient_as_of_appointment(tables: Tables) -> DataFrame:
    """Join each appointment to the patient's address and department as of the appointment date."""
    appointments = get_dated_appointments(tables).selectExpr(
        "appointment_id", "patient_id", "visit_day AS appointment_day"
    )
    return with_version_as_of(
        appointments,
        tables["patients"],
        "patient_id",
        "appointment_day",
        ["address", "department_id"],
    ).selectExpr(
        *appointments.columns,
        f"version.{ARRIVAL_COLUMN} AS version_received_at",
        "version.address",
        "version.department_id",
    )


def aggregate_patient_activity(tables: Tables) -> DataFrame:
    """Return one row per patient with appointment, admission, history and reminder counts.

    The tables are unioned and aggregated instead of joined. This avoids join fan-out, and partial
    aggregation reduces a skewed placeholder patient to one row per task before the shuffle.
    """
    activity = tables["patients"].selectExpr("patient_id", "true AS is_known")
    for df in (
        with_reminder_counts(get_dated_appointments(tables), tables).select(
            "patient_id", "appointment_id", "no_show", "reminders", "visit_day"
        ),
        newest_rows(tables["admissions"], "patient_id", "total_cost"),
        newest_rows(tables["medical_history"], "patient_id"),
    ):
        activity = activity.unionByName(df, allowMissingColumns=True)
    agg_exprs = alias_expressions(
        is_known="bool_or(is_known)",
        appointment_count="count(appointment_id)",
        no_show_count="count_if(no_show)",
        admission_count="count(admission_id)",
        total_cost="CAST(coalesce(sum(total_cost), 0) AS decimal(28, 2))",
        history_count="count(history_id)",
        notification_count="coalesce(sum(reminders), 0)",
        last_appointment_day="max(visit_day)",
    )
    totals = (
        activity.filter("patient_id IS NOT NULL").groupBy("patient_id").agg(*agg_exprs)
    )
    return totals.filter("is_known").drop("is_known")
