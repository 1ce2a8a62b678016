"""DuckDB reference queries for the reports, used in tests to validate the Spark jobs."""

from lakeward.hospital.sql import count_where, day, label, newest, union
from lakeward.hospital.tables import COLUMN_TYPES
from lakeward.warehouse.sql import fits_staging, flag_loadable_rows, staged_newest

_ADMISSIONS = f"""(SELECT *, {day("admission_date")} AS came, {day("discharge_date")} AS went
    FROM {newest("admissions")})"""
_ADMISSIONS_WITH_ROOMS = f"""(FROM {_ADMISSIONS} JOIN (SELECT room_id, room_type FROM {newest("rooms")}) USING (room_id)
    WHERE came IS NOT NULL AND (discharge_date IS NULL OR went IS NOT NULL))"""
_APPOINTMENTS = f"""(SELECT *, {day("appointment_date")} AS visit_day FROM {newest("appointments")})"""

ADMISSION_COST_ROLLUP = f"""
    SELECT (3 - grouping(year) - grouping(quarter) - grouping(room_type))::INT AS depth, year,
        quarter, room_type, count(*) AS admission_count,
        count(DISTINCT patient_id) AS patient_count, sum(total_cost)::DECIMAL(28, 2) AS total_cost,
        avg(went - came) FILTER (went >= came) AS mean_nights
    FROM (SELECT *, year(came)::INT AS year, quarter(came)::INT AS quarter FROM {_ADMISSIONS_WITH_ROOMS})
    WHERE patient_id IN (SELECT patient_id FROM patients)
    GROUP BY ROLLUP (year, quarter, room_type) HAVING count(*) > 0"""

DAILY_BED_OCCUPANCY = f"""
    SELECT night, room_type, count(*) AS stay_count, {count_where("went IS NULL")} AS open_count,
        count(DISTINCT bed_id) AS occupied_beds
    FROM (SELECT {label("room_type")} AS room_type, bed_id, went,
        came + unnest(range(least(went, DATE '2026-01-01') - came))::INT AS night FROM {_ADMISSIONS_WITH_ROOMS})
    GROUP BY ALL"""

READMISSION_RATES = f"""
    SELECT {label("diagnosis")} AS diagnosis, count(*) AS discharge_count,
        {count_where("is_readmitted")} AS readmitted_count,
        readmitted_count / discharge_count AS readmission_rate
    FROM (SELECT diagnosis, EXISTS (FROM {_ADMISSIONS} b WHERE b.patient_id = a.patient_id
            AND b.came - a.went BETWEEN 1 AND 30) AS is_readmitted
        FROM {_ADMISSIONS} a WHERE patient_id IS NOT NULL AND went >= came)
    GROUP BY 1"""

NO_SHOW_BY_SPECIALTY = f"""
    SELECT *, no_show_count / nullif(known_count, 0) AS no_show_rate,
        sum(no_show_count) OVER recent / nullif(sum(known_count) OVER recent, 0) AS moving_rate
    FROM (SELECT {label("specialization")} AS specialty,
            date_trunc('month', visit_day)::DATE AS visit_month, count(*) AS appointment_count,
            count(no_show) AS known_count, {count_where("no_show")} AS no_show_count
        FROM {_APPOINTMENTS} JOIN {newest("doctors")} USING (doctor_id)
        WHERE visit_day IS NOT NULL GROUP BY ALL)
    WINDOW recent AS (
        PARTITION BY specialty ORDER BY visit_month RANGE INTERVAL 2 MONTH PRECEDING)"""

NO_SHOW_BY_REMINDERS = f"""
    SELECT CASE WHEN wait > 30 THEN '31+' WHEN wait > 7 THEN '8-30' WHEN wait > 0 THEN '1-7'
            ELSE '0' END AS wait_band,
        least(sent, 5)::INT AS reminders, count(*) AS appointment_count,
        {count_where("no_show")} AS no_show_count, no_show_count / appointment_count AS no_show_rate
    FROM (SELECT no_show, visit_day - {day("scheduled_day")} AS wait,
            (SELECT count(*) FROM {newest("notifications")} n
                WHERE n.appointment_id = a.appointment_id) AS sent
        FROM {_APPOINTMENTS} a)
    WHERE no_show IS NOT NULL AND wait >= 0 GROUP BY 1, 2"""

_LATEST_FIRST_ORDER = (
    f"p.{name} DESC NULLS LAST" for name in ["received_at", *COLUMN_TYPES["patients"]]
)

POINT_IN_TIME_LOOKUP = f"""
    SELECT appointment_id, a.patient_id, visit_day AS appointment_day,
        p.received_at AS version_received_at, address, department_id
    FROM {_APPOINTMENTS} a
    LEFT JOIN patients p ON p.patient_id = a.patient_id AND p.received_at::DATE <= visit_day
    QUALIFY row_number() OVER (
        PARTITION BY appointment_id ORDER BY {", ".join(_LATEST_FIRST_ORDER)}) = 1"""


def _patient_subquery(agg_expr: str, source_sql: str) -> str:
    return f"(SELECT {agg_expr} FROM {source_sql} r WHERE r.patient_id = p.patient_id)"


_REMINDERS = f"""(SELECT patient_id FROM {newest("notifications")}
    JOIN {newest("appointments")} USING (appointment_id))"""

PATIENT_ACTIVITY_MART = f"""
    SELECT patient_id, {_patient_subquery("count(*)", _APPOINTMENTS)} AS appointment_count,
        {_patient_subquery(count_where("no_show"), _APPOINTMENTS)} AS no_show_count,
        {_patient_subquery("count(*)", _ADMISSIONS)} AS admission_count,
        coalesce({_patient_subquery("sum(r.total_cost)", _ADMISSIONS)}, 0)::DECIMAL(28, 2) AS total_cost,
        {_patient_subquery("count(*)", newest("medical_history"))} AS history_count,
        {_patient_subquery("count(*)", _REMINDERS)} AS notification_count,
        {_patient_subquery("max(visit_day)", _APPOINTMENTS)} AS last_appointment_day
    FROM {newest("patients")} p"""

# The rows each model is expected to score.
SCORED_APPOINTMENTS = f"SELECT appointment_id, no_show FROM {_APPOINTMENTS} WHERE visit_day >= '2025-07-01'"
SCORED_ADMISSIONS = f"""
    SELECT admission_id, total_cost FROM {_ADMISSIONS} WHERE came >= '2025-07-01' AND went >= came"""


def _panel_sql(name: str, source_sql: str, group_by: str, **measures: str) -> str:
    values = ", ".join(f"({measure})::DOUBLE" for measure in measures.values())
    return f"""SELECT '{name}' AS panel, month_key, segment, unnest({list(measures)}) AS measure,
        unnest([{values}]) AS value, TIMESTAMP '2026-01-01' AS as_of
    FROM ({source_sql}) GROUP BY {group_by} HAVING count(*) > 0"""


def _month_key_sql(date_column: str) -> str:
    return f"coalesce(strftime({day(date_column)}, '%Y%m')::INT, 0) AS month_key"


# Staging casts room numbers to strings, so deduplication must break ties in string order.
_STAGED_ROOMS = newest(
    "rooms",
    fits_staging("rooms"),
    "(SELECT * REPLACE (room_number::VARCHAR AS room_number) FROM rooms)",
)

DASHBOARD_REFRESH = union(
    [
        _panel_sql(
            "stays",
            f"""SELECT {_month_key_sql("admission_date")}, {label("room_type")} AS segment, total_cost,
                discharge_date, {day("discharge_date")} - {day("admission_date")} AS nights
            FROM {flag_loadable_rows("admissions", staged_newest)} JOIN {_STAGED_ROOMS} USING (room_id)
            WHERE is_loaded""",
            "CUBE (month_key, segment)",
            admissions="count(*)",
            open_stays=count_where("discharge_date IS NULL"),
            total_cost="sum(total_cost)",
            mean_cost="avg(total_cost)",
            mean_nights="avg(nights) FILTER (nights >= 0)",
        ),
        _panel_sql(
            "visits",
            f"""SELECT {_month_key_sql("appointment_date")}, {label("specialization")} AS segment,
                status, no_show
            FROM {flag_loadable_rows("appointments", staged_newest)}
            JOIN {staged_newest("doctors")} USING (doctor_id) WHERE is_loaded""",
            "CUBE (month_key, segment)",
            appointments="count(*)",
            cancellations=count_where(f"{label('status')} = 'cancelled'"),
            no_shows=count_where("no_show"),
            no_show_rate="avg(no_show::INT)",
        ),
        _panel_sql(
            "patients",
            f"""SELECT NULL::INT AS month_key, {label("gender")} AS segment
            FROM {staged_newest("patients")}""",
            "month_key, ROLLUP (segment)",
            patients="count(*)",
            address_changes="0",
        ),
    ]
)
