"""DuckDB reference queries that tests use to verify the results of the Spark warehouse jobs."""

from collections.abc import Callable, Sequence

from lakeward.hospital.sql import count_where, day, newest, union
from lakeward.hospital.tables import COLUMN_TYPES, PRIMARY_KEYS

Rows = Callable[[str], str]

_LOAD_TIMESTAMPS = [
    "TIMESTAMP '2025-01-01'",
    "TIMESTAMP '2025-07-01'",
    "TIMESTAMP '2026-01-01'",
]
_PATIENT_FIXED_COLUMNS = ["first_name", "last_name", "dob", "gender"]

_COLUMN_WIDTHS = {
    "departments": {"department_name": 300},
    "doctors": {
        "first_name": 300,
        "last_name": 300,
        "phone": 20,
        "specialization": 100,
    },
    "nurses": {"nurse_name": 50, "phone": 50},
    "equipment": {"equipment_name": 100, "status": 50},
    "rooms": {"room_type": 50, "status": 50},
    "beds": {"bed_number": 50},
    "patients": {
        "first_name": 50,
        "last_name": 50,
        "date_of_birth": 10,
        "gender": 50,
        "phone": 50,
        "address": 100,
        "national_id": 150,
        "insurance_number": 150,
    },
    "admissions": {},
    "appointments": {"status": 50, "scheduled_day": 50},
    "medical_history": {"description": 200},
    "notifications": {"message": 100},
}
_DATE_COLUMNS = {
    "admissions": ["admission_date", "discharge_date"],
    "appointments": ["appointment_date"],
}


def _is_bad_date(column: str) -> str:
    return f"({column} IS NOT NULL AND {day(column)} IS NULL)"


def _build_violation_conditions(table: str) -> list[tuple[str, str, str]]:
    return [
        (c, "too_long", f"length({c}) > {width}")
        for c, width in _COLUMN_WIDTHS[table].items()
    ] + [
        (column, "bad_date", _is_bad_date(column))
        for column in _DATE_COLUMNS.get(table, ())
    ]


def fits_staging(table: str) -> str:
    return f"(({' OR '.join(condition for _, _, condition in _build_violation_conditions(table))}) IS NOT TRUE)"


def date_key(column: str) -> str:
    return f"strftime({day(column)}, '%Y%m%d')::INT"


def _latest_rows_before(load_ts: str) -> Rows:
    return lambda table: newest(table, f"received_at < {load_ts}")


def _build_change_condition(columns: Sequence[str]) -> str:
    return (
        "("
        + " OR ".join(f"s.{name} IS DISTINCT FROM d.{name}" for name in columns)
        + ")"
    )


def _select_patients(rows: Rows) -> str:
    return f"""(SELECT patient_id, first_name, last_name, date_of_birth AS dob, gender, phone,
        address FROM {rows("patients")})"""


def care_teams(rows: Rows) -> str:
    return f"""(SELECT doctor_id, concat_ws(' ', first_name, last_name) AS doctor_name,
        specialization AS specialty, nurse_id, nurse_name, department_id, department_name,
        floor_number, equipment_id AS equip_id, equipment_name AS equip_name, status AS equip_type
    FROM {rows("doctors")} LEFT JOIN {rows("departments")} USING (department_id)
    LEFT JOIN (FROM {rows("nurses")} QUALIFY nurse_id = min(nurse_id) OVER (
        PARTITION BY department_id)) USING (department_id)
    LEFT JOIN {rows("equipment")} USING (department_id))"""


def select_locations(rows: Rows) -> str:
    return f"""(SELECT room_id, room_number::VARCHAR AS room_number, room_type, capacity,
        room_floor, bed_id, bed_number AS bed_num
    FROM {rows("rooms")} LEFT JOIN {rows("beds")} USING (room_id))"""


def calendar(rows: Rows) -> str:
    dates_sql = union(
        f"SELECT {day(c)} AS d FROM {rows(t)}"
        for t in _DATE_COLUMNS
        for c in _DATE_COLUMNS[t]
    )
    return f"""(SELECT unnest(generate_series(make_date(year(min(d)), 1, 1),
        make_date(year(max(d)), 12, 31), INTERVAL 1 DAY)) AS full_date FROM ({dates_sql}))"""


def _merged(
    view: Callable[[Rows], str],
    surrogate_key: str,
    business_key: list[str],
    fixed: list[str],
    versioned: list[str],
) -> str:
    """Build the query for an SCD type 2 dimension after merging the three loads in order."""
    join_condition = " AND ".join(
        f"s.{name} IS NOT DISTINCT FROM d.{name}" for name in business_key
    )
    is_accepted = (
        f"s.{business_key[0]} IS NOT NULL AND NOT {_build_change_condition(fixed)}"
    )
    should_expire = f"{is_accepted} AND {_build_change_condition(versioned)}"
    phone_update_sql = f", if({is_accepted} AND NOT {_build_change_condition(versioned)}, s.phone, d.phone) AS phone"
    ctes = [
        f"""d0 AS (SELECT *, {_LOAD_TIMESTAMPS[0]} AS start_ts, NULL::TIMESTAMP AS end_ts
        FROM {view(_latest_rows_before(_LOAD_TIMESTAMPS[0]))})"""
    ]
    for n, load_ts in enumerate(_LOAD_TIMESTAMPS[1:], start=1):
        ctes.append(f"""s{n} AS {view(_latest_rows_before(load_ts))}, d{n} AS (
            SELECT d.* REPLACE (if({should_expire}, {load_ts}, d.end_ts) AS end_ts
                {phone_update_sql if view is _select_patients else ""})
            FROM (FROM d{n - 1} WHERE end_ts IS NULL) d LEFT JOIN s{n} s ON {join_condition}
            UNION ALL FROM d{n - 1} WHERE end_ts IS NOT NULL
            UNION ALL SELECT s.*, {load_ts}, NULL
            FROM s{n} s LEFT JOIN (FROM d{n - 1} WHERE end_ts IS NULL) d ON {join_condition}
            WHERE d.start_ts IS NULL OR {should_expire})""")
    return f"""WITH {", ".join(ctes)}
        SELECT row_number() OVER (ORDER BY start_ts, {" NULLS FIRST, ".join(business_key)} NULLS FIRST)
            AS {surrogate_key}, *, end_ts IS NULL AS is_current FROM d2"""


STAGE_ALL_TABLES = union(f"""SELECT '{table}' AS table_name, count(*) AS source_rows,
        {count_where(fits_staging(table))} AS staged_rows,
        source_rows - staged_rows AS rejected_rows
    FROM {table}""" for table in PRIMARY_KEYS)

STAGING_REJECTS = union(
    f"""SELECT '{table}' AS table_name, {PRIMARY_KEYS[table]} AS row_id, received_at,
        '{column}' AS column_name, '{reason}' AS reason, length({column})::INT AS value_length
    FROM {table} WHERE {condition}"""
    for table in PRIMARY_KEYS
    for column, reason, condition in _build_violation_conditions(table)
)

CONFORM_ADMISSIONS = f"""
    SELECT admission_id, patient_id, room_id, bed_id,
        {day("admission_date")}::TIMESTAMP AS admission_date,
        {day("discharge_date")}::TIMESTAMP AS discharge_date,
        total_cost::DECIMAL(18, 2) AS total_cost
    FROM admissions WHERE {fits_staging("admissions")}"""

CARE_TEAM_VIEW = f"SELECT * FROM {care_teams(newest)}"

LOCATION_VIEW = f"SELECT * FROM {select_locations(newest)}"

APPOINTMENT_VIEW = f"""
    SELECT appointment_id, patient_id, doctor_id,
        {day("appointment_date")}::TIMESTAMP AS appointment_date, status, no_show,
        message AS sms_received
    FROM {newest("appointments")} LEFT JOIN (FROM {newest("notifications")}
        QUALIFY notification_id = max(notification_id) OVER (PARTITION BY appointment_id))
    USING (appointment_id)"""

DATE_DIMENSION = f"""
    SELECT strftime(full_date, '%Y%m%d')::INT AS date_key, full_date, year(full_date)::INT AS year,
        quarter(full_date)::INT AS quarter, month(full_date)::INT AS month,
        day(full_date)::INT AS day
    FROM {calendar(str)}"""

PATIENT_DIMENSION = _merged(
    _select_patients, "patient_key", ["patient_id"], _PATIENT_FIXED_COLUMNS, ["address"]
)

CARE_TEAM_DIMENSION = _merged(
    care_teams,
    "healthcare_key",
    ["doctor_id", "equip_id"],
    ["department_id", "equip_name", "equip_type", "floor_number", "nurse_name"],
    ["department_name", "specialty"],
)

_LOCATIONS_BY_LOAD = union(
    f"SELECT *, {load_ts} AS load_ts FROM {select_locations(_latest_rows_before(load_ts))}"
    for load_ts in _LOAD_TIMESTAMPS
)

LOCATION_DIMENSION = f"""
    SELECT row_number() OVER (ORDER BY load_ts, room_id, bed_id NULLS FIRST) AS location_key,
        * EXCLUDE (load_ts)
    FROM (FROM ({_LOCATIONS_BY_LOAD}) QUALIFY load_ts = min(load_ts) OVER (PARTITION BY room_id, bed_id))"""


def _select_patient_ids_before(load_ts: str) -> str:
    return union(
        f"SELECT patient_id FROM {table} WHERE received_at < {load_ts} AND patient_id IS NOT NULL"
        for table in ("patients", "appointments", "admissions")
    )


PATIENT_CHANGE_CLASSES = f"""
    SELECT s.patient_id, CASE
        WHEN s.patient_id NOT IN (FROM ({_select_patient_ids_before(_LOAD_TIMESTAMPS[0])})) THEN 'new'
        WHEN d.patient_id IS NULL THEN 'inferred' WHEN {_build_change_condition(_PATIENT_FIXED_COLUMNS)} THEN 'fixed'
        WHEN {_build_change_condition(["address"])} THEN 'historical' WHEN {_build_change_condition(["phone"])} THEN 'changing'
        ELSE 'unchanged' END AS change_class
    FROM {_select_patients(newest)} s
    LEFT JOIN {_select_patients(_latest_rows_before(_LOAD_TIMESTAMPS[0]))} d ON s.patient_id = d.patient_id"""

REJECTED_PATIENT_CHANGES = union(
    f"""SELECT patient_id, '{column}' AS column_name, d.{column} AS kept_value,
        s.{column} AS offered_value, s.received_at,
        {_build_change_condition(["address", "phone"])} AS loses_other_change
    FROM {newest("patients")} s JOIN {_latest_rows_before(_LOAD_TIMESTAMPS[0])("patients")} d USING (patient_id)
    WHERE {_build_change_condition([column])}"""
    for column in ("first_name", "last_name", "date_of_birth", "gender")
)

_PATIENT_IDS_BY_LOAD = union(
    f"SELECT *, {load_ts} AS load_ts FROM ({_select_patient_ids_before(load_ts)})"
    for load_ts in _LOAD_TIMESTAMPS
)
_PATIENTS_BY_LOAD = union(
    f"SELECT *, {load_ts} AS load_ts FROM {_select_patients(_latest_rows_before(load_ts))}"
    for load_ts in _LOAD_TIMESTAMPS
)

INFERRED_MEMBERS = f"""
    SELECT row_number() OVER (ORDER BY start_ts, patient_id) AS patient_key, patient_id,
        first_name, last_name, dob, gender, phone, address, start_ts,
        nullif(load_ts, start_ts) AS filled_ts, load_ts IS NULL AS is_inferred
    FROM (SELECT patient_id, min(load_ts) AS start_ts FROM ({_PATIENT_IDS_BY_LOAD}) GROUP BY 1)
    LEFT JOIN (FROM ({_PATIENTS_BY_LOAD}) QUALIFY load_ts = min(load_ts) OVER (PARTITION BY patient_id))
    USING (patient_id)"""

SURROGATE_KEYS = f"""
    SELECT *, row_number() OVER (ORDER BY batch_no, doctor_id, patient_id) AS surrogate_key
    FROM (SELECT doctor_id, patient_id, min(if(received_at < {_LOAD_TIMESTAMPS[0]}, 1, 2)) AS batch_no
        FROM appointments WHERE doctor_id IS NOT NULL AND patient_id IS NOT NULL GROUP BY ALL)"""

_PATIENT_KEYS = f"""(SELECT patient_id, row_number() OVER (ORDER BY patient_id) AS patient_key
    FROM {newest("patients")})"""

ADMISSION_FACT = f"""
    SELECT admission_id, patient_key, location_key,
        {date_key("admission_date")} AS admission_date_key,
        {date_key("discharge_date")} AS discharge_date_key,
        total_cost::DECIMAL(18, 2) AS total_cost, {_LOAD_TIMESTAMPS[-1]} AS load_date, patient_id, room_id,
        l.bed_id
    FROM {newest("admissions")} a JOIN {_PATIENT_KEYS} USING (patient_id)
    JOIN (SELECT *, row_number() OVER (ORDER BY room_id, bed_id) AS location_key
        FROM {select_locations(newest)}) l USING (room_id)
    WHERE {fits_staging("admissions")}
    QUALIFY row_number() OVER (
        PARTITION BY admission_id ORDER BY (l.bed_id = a.bed_id) IS TRUE DESC, l.bed_id) = 1"""

APPOINTMENT_FACT = f"""
    SELECT appointment_id, patient_key, healthcare_key,
        {date_key("appointment_date")} AS appointment_date_key, status, no_show,
        {_LOAD_TIMESTAMPS[-1]} AS load_date, patient_id, doctor_id, equip_id
    FROM {newest("appointments")} JOIN {_PATIENT_KEYS} USING (patient_id)
    JOIN (SELECT *, row_number() OVER (ORDER BY doctor_id, equip_id) AS healthcare_key
        FROM {care_teams(newest)}
        QUALIFY row_number() OVER (PARTITION BY doctor_id ORDER BY equip_id) = 1) USING (doctor_id)
    WHERE NOT {_is_bad_date("appointment_date")}"""

_APPOINTMENTS_BY_LOAD = union(
    f"SELECT *, {load_ts} AS load_date FROM {_latest_rows_before(load_ts)('appointments')}"
    for load_ts in _LOAD_TIMESTAMPS
)

INCREMENTAL_FACTS = f"""
    SELECT appointment_id, patient_key, patient_id, start_ts AS version_start_ts,
        {date_key("appointment_date")} AS appointment_date_key, status, no_show, load_date
    FROM ({_APPOINTMENTS_BY_LOAD}) JOIN ({PATIENT_DIMENSION}) USING (patient_id)
    WHERE start_ts <= load_date AND (is_current OR load_date < end_ts)
    QUALIFY load_date = min(load_date) OVER (PARTITION BY appointment_id)"""


def staged_newest(table: str) -> str:
    return newest(table, fits_staging(table))


def flag_loadable_rows(table: str, rows: Rows) -> str:
    """Select a fact's source rows, setting ``is_loaded`` if the patient and room or doctor exist."""
    parent_table = {"admissions": "rooms", "appointments": "doctors"}[table]
    return f"""(SELECT *, (patient_id IN (SELECT patient_id FROM {rows("patients")})
        AND {PRIMARY_KEYS[parent_table]} IN (SELECT {PRIMARY_KEYS[parent_table]} FROM {rows(parent_table)})) IS TRUE AS is_loaded
    FROM {rows(table)})"""


def select_star_schema_counts(rows: Rows) -> str:
    loaded_count_sql = count_where("is_loaded")
    rejected_count_sql = count_where("NOT is_loaded")
    dimensions = {
        "dim_date": calendar(rows),
        "dim_patient": _select_patients(rows),
        "dim_location": select_locations(rows),
        "dim_healthcare": care_teams(rows),
    }
    return union(
        [
            f"""SELECT 'fact_admissions' AS table_name, {loaded_count_sql} AS row_count,
                {rejected_count_sql} AS rejected_rows,
                (sum(total_cost) FILTER (is_loaded))::DECIMAL(28, 2) AS total_cost
            FROM {flag_loadable_rows("admissions", rows)}""",
            f"""SELECT 'fact_appointments', {loaded_count_sql}, {rejected_count_sql}, NULL
            FROM {flag_loadable_rows("appointments", rows)}""",
            *(
                f"SELECT '{name}', count(*), 0, NULL FROM {view}"
                for name, view in dimensions.items()
            ),
        ]
    )


STAR_SCHEMA_COUNTS = select_star_schema_counts(staged_newest)


def _select_row_outcomes(table: str, parent_entity: str, cost_sql: str) -> str:
    order_by = ", ".join(
        f"{name} DESC NULLS LAST" for name in ["received_at", *COLUMN_TYPES[table]]
    )
    unmatched_cases = " ".join(
        f"""WHEN ({entity}_id IN (SELECT {entity}_id FROM {staged_newest(f"{entity}s")})) IS NOT TRUE
        THEN 'unknown_{entity}'"""
        for entity in ("patient", parent_entity)
    )
    return f"""SELECT '{table}' AS table_name,
        date_trunc('month', received_at)::DATE AS upload_month,
        CASE WHEN NOT fits THEN 'staging_rejected' WHEN {PRIMARY_KEYS[table]} IS NULL THEN 'no_id'
            WHEN row_number() OVER (PARTITION BY fits, {PRIMARY_KEYS[table]} ORDER BY {order_by}) > 1
            THEN 'superseded' {unmatched_cases} ELSE 'loaded' END AS outcome, {cost_sql} AS cost
        FROM (SELECT *, {fits_staging(table)} AS fits FROM {table})"""


ROW_OUTCOMES = f"""
    SELECT * EXCLUDE (cost), count(*) AS row_count, sum(cost)::DECIMAL(28, 2) AS total_cost
    FROM ({_select_row_outcomes("admissions", "room", "total_cost")}
        UNION ALL {_select_row_outcomes("appointments", "doctor", "NULL")})
    GROUP BY ALL"""
