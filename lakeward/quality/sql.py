"""DuckDB reference queries that compute the expected results for tests of the Spark quality jobs."""

from collections.abc import Iterable

from lakeward.hospital.sql import (
    ALL_FOREIGN_KEYS,
    INTEGER_TYPES,
    columns,
    count_where,
    day,
    newest,
    null_cells,
    null_columns,
    percent,
    rate,
    union,
)
from lakeward.hospital.tables import COLUMN_TYPES, PRIMARY_KEYS


def completeness(table: str, source: str, column_names: Iterable[str]) -> str:
    column_names = list(column_names)
    return f"""SELECT '{table}' AS table_name, 'completeness' AS metric,
        coalesce(sum({null_cells(column_names)}), 0)::BIGINT AS error_count,
        count(*) * {len(column_names)} AS total FROM {source}"""


def uniqueness(table: str, source: str, key: str) -> str:
    return f"""SELECT '{table}', 'uniqueness', {count_where("n > 1")}, coalesce(sum(n), 0)::BIGINT
        FROM (SELECT count(*) AS n FROM {source} GROUP BY {key})"""


def _is_orphan_sql(column: str, parent: str, parent_key: str) -> str:
    return f"NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_key}::VARCHAR = c.{column}::VARCHAR)"


def referential_integrity_sql(
    table: str, source: str, column: str, parent: str, parent_key: str
) -> str:
    return f"""SELECT '{table}', 'fk_{column}', count(*), (SELECT count(*) FROM {source})
        FROM {source} c WHERE {_is_orphan_sql(column, parent, parent_key)}"""


def check_status_sql(check_queries: Iterable[str]) -> str:
    return f"""SELECT *, {rate()} AS error_rate,
        CASE WHEN error_count > 0 AND CASE metric
            WHEN 'completeness' THEN 10 * error_count >= total
            WHEN 'uniqueness' THEN true
            ELSE 20 * error_count > total END THEN 'FAIL' ELSE 'PASS' END AS status
        FROM ({union(check_queries)})"""


def _hospital_report_sql(sources: dict[str, str]) -> str:
    return check_status_sql(
        [completeness(t, sources[t], COLUMN_TYPES[t]) for t in PRIMARY_KEYS]
        + [uniqueness(t, sources[t], PRIMARY_KEYS[t]) for t in PRIMARY_KEYS]
        + [
            referential_integrity_sql(t, sources[t], c, sources[p], PRIMARY_KEYS[p])
            for t, c, p in ALL_FOREIGN_KEYS
        ]
    )


QUALITY_REPORT = _hospital_report_sql({table: table for table in PRIMARY_KEYS})

SALES_COLUMNS = {
    "customer": "c_custkey c_name c_nationkey c_acctbal c_mktsegment",
    "supplier": "s_suppkey s_name s_nationkey s_acctbal",
    "part": "p_partkey p_name p_brand p_type p_size p_retailprice",
    "orders": "o_orderkey o_custkey o_orderstatus o_totalprice o_orderdate o_orderpriority",
    "lineitem": """l_orderkey l_partkey l_suppkey l_linenumber l_quantity l_extendedprice
        l_discount l_tax l_returnflag l_linestatus l_shipdate""",
}

QUALITY_REPORT_CUSTOM_RULES = check_status_sql(
    [
        *(
            completeness(table, table, column_names.split())
            for table, column_names in SALES_COLUMNS.items()
        ),
        uniqueness("customer", "customer", "c_custkey"),
        uniqueness("supplier", "supplier", "s_suppkey"),
        uniqueness("part", "part", "p_partkey"),
        uniqueness("orders", "orders", "o_orderkey"),
        uniqueness("lineitem", "lineitem", "l_orderkey, l_linenumber"),
        referential_integrity_sql(
            "orders", "orders", "o_custkey", "customer", "c_custkey"
        ),
        referential_integrity_sql(
            "lineitem", "lineitem", "l_orderkey", "orders", "o_orderkey"
        ),
        referential_integrity_sql(
            "lineitem", "lineitem", "l_partkey", "part", "p_partkey"
        ),
        referential_integrity_sql(
            "lineitem", "lineitem", "l_suppkey", "supplier", "s_suppkey"
        ),
    ]
)


def _report_after_months_sql(months: int) -> str:
    run_ts = f"TIMESTAMP '2024-01-01' + INTERVAL {months} MONTH"
    snapshots = {
        table: f"(SELECT * FROM {table} WHERE received_at < {run_ts})"
        for table in PRIMARY_KEYS
    }
    return f"SELECT {run_ts} AS run_ts, * FROM ({_hospital_report_sql(snapshots)})"


QUALITY_REPORT_HISTORY = union(
    _report_after_months_sql(months) for months in range(3, 25, 3)
)

_HISTORY_CTE = f"WITH history AS MATERIALIZED ({QUALITY_REPORT_HISTORY})"
_STATUS_AGGREGATES = f"""count(*) AS checks, {count_where("status = 'PASS'")} AS passed,
    {count_where("status = 'FAIL'")} AS failed, {count_where("status = 'SKIPPED'")} AS skipped"""

QUALITY_SCORECARD = f"""{_HISTORY_CTE}
    SELECT *, {percent("passed", "checks")} AS pass_rate, (pass_rate - 90)::DECIMAL(4, 1) AS gap,
        if(pass_rate < 60, 'low', if(pass_rate < 85, 'middle', 'high')) AS band
    FROM (SELECT run_ts::DATE::VARCHAR AS run_label, {_STATUS_AGGREGATES} FROM history GROUP BY 1
        UNION ALL SELECT 'all', {_STATUS_AGGREGATES} FROM history)"""

STATUS_COUNTS = f"""{_HISTORY_CTE}
    SELECT table_name, status, count(*) AS checks FROM history GROUP BY ALL
    UNION ALL SELECT NULL, status, count(*) FROM history GROUP BY status"""

RECORDS_VS_ERRORS = f"SELECT * EXCLUDE (error_rate) FROM ({QUALITY_REPORT})"

QUALITY_BY_TABLE = f"""{_HISTORY_CTE}
    SELECT table_name, {_STATUS_AGGREGATES}, avg(error_rate) AS mean_error_rate,
        sum(error_count)::BIGINT AS total_errors,
        (row_number() OVER (ORDER BY sum(error_count), table_name))::INT AS rank_no
    FROM history GROUP BY table_name"""

QUALITY_BY_METRIC = f"""{_HISTORY_CTE}
    SELECT metric, count(*) AS checks, avg(error_rate) AS mean_rate, min(error_rate) AS min_rate,
        quantile_cont(error_rate, 0.25) AS q1_rate, quantile_cont(error_rate, 0.5) AS median_rate,
        quantile_cont(error_rate, 0.75) AS q3_rate, max(error_rate) AS max_rate
    FROM history GROUP BY metric"""

_METRICS = [
    "completeness",
    "uniqueness",
    *sorted({f"fk_{c}" for _, c, _ in ALL_FOREIGN_KEYS}),
]
_MEAN_RATES = (
    f"coalesce(avg(error_rate) FILTER (metric = '{m}'), 0) AS {m}" for m in _METRICS
)

ERROR_RATE_PIVOT = f"""{_HISTORY_CTE}
    SELECT table_name, {", ".join(_MEAN_RATES)} FROM history GROUP BY table_name"""

QUALITY_STATUS_CHANGES = f"""{_HISTORY_CTE}
    SELECT b.run_ts, table_name, metric,
        CASE b.status WHEN 'FAIL' THEN 'broke' ELSE 'recovered' END AS change_kind,
        a.error_rate AS previous_rate, b.error_rate, b.error_count - a.error_count AS error_change
    FROM history a JOIN history b USING (table_name, metric)
    WHERE b.run_ts = a.run_ts + INTERVAL 3 MONTH AND a.status <> b.status"""

PUBLISH_PASSING_TABLES = f"""
    SELECT *, failed_metrics = '' AS published,
        CASE WHEN failed_metrics = '' THEN current_rows ELSE 0 END AS published_rows
    FROM (SELECT table_name, max(total) FILTER (metric = 'uniqueness') AS current_rows,
            coalesce(string_agg(metric, ',' ORDER BY metric) FILTER (status = 'FAIL'), '')
                AS failed_metrics
        FROM ({_hospital_report_sql({table: newest(table) for table in PRIMARY_KEYS})}) GROUP BY 1)"""

INCOMPLETE_ROWS = f"""
    SELECT patient_id, received_at, {null_cells(COLUMN_TYPES["patients"])} AS null_count,
        {null_columns(COLUMN_TYPES["patients"])} AS null_columns
    FROM patients WHERE null_count > 0"""

ORPHAN_ROWS = union(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{parent}' AS parent_table,
        {PRIMARY_KEYS[table]} AS row_id, {column} AS missing_value, received_at
    FROM {table} c WHERE {_is_orphan_sql(column, parent, PRIMARY_KEYS[parent])}"""
    for table, column, parent in ALL_FOREIGN_KEYS
)

REPEATED_KEYS = union(f"""SELECT '{table}' AS table_name, row_id, count(*) AS row_count,
        max(version) AS version_count, max(version_in_upload) > 1 AS conflict_in_upload,
        min(received_at) AS first_received_at, max(received_at) AS last_received_at
    FROM (SELECT {key} AS row_id, received_at,
        dense_rank() OVER (PARTITION BY {key} ORDER BY {", ".join(COLUMN_TYPES[table])}) AS version,
        dense_rank() OVER (
            PARTITION BY {key}, received_at ORDER BY {", ".join(COLUMN_TYPES[table])})
            AS version_in_upload
        FROM {table})
    GROUP BY row_id HAVING count(*) > 1""" for table, key in PRIMARY_KEYS.items())

_FOREIGN_KEY_EDGES = union(
    f"""SELECT '{table}' AS table_name, {PRIMARY_KEYS[table]} AS row_id, '{parent}' AS parent,
        {column} AS parent_id, {_is_orphan_sql(column, parent, PRIMARY_KEYS[parent])} AS is_broken
    FROM {newest(table)} c WHERE {column} IS NOT NULL"""
    for table, column, parent in ALL_FOREIGN_KEYS
)

ORPHAN_CASCADE = f"""
    WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM ({_FOREIGN_KEY_EDGES})), removed AS (
        SELECT table_name, row_id, 1 AS round_no FROM links WHERE is_broken
        UNION
        SELECT l.table_name, l.row_id, round_no + 1
        FROM links l JOIN removed r ON l.parent = r.table_name AND l.parent_id = r.row_id)
    SELECT table_name, row_id, min(round_no) AS round_no FROM removed GROUP BY ALL"""

_VALIDITY_RULES = [
    ("patients", "date_of_birth", f"{day('value')} IS NOT NULL"),
    ("patients", "gender", "value IN ('Female', 'Male', 'Other')"),
    ("patients", "national_id", "regexp_full_match(value, 'ZN[0-9]{10}')"),
    ("admissions", "admission_date", f"{day('value')} IS NOT NULL"),
    ("admissions", "discharge_date", f"{day('value')} IS NOT NULL"),
    ("admissions", "total_cost", "value >= 0"),
    ("appointments", "appointment_date", f"{day('value')} IS NOT NULL"),
    (
        "appointments",
        "status",
        "value IN ('Scheduled', 'Completed', 'Cancelled', 'Missed')",
    ),
    ("doctors", "salary", "value > 0"),
    ("rooms", "room_type", "value IN ('ICU', 'Normal')"),
    ("rooms", "capacity", "value > 0"),
    ("rooms", "status", "value IN ('Available', 'Occupied')"),
]

CHECK_VALIDITY = union(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
        {count_where(f"NOT ({valid_condition})")} AS error_count, count(*) AS total, {rate()} AS error_rate
    FROM (SELECT {column} AS value FROM {table} WHERE {column} IS NOT NULL)"""
    for table, column, valid_condition in _VALIDITY_RULES
)

_CONSISTENCY_RULES = {
    "discharge_before_admission": (
        f"{day('discharge_date')} AS a, {day('admission_date')} AS b FROM {newest('admissions')}",
        "a < b",
    ),
    "booked_after_visit": (
        f"{day('scheduled_day')} a, {day('appointment_date')} b FROM {newest('appointments')}",
        "a > b",
    ),
    "joined_before_birth": (
        f"join_date AS a, birth_date AS b FROM {newest('doctors')}",
        "a < b",
    ),
    "completed_no_show": (
        f"status AS a, no_show AS b FROM {newest('appointments')}",
        "a = 'Completed' AND b",
    ),
    "bed_in_other_room": (
        f"""c.room_id AS a, p.room_id AS b
        FROM {newest("admissions")} c JOIN {newest("beds")} p USING (bed_id)""",
        "a <> b",
    ),
    "history_of_other_patient": (
        f"""c.patient_id AS a, p.patient_id AS b
        FROM {newest("medical_history")} c
        JOIN {newest("appointments")} p USING (appointment_id)""",
        "a <> b",
    ),
}

CHECK_CONSISTENCY = union(
    f"""SELECT '{name}' AS rule_name, {count_where(violation_condition)} AS error_count,
        count(*) AS total, {rate()} AS error_rate
    FROM (SELECT {operands_sql}) WHERE a IS NOT NULL AND b IS NOT NULL"""
    for name, (operands_sql, violation_condition) in _CONSISTENCY_RULES.items()
)

CHECK_TIMELINESS = union(
    f"""SELECT '{table}' AS table_name, date_trunc('month', event_day)::DATE AS event_month,
        {count_where("lag > 2")} AS error_count, count(*) AS total, {rate()} AS error_rate,
        avg(lag) AS mean_lag_days, max(lag)::INT AS max_lag_days
    FROM (SELECT {day(column)} AS event_day, received_at::DATE - event_day AS lag
        FROM {newest(table)})
    WHERE event_day IS NOT NULL GROUP BY event_month"""
    for table, column in [
        ("admissions", "discharge_date"),
        ("appointments", "appointment_date"),
    ]
)

OVERLAPPING_BED_STAYS = f"""
    WITH stays AS (
        SELECT admission_id, bed_id, {day("admission_date")} AS came,
            {day("discharge_date")} AS went
        FROM {newest("admissions")} WHERE came < went)
    SELECT a.admission_id, a.bed_id, count(*) AS overlap_count,
        min(b.admission_id) AS first_other_id
    FROM stays a JOIN stays b ON a.bed_id = b.bed_id AND a.admission_id <> b.admission_id
        AND a.came < b.went AND b.came < a.went
    GROUP BY ALL"""

# Exact counts used to validate the frequent-key estimate.
REFERENCE_VALUE_COUNTS = union(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS key_value,
        count(*) AS value_count, (sum(count(*)) OVER ())::BIGINT AS present_count
    FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"""
    for table, column, _ in ALL_FOREIGN_KEYS
)

_INCLUSIONS = union(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, parent_table,
        present_count, present_count - count(*) AS orphan_count,
        count(DISTINCT id) / min(id_count) AS coverage
    FROM (SELECT {column} AS v, count({column}) OVER () AS present_count FROM {table})
    JOIN ids ON v = id AND parent_table <> '{table}' GROUP BY parent_table, present_count"""
    for table, column in columns(INTEGER_TYPES)
    if column != PRIMARY_KEYS[table]
)
_PARENT_IDS = union(
    f"""SELECT '{table}' AS parent_table, {key} AS id, count(*) OVER () AS id_count
    FROM (SELECT DISTINCT {key} FROM {table} WHERE {key} IS NOT NULL)"""
    for table, key in PRIMARY_KEYS.items()
)

LIKELY_REFERENCES = f"""
    WITH ids AS MATERIALIZED (FROM ({_PARENT_IDS}))
    SELECT *, (row_number() OVER (
        PARTITION BY table_name, column_name ORDER BY coverage DESC, parent_table))::INT AS rank_no
    FROM ({_INCLUSIONS}) WHERE 20 * orphan_count <= present_count"""

_ARRIVALS = union(
    f"SELECT '{table}' AS table_name, received_at::DATE AS upload_day FROM {table}"
    for table in PRIMARY_KEYS
)

UNUSUAL_VOLUMES = f"""
    WITH arrivals AS MATERIALIZED (SELECT *, count(*) AS n FROM ({_ARRIVALS}) GROUP BY ALL),
    days AS MATERIALIZED (
        SELECT table_name, upload_day, coalesce(n, 0) AS row_count
        FROM (SELECT table_name, unnest(generate_series(min(upload_day),
                (SELECT max(upload_day) FROM arrivals), INTERVAL 1 DAY))::DATE AS upload_day
            FROM arrivals GROUP BY table_name)
        LEFT JOIN arrivals USING (table_name, upload_day))
    SELECT *, if(row_count = 0, 'missing', if(row_count < usual_rows, 'low', 'high')) AS finding
    FROM (SELECT d.*, median(e.row_count)::BIGINT AS usual_rows
        FROM days d JOIN days e
            ON d.table_name = e.table_name AND d.upload_day - e.upload_day IN (7, 14, 21, 28, 35)
        GROUP BY ALL HAVING count(*) = 5)
    WHERE greatest(row_count, usual_rows) > greatest(3 * least(row_count, usual_rows), 9)"""
