"""DuckDB reference queries for identity resolution, used by tests to verify the Spark jobs."""

from lakeward.cleansing.sql import cleanse_column_sql
from lakeward.hospital.sql import newest

PATIENT_IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE people AS MATERIALIZED {newest("patients")},
    held AS (
        SELECT * FROM (
            SELECT patient_id, national_id AS identifier FROM people
            WHERE regexp_full_match(national_id, 'ZN[0-9]{{10}}')
            UNION ALL SELECT patient_id, insurance_number FROM people
            WHERE regexp_full_match(insurance_number, 'PL-[0-9]{{10}}'))),
    links AS MATERIALIZED (
        SELECT a.patient_id AS one, b.patient_id AS other
        FROM held a JOIN held b USING (identifier)),
    reached AS (
        SELECT patient_id, patient_id AS one FROM people
        UNION SELECT patient_id, other FROM reached JOIN links USING (one))
    SELECT patient_id, min(one) AS master_patient_id, count(*) AS cluster_size
    FROM reached GROUP BY patient_id"""

_SURVIVORSHIP_COLUMNS = (
    "first_name",
    "last_name",
    "date_of_birth",
    "gender",
    "phone",
    "address",
)
_CLEANSED_VALUES = {
    name: cleanse_column_sql("patients", name) for name in _SURVIVORSHIP_COLUMNS
}
_LATEST_VALUES = ", ".join(
    f"any_value({expr} ORDER BY received_at DESC, patient_id DESC) AS {name}"
    for name, expr in _CLEANSED_VALUES.items()
)
_CONFLICTS = ", ".join(
    f"if(count(DISTINCT {expr}) > 1, '{name}', NULL)"
    for name, expr in _CLEANSED_VALUES.items()
)

GOLDEN_RECORDS = f"""
    SELECT master_patient_id, count(*) AS record_count, {_LATEST_VALUES},
        concat_ws(',', {_CONFLICTS}) AS conflicts
    FROM ({PATIENT_IDENTITY_CLUSTERS}) JOIN {newest("patients")} USING (patient_id) GROUP BY 1"""
