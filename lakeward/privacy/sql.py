"""DuckDB reference SQL for the privacy results, used to verify the Spark jobs in tests."""

from lakeward.hospital.sql import columns, mask, newest, union
from lakeward.hospital.tables import COLUMN_TYPES

MASKED_COLUMN_NAMES = (
    "first_name",
    "last_name",
    "phone",
    "salary",
    "notes",
    "total_cost",
)
ENCRYPTED_COLUMN_NAMES = ("national_id", "insurance_number", "diagnosis")


def _revealed_column_sql(column: str) -> str:
    return mask(column) if column in MASKED_COLUMN_NAMES else column


SECURE_ALL_TABLES = union(f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
        '{"mask" if column in MASKED_COLUMN_NAMES else "encrypt" if column in ENCRYPTED_COLUMN_NAMES else "clear"}'
            AS treatment,
        count(*) AS row_count, count(*) - count({column}) AS null_count,
        count({"" if column in ENCRYPTED_COLUMN_NAMES else "DISTINCT"} {_revealed_column_sql(column)}) AS distinct_count
    FROM {table}""" for table, column in columns())


def _preview_cells_sql(table: str) -> str:
    column_names = list(COLUMN_TYPES[table])
    return f"""SELECT 'doctor' AS user_name, 'granted' AS outcome, '{table}' AS table_name, row_no,
        unnest({column_names}) AS column_name,
        unnest([{", ".join(f"{name}::VARCHAR" for name in column_names)}]) AS cell_value
    FROM (SELECT *, (row_number() OVER (
            ORDER BY {", ".join(f"{name} NULLS LAST" for name in column_names)}))::INT AS row_no
        FROM (SELECT {", ".join(f"{_revealed_column_sql(name)} AS {name}" for name in column_names)} FROM {table}))
    WHERE row_no <= 10"""


REVEAL_FOR_ROLE = union(
    [
        *map(_preview_cells_sql, COLUMN_TYPES),
        "SELECT unnest(['admin', 'analyst', 'guest']), 'denied', NULL, NULL, NULL, NULL",
    ]
)

ROTATE_ENCRYPTION_KEY = union(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS token_count,
        token_count AS readable_count FROM {table}"""
    for table, column in columns()
    if column in ENCRYPTED_COLUMN_NAMES
)

MASK_COLUMNS = f"""
    SELECT table_name, person_id, {", ".join(f"{mask(name)} AS {name}" for name in MASKED_COLUMN_NAMES[:4])},
        received_at
    FROM (SELECT 'patients' AS table_name, patient_id AS person_id, * FROM patients
        UNION ALL BY NAME SELECT 'doctors' AS table_name, doctor_id AS person_id, * FROM doctors)"""

DECRYPTED_IDENTIFIERS = """
    SELECT patient_id, received_at, national_id, insurance_number FROM patients"""

HASH_IDENTIFIERS = """
    SELECT patient_id, received_at, sha256('test-salt:' || national_id) AS national_id_hash,
        sha256('test-salt:' || insurance_number) AS insurance_hash
    FROM patients"""

MASKED_GROUP_SIZES = f"""
    SELECT group_size, count(*) AS group_count, group_size * count(*) AS patient_count,
        sum(patient_count) OVER (ORDER BY group_size) / sum(patient_count) OVER ()
            AS cumulative_share
    FROM (SELECT count(*) AS group_size FROM {newest("patients")}
        GROUP BY {mask("first_name")}, {mask("last_name")}, date_of_birth, gender)
    GROUP BY group_size"""
