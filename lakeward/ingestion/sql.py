"""DuckDB reference queries for ingestion, used by tests to verify the Spark jobs."""

from lakeward.hospital.sql import INTEGER_TYPES, union
from lakeward.hospital.tables import COLUMN_TYPES

CSV_ROUND_TRIP = (
    "SELECT * REPLACE (nullif(description, '') AS description) FROM medical_history"
)

INSPECT_TABLES = union(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_no,
        {len(column_types)} AS column_count, '{data_type}' AS data_type, count(*) AS row_count,
        count(*) - count({column}) AS null_count, avg(value) AS mean_value,
        min(value) AS min_value, max(value) AS max_value
    FROM (SELECT *, {column if data_type in INTEGER_TYPES else "NULL"}::BIGINT AS value FROM {table})"""
    for table, column_types in COLUMN_TYPES.items()
    for position, (column, data_type) in enumerate(column_types.items(), start=1)
)
