"""DuckDB reference SQL for the pipeline's per-stage counts, used to verify the Spark job in tests."""

from lakeward.hospital.sql import count_where, mask, newest, null_cells, union
from lakeward.hospital.tables import COLUMN_TYPES
from lakeward.privacy.sql import ENCRYPTED_COLUMN_NAMES, MASKED_COLUMN_NAMES
from lakeward.quality.sql import QUALITY_REPORT
from lakeward.warehouse.sql import fits_staging, select_star_schema_counts


def _secured_table_sql(table_name: str) -> str:
    """Build SQL for the secured table that staging reads.

    NULL stands in for encrypted tokens, since neither affects length checks or tie-breaking.
    """

    def column_sql(name: str) -> str:
        if name in ENCRYPTED_COLUMN_NAMES:
            return "NULL::VARCHAR"
        return (
            mask(name) if name in MASKED_COLUMN_NAMES and name != "total_cost" else name
        )

    select_list = ", ".join(
        f"{column_sql(name)} AS {name}" for name in COLUMN_TYPES[table_name]
    )
    return f"(SELECT {select_list}, received_at FROM {table_name})"


_WAREHOUSE_COUNTS = select_star_schema_counts(
    lambda table: newest(table, fits_staging(table), _secured_table_sql(table))
)

STAGE_COUNTS = union(
    [
        f"""SELECT 'quality' AS stage, table_name, {count_where("status = 'PASS'")} AS ok_count,
            {count_where("status = 'FAIL'")} AS bad_count FROM ({QUALITY_REPORT}) GROUP BY 2""",
        *(
            f"""SELECT 'profiling', '{table}', {" + ".join(f"count({name})" for name in column_names)},
                coalesce(sum({null_cells(column_names)}), 0)::BIGINT FROM {table}"""
            for table, column_names in COLUMN_TYPES.items()
        ),
        *(
            f"SELECT 'security', '{table}', count(*), 0 FROM {table}"
            for table in COLUMN_TYPES
        ),
        *(
            f"""SELECT 'staging', '{table}', {count_where(fits_staging(table))},
                {count_where("NOT " + fits_staging(table))} FROM {_secured_table_sql(table)}"""
            for table in COLUMN_TYPES
        ),
        f"SELECT 'warehouse', table_name, row_count, rejected_rows FROM ({_WAREHOUSE_COUNTS})",
    ]
)
