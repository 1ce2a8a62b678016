"""Hospital dashboard metrics, computed from the star schema."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from lakeward.functions.columns import alias_expressions
from lakeward.functions.dates import timestamp_literal
from lakeward.functions.text import category
from lakeward.hospital.model import (
    ADMISSIONS,
    APPOINTMENTS,
    CARE_TEAM,
    LOCATION,
    PATIENT,
)
from lakeward.operators.frames import union_all
from lakeward.operators.joins import salted_lookup_join
from lakeward.sources.tables import StoredTable
from lakeward.warehouse.scd import DimensionSpec
from lakeward.warehouse.store import MONTH, FactSpec, Warehouse

_ADMISSION_MEASURES = {
    "admissions": "count(*)",
    "open_stays": "count_if(discharge_date_key IS NULL)",
    "total_cost": "sum(total_cost)",
    "mean_cost": "avg(double(total_cost))",
    "mean_nights": "avg(IF(nights >= 0, nights, NULL))",
}
_APPOINTMENT_MEASURES = {
    "appointments": "count(*)",
    "cancellations": "count_if(status = 'cancelled')",
    "no_shows": "count_if(no_show)",
    "no_show_rate": "avg(int(no_show))",
}
_PATIENT_MEASURES = {
    "patients": "count_if(is_current)",
    "address_changes": "count_if(NOT is_current)",
}


def compute_dashboard_metrics(warehouse: Warehouse) -> DataFrame:
    """Return one ``value`` per ``panel``, ``month_key`` (yyyyMM), ``segment`` and ``measure``.

    Admissions are segmented by room type, appointments by specialty and patients by gender. A null
    month or segment marks the total across that dimension. Facts without a date fall in month 0.
    """
    nights_expr = f"datediff({_date_from_key_sql('discharge_date_key')}, {_date_from_key_sql('admission_date_key')}) AS nights"
    admissions = _read_fact_with_segment(
        warehouse, ADMISSIONS, LOCATION, "room_type"
    ).selectExpr("*", nights_expr)
    appointments = _read_fact_with_segment(
        warehouse, APPOINTMENTS, CARE_TEAM, "specialty"
    )
    appointments = appointments.withColumn("status", category("status"))
    patients = warehouse.read(PATIENT).withColumn("segment", category("gender"))
    patients = patients.selectExpr("*", f"0 AS {MONTH}")
    return union_all(
        [
            _aggregate_panel("stays", admissions, _ADMISSION_MEASURES),
            _aggregate_panel("visits", appointments, _APPOINTMENT_MEASURES),
            _aggregate_panel("patients", patients, _PATIENT_MEASURES).filter(
                f"{MONTH} IS NULL"
            ),
        ]
    )


def refresh_dashboard(
    warehouse: Warehouse, metrics_table: StoredTable, load_time: datetime
) -> DataFrame:
    """Overwrite the metrics table. Readers see the previous version until the write completes."""
    metrics_table.replace(
        compute_dashboard_metrics(warehouse).withColumn(
            "as_of", timestamp_literal(load_time)
        )
    )
    return metrics_table.read()


def _read_fact_with_segment(
    warehouse: Warehouse, fact: FactSpec, dimension: DimensionSpec, segment_column: str
) -> DataFrame:
    segments = warehouse.read(dimension).select(
        dimension.key, category(segment_column).alias("segment")
    )
    return salted_lookup_join(warehouse.read(fact), segments, [dimension.key])


def _date_from_key_sql(date_key: str) -> str:
    return (
        f"make_date({date_key} DIV 10000, {date_key} DIV 100 % 100, {date_key} % 100)"
    )


def _aggregate_panel(
    name: str, df: DataFrame, measures: Mapping[str, str]
) -> DataFrame:
    stack_args = ", ".join(f"'{measure}', double({measure})" for measure in measures)
    return (
        df.cube(MONTH, "segment")
        .agg(*alias_expressions(**measures))
        .selectExpr(
            f"'{name}' AS panel",
            MONTH,
            "segment",
            f"stack({len(measures)}, {stack_args}) AS (measure, value)",
        )
    )
