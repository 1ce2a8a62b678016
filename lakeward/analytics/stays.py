"""Admission reports, computed from the latest record for each ID."""

from datetime import date

from pyspark.sql import DataFrame

from lakeward.functions.columns import alias_expressions
from lakeward.functions.dates import parse_date_column
from lakeward.functions.text import category
from lakeward.operators.frames import Tables
from lakeward.operators.intervals import compute_daily_occupancy
from lakeward.operators.joins import salted_lookup_join
from lakeward.operators.versions import get_distinct_ids, newest_rows


def get_dated_admissions(tables: Tables) -> DataFrame:
    """Return admissions with a valid ``admitted`` date.

    ``discharged`` is null if the stay is still open or the discharge date is invalid.
    """
    admissions = newest_rows(tables["admissions"])
    date_columns = {
        "admitted": parse_date_column(admissions, "admission_date"),
        "discharged": parse_date_column(admissions, "discharge_date"),
    }
    dated = admissions.withColumns(date_columns).filter("admitted IS NOT NULL")
    return dated.selectExpr(
        "*",
        "discharge_date IS NULL AS is_open",
        "datediff(discharged, admitted) AS nights",
    )


def _get_valid_admissions(tables: Tables) -> DataFrame:
    return get_dated_admissions(tables).filter("is_open OR discharged IS NOT NULL")


def _join_room_type(admissions: DataFrame, tables: Tables) -> DataFrame:
    return salted_lookup_join(
        admissions, newest_rows(tables["rooms"], "room_type"), ["room_id"], "inner"
    )


def compute_cost_rollup(tables: Tables) -> DataFrame:
    """Roll up admissions, patients, cost and length of stay by year, quarter and room type.

    ``depth`` is the number of grouping columns. Admissions without a matching patient or room are
    excluded.
    """
    admissions = _get_valid_admissions(tables)
    patient_ids = get_distinct_ids(tables["patients"])
    matched = salted_lookup_join(
        _join_room_type(admissions, tables),
        patient_ids,
        ["patient_id"],
        "inner",
        admissions,
    )
    totals = (
        matched.selectExpr(
            "*", "year(admitted) AS year", "quarter(admitted) AS quarter"
        )
        .rollup("year", "quarter", "room_type")
        .agg(
            *alias_expressions(
                depth="3 - bit_count(grouping_id())",
                admission_count="count(*)",
                patient_count="count(DISTINCT patient_id)",
                total_cost="CAST(sum(total_cost) AS decimal(28, 2))",
                mean_nights="avg(IF(nights >= 0, nights, NULL))",
            )
        )
    )
    return totals.selectExpr("depth", "* EXCEPT (depth)")


def compute_bed_occupancy(tables: Tables, report_date: date) -> DataFrame:
    """Count stays, open stays and occupied beds per night and room type through ``report_date``."""
    admissions = _join_room_type(_get_valid_admissions(tables), tables)
    intervals = admissions.withColumn("pool", category("room_type")).selectExpr(
        "pool",
        "bed_id AS resource",
        "admitted AS first_day",
        f"least(discharged, DATE '{report_date}' + 1) AS end_day",
        "is_open AS flagged",
    )
    occupancy = compute_daily_occupancy(intervals.filter("first_day < end_day"))
    return occupancy.toDF(
        "night", "room_type", "stay_count", "open_count", "occupied_beds"
    )


def compute_readmission_rates(tables: Tables, within_days: int = 30) -> DataFrame:
    """Compute the rate of readmission 1 to ``within_days`` days after discharge, per diagnosis.

    The next admission is found with a window over one row per patient and day. This limits skew:
    even a placeholder patient with millions of admissions has at most one row per calendar day.
    """
    admissions = get_dated_admissions(tables).filter("patient_id IS NOT NULL")
    later_days_window = "PARTITION BY patient_id ORDER BY day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    readmission_lookup = (
        admissions.selectExpr(
            "patient_id", "stack(2, admitted, true, discharged, false) AS (day, came)"
        )
        .groupBy("patient_id", "day")
        .agg(*alias_expressions(came="bool_or(came)"))
        .selectExpr(
            "*", f"min(IF(came, day, NULL)) OVER ({later_days_window}) AS returned"
        )
        .filter(f"datediff(returned, day) <= {within_days}")
        .selectExpr("patient_id", "day AS discharged", "returned")
    )
    discharges = admissions.filter("nights >= 0").select(
        "patient_id", "discharged", "diagnosis"
    )
    return (
        salted_lookup_join(discharges, readmission_lookup, ["patient_id", "discharged"])
        .groupBy(category("diagnosis").alias("diagnosis"))
        .agg(
            *alias_expressions(
                discharge_count="count(*)", readmitted_count="count(returned)"
            )
        )
        .selectExpr("*", "readmitted_count / discharge_count AS readmission_rate")
    )
