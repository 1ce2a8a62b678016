"""Predefined reports and predictions over the hospital tables in a directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lakeward.analytics import models, stays, visits
from lakeward.analytics.dashboard import refresh_dashboard
from lakeward.hospital.model import STAGING_SCHEMAS
from lakeward.hospital.tables import open_hospital_tables
from lakeward.sources.scratch import new_scratch_path
from lakeward.sources.tables import StoredTable
from lakeward.warehouse.staging import Staging
from lakeward.warehouse.star import SOURCE_TABLES, load_warehouse
from lakeward.warehouse.store import Warehouse

REPORT_DAY = date(2025, 12, 31)
SCORE_FROM = date(2025, 7, 1)


def dashboard_refresh(
    spark: SparkSession, folder: str, load_time: datetime = datetime(2026, 1, 1)
) -> DataFrame:
    """Load the star schema and refresh the dashboard metrics from it."""
    workspace = new_scratch_path(spark, "dashboard")
    warehouse = Warehouse(spark, f"{workspace}/warehouse")
    schemas = {name: STAGING_SCHEMAS[name] for name in SOURCE_TABLES}
    staged = Staging(spark, f"{workspace}/staging").refresh(
        open_hospital_tables(spark, folder), schemas
    )
    load_warehouse(staged, warehouse, load_time)
    return refresh_dashboard(
        warehouse, StoredTable(spark, f"{workspace}/figures"), load_time
    )


def admission_cost_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up admissions, cost and length of stay by year, quarter and room type."""
    return stays.compute_cost_rollup(open_hospital_tables(spark, folder))


def daily_bed_occupancy(
    spark: SparkSession, folder: str, until: date = REPORT_DAY
) -> DataFrame:
    """Count stays and occupied beds per night and room type."""
    return stays.compute_bed_occupancy(open_hospital_tables(spark, folder), until)


def readmission_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 30-day readmission rate per diagnosis."""
    return stays.compute_readmission_rates(open_hospital_tables(spark, folder))


def no_show_by_specialty(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly appointments and no-show rates per specialty, with a 3-month moving rate."""
    return visits.aggregate_no_shows_by_specialty(open_hospital_tables(spark, folder))


def no_show_by_reminders(spark: SparkSession, folder: str) -> DataFrame:
    """Compute no-show rates by reminder count and booking lead time."""
    return visits.aggregate_no_shows_by_reminders(open_hospital_tables(spark, folder))


def point_in_time_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the version of the patient record in effect on each appointment date."""
    return visits.join_patient_as_of_appointment(open_hospital_tables(spark, folder))


def patient_activity_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate appointments, admissions, medical history and reminders to one row per patient."""
    return visits.aggregate_patient_activity(open_hospital_tables(spark, folder))


def predict_no_show(
    spark: SparkSession, folder: str, start: date = SCORE_FROM
) -> DataFrame:
    """Predict no-show probabilities from ``start`` onward, training on earlier appointments."""
    return models.predict_no_show_probabilities(
        open_hospital_tables(spark, folder), start
    )


def estimate_admission_cost(
    spark: SparkSession, folder: str, start: date = SCORE_FROM
) -> DataFrame:
    """Predict admission costs from ``start`` onward, to impute missing costs and find outliers."""
    return models.predict_admission_costs(open_hospital_tables(spark, folder), start)
