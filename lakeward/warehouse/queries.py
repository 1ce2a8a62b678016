"""Prebuilt warehouse jobs over a folder of tables. All writes go to a new scratch directory."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.columns import ARRIVAL_COLUMN, alias_expressions
from lakeward.functions.dates import date_key, moment_sql, parse_date
from lakeward.hospital.model import (
    ADMISSIONS,
    APPOINTMENTS,
    CARE_TEAM,
    LOCATION,
    PATIENT,
    STAGING_SCHEMAS,
)
from lakeward.hospital.tables import open_hospital_tables
from lakeward.operators.frames import Tables
from lakeward.operators.joins import salted_lookup_join
from lakeward.operators.numbering import number_rows
from lakeward.operators.versions import filter_received_before, filter_received_since
from lakeward.parallel import run_concurrently
from lakeward.sources.scratch import new_scratch_path
from lakeward.warehouse import scd, star, views
from lakeward.warehouse.calendar import extract_dates
from lakeward.warehouse.facts import resolve_keys
from lakeward.warehouse.reconciliation import reconcile
from lakeward.warehouse.staging import Staging, find_schema_violations, renamed
from lakeward.warehouse.store import MONTH, FactSpec, Warehouse

# Jobs that build history replay these loads. Each load reads rows received before its timestamp.
LOAD_TIMES = (datetime(2025, 1, 1), datetime(2025, 7, 1), datetime(2026, 1, 1))
FIRST_LOAD = LOAD_TIMES[0]
LAST_LOAD = LOAD_TIMES[-1]

_CARE_TEAM_TABLES = ("doctors", "departments", "nurses", "equipment")
_PATIENT_TABLES = ("patients", "appointments", "admissions")
_VALIDITY_COLUMNS = ("start_ts", "end_ts", "is_current")


def _read_with_staging_names(
    spark: SparkSession, folder: str, *table_names: str
) -> Tables:
    """Read all rows of the tables with staging column names, for jobs that skip staging."""
    tables = open_hospital_tables(spark, folder)
    return {name: renamed(tables[name], STAGING_SCHEMAS[name]) for name in table_names}


def _filter_tables_as_of(tables: Tables, load_time: datetime) -> Tables:
    return {
        name: filter_received_before(table, load_time) for name, table in tables.items()
    }


def _get_incremental_rows(
    warehouse: Warehouse,
    tables: Tables,
    load_time: datetime,
    spec: scd.DimensionSpec | FactSpec = PATIENT,
) -> Tables:
    """Return rows received since the target's last load. Reprocessing older rows is a no-op."""
    snapshot = _filter_tables_as_of(tables, load_time)
    last_load = warehouse.last_load(spec)
    return {
        name: filter_received_since(table, last_load)
        for name, table in snapshot.items()
    }


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def _join_dimensions(fact_df: DataFrame, *dimension_dfs: DataFrame) -> DataFrame:
    """Enrich facts with dimension columns, using each dimension's first column as the join key."""
    joined_df, dimension_columns = fact_df, []
    for dimension_df in dimension_dfs:
        joined_df = salted_lookup_join(
            joined_df, dimension_df, dimension_df.columns[:1], keys_from=fact_df
        )
        dimension_columns += dimension_df.columns[1:]
    return joined_df.select(*fact_df.columns, *dimension_columns).drop(MONTH)


def stage_all_tables(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Refresh the staging tables and return source, staged and rejected row counts."""
    tables = open_hospital_tables(spark, folder)
    staging = Staging(spark, new_scratch_path(spark, "staging"))
    return staging.balance(tables, staging.refresh(tables, STAGING_SCHEMAS, strict))


def staging_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return every value that fails staging validation, so it can be corrected at the source."""
    return find_schema_violations(
        open_hospital_tables(spark, folder).load(), STAGING_SCHEMAS
    )


def conform_admissions(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Cast all admission rows to the fact table's types, quarantining those with invalid dates."""
    fields = [
        f for f in STAGING_SCHEMAS["admissions"] if f.name in views.ADMISSION_COLUMNS
    ]
    staging = Staging(spark, new_scratch_path(spark, "staging"))
    staged_tables = staging.refresh(
        open_hospital_tables(spark, folder), {"admissions": fields}, strict
    )
    return staged_tables["admissions"].select(*views.ADMISSION_COLUMNS)


def care_team_view(spark: SparkSession, folder: str) -> DataFrame:
    """Denormalize doctors, departments, nurses and equipment for the care-team dimension."""
    return views.care_teams(_read_with_staging_names(spark, folder, *_CARE_TEAM_TABLES))


def location_view(spark: SparkSession, folder: str) -> DataFrame:
    """Denormalize rooms and beds for the location dimension."""
    return views.locations(_read_with_staging_names(spark, folder, "rooms", "beds"))


def build_appointment_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per appointment, with its latest notification."""
    tables = _read_with_staging_names(spark, folder, "appointments", "notifications")
    return views.appointments_with_latest_notification(tables)


def build_date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Write a date dimension covering every date the facts can reference."""
    tables = open_hospital_tables(spark, folder)
    warehouse = _create_warehouse(spark)
    dates_df = star.get_fact_dates(tables["admissions"], tables["appointments"])
    warehouse.extend_calendar(dates_df, LAST_LOAD)
    return warehouse.calendar.read()


def load_patient_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Merge three patient loads: address is SCD type 2, phone type 1 and identity fields fixed."""
    tables = _read_with_staging_names(spark, folder, "patients")
    warehouse = _create_warehouse(spark)
    for load_time in LOAD_TIMES:
        incremental_tables = _get_incremental_rows(warehouse, tables, load_time)
        warehouse.load_dimension(PATIENT, views.patients(incremental_tables), load_time)
    return warehouse.read(PATIENT).select(
        PATIENT.key, *PATIENT.columns, *_VALIDITY_COLUMNS
    )


def load_care_team_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Merge three care-team loads, tracking specialty and department name as SCD type 2."""
    tables = _read_with_staging_names(spark, folder, *_CARE_TEAM_TABLES)
    warehouse = _create_warehouse(spark)
    for load_time in LOAD_TIMES:
        care_teams_df = views.care_teams(_filter_tables_as_of(tables, load_time))
        warehouse.load_dimension(CARE_TEAM, care_teams_df, load_time)
    return warehouse.read(CARE_TEAM).select(
        CARE_TEAM.key, *care_teams_df.columns, *_VALIDITY_COLUMNS
    )


def load_location_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the new room and bed pairs from three loads into an append-only dimension."""
    tables = _read_with_staging_names(spark, folder, "rooms", "beds")
    warehouse = _create_warehouse(spark)
    for load_time in LOAD_TIMES:
        locations_df = views.locations(_filter_tables_as_of(tables, load_time))
        warehouse.load_dimension(LOCATION, locations_df, load_time)
    return warehouse.read(LOCATION).select(LOCATION.key, *locations_df.columns)


def _get_patients_with_placeholders(tables: Tables) -> DataFrame:
    appointments_df, admissions_df = (
        tables[name].select("patient_id") for name in ("appointments", "admissions")
    )
    return scd.with_placeholders(
        views.patients(tables), appointments_df.union(admissions_df)
    )


def scd_classify_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change class of each patient's latest row against the first load's dimension."""
    tables = _read_with_staging_names(spark, folder, *_PATIENT_TABLES)
    dimension_df = _get_patients_with_placeholders(
        _filter_tables_as_of(tables, FIRST_LOAD)
    )
    classified_df = scd.classify(views.patients(tables), dimension_df, PATIENT)
    return classified_df.select("patient_id", "change_class")


def scd_fixed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name, birth date and gender changes since the first load that a merge rejects."""
    tables = _read_with_staging_names(spark, folder, "patients")
    dimension_df = views.patients(_filter_tables_as_of(tables, FIRST_LOAD))
    rejected_df = scd.get_fixed_attribute_changes(
        scd.classify(views.patients(tables), dimension_df, PATIENT), PATIENT
    )
    return rejected_df.replace("dob", "date_of_birth", "column_name")


def scd_inferred_members(spark: SparkSession, folder: str) -> DataFrame:
    """Create inferred members for late-arriving patients and populate them on arrival."""
    tables = _read_with_staging_names(spark, folder, *_PATIENT_TABLES)
    warehouse = _create_warehouse(spark)
    spec = replace(PATIENT, fixed=(), versioned=(), overwritten=())
    for load_time in LOAD_TIMES:
        source_df = _get_patients_with_placeholders(
            _get_incremental_rows(warehouse, tables, load_time)
        )
        warehouse.load_dimension(spec, source_df, load_time)
    dimension_df = warehouse.read(spec)
    return dimension_df.select(
        spec.key, *spec.columns, "start_ts", "filled_ts", "is_inferred"
    )


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive surrogate keys to doctor-patient pairs, starting with the first load."""
    business_key = ["doctor_id", "patient_id"]
    pairs_df = (
        open_hospital_tables(spark, folder)["appointments"]
        .dropna(subset=business_key)
        .groupBy(*business_key)
        .agg(
            *alias_expressions(
                batch_no=f"IF(min({ARRIVAL_COLUMN}) < {moment_sql(FIRST_LOAD)}, 1, 2)"
            )
        )
    )
    numbered_df = number_rows(pairs_df, ["batch_no", *business_key], "surrogate_key")
    return numbered_df.select(*pairs_df.columns, "surrogate_key")


def load_admission_fact(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Load the admission fact and its dimensions, and return the facts with business keys."""
    tables = _read_with_staging_names(
        spark, folder, "admissions", "patients", "rooms", "beds"
    )
    warehouse = _create_warehouse(spark)
    dates_df = extract_dates(tables["admissions"], *star.ADMISSION_DATE_COLUMNS)
    run_concurrently(
        spark,
        lambda: warehouse.extend_calendar(dates_df, LAST_LOAD),
        lambda: warehouse.load_dimension(PATIENT, views.patients(tables), LAST_LOAD),
        lambda: warehouse.load_dimension(LOCATION, views.locations(tables), LAST_LOAD),
    )
    pending = warehouse.pending_facts(ADMISSIONS, views.admissions(tables))
    star.load_admissions(warehouse, pending, LAST_LOAD, strict)
    return _join_dimensions(
        warehouse.read(ADMISSIONS),
        warehouse.read(PATIENT).select(PATIENT.key, *PATIENT.business_key),
        warehouse.read(LOCATION).select(LOCATION.key, *LOCATION.business_key),
    )


def load_appointment_fact(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Load the appointment fact and its dimensions, and return the facts with business keys."""
    tables = _read_with_staging_names(
        spark, folder, "appointments", "patients", *_CARE_TEAM_TABLES
    )
    warehouse = _create_warehouse(spark)
    dates_df = extract_dates(tables["appointments"], *star.APPOINTMENT_DATE_COLUMNS)
    run_concurrently(
        spark,
        lambda: warehouse.extend_calendar(dates_df, LAST_LOAD),
        lambda: warehouse.load_dimension(PATIENT, views.patients(tables), LAST_LOAD),
        lambda: warehouse.load_dimension(
            CARE_TEAM, views.care_teams(tables), LAST_LOAD
        ),
    )
    pending = warehouse.pending_facts(APPOINTMENTS, views.appointments(tables))
    star.load_appointments(warehouse, pending, LAST_LOAD, strict)
    return _join_dimensions(
        warehouse.read(APPOINTMENTS),
        warehouse.read(PATIENT).select(PATIENT.key, *PATIENT.business_key),
        warehouse.read(CARE_TEAM).select(CARE_TEAM.key, *CARE_TEAM.business_key),
    )


def incremental_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append new appointments over three loads, keyed to the patient version current at load time.

    Each load reads only the rows received since the previous load, plus rows deferred because
    their patient was not yet in the dimension.
    """
    tables = _read_with_staging_names(spark, folder, "appointments", "patients")
    warehouse = _create_warehouse(spark)
    measures = ("appointment_date_key", "status", "no_show")
    fact_spec = FactSpec(
        "fact_visits",
        ("appointment_id", PATIENT.key, *measures),
        "appointment_date_key",
    )

    def resolve_dimension_keys(df: DataFrame) -> DataFrame:
        with_date_key_df = df.withColumn(
            "appointment_date_key", date_key(parse_date("appointment_date"))
        )
        patient_keys_df = warehouse.current(PATIENT).select("patient_id", PATIENT.key)
        return resolve_keys(with_date_key_df, {PATIENT.key: [patient_keys_df]})

    for load_time in LOAD_TIMES:
        patients_df = views.patients(
            _get_incremental_rows(warehouse, tables, load_time)
        )
        appointments_df = views.appointments(
            _get_incremental_rows(warehouse, tables, load_time, fact_spec)
        )
        pending, _ = run_concurrently(
            spark,
            partial(
                warehouse.pending_facts, fact_spec, appointments_df, with_waiting=True
            ),
            partial(warehouse.load_dimension, PATIENT, patients_df, load_time),
        )
        warehouse.load_facts(fact_spec, pending, resolve_dimension_keys, load_time)
    versions_df = warehouse.read(PATIENT).selectExpr(
        PATIENT.key, "patient_id", "start_ts AS version_start_ts"
    )
    fact_df = _join_dimensions(warehouse.read(fact_spec), versions_df)
    return fact_df.select(
        "appointment_id", *versions_df.columns, *measures, "load_date"
    )


def load_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Stage and load the star schema, and return per-table row counts and total admission cost."""
    staging = Staging(spark, new_scratch_path(spark, "staging"))
    warehouse = _create_warehouse(spark)
    star.stage_and_load(
        open_hospital_tables(spark, folder), staging, warehouse, LAST_LOAD
    )
    total_cost = (
        warehouse.read(ADMISSIONS)
        .selectExpr("CAST(sum(total_cost) AS decimal(28, 2))")
        .scalar()
    )
    is_admissions = F.col("table_name") == ADMISSIONS.name
    return star.count_loaded_rows(warehouse).withColumn(
        "total_cost", F.when(is_admissions, total_cost)
    )


def reconcile_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star schema, then reconcile source admissions and appointments with the facts."""
    tables = open_hospital_tables(spark, folder)
    warehouse = _create_warehouse(spark)
    schemas = {name: STAGING_SCHEMAS[name] for name in star.SOURCE_TABLES}
    staged_tables = Staging(spark, new_scratch_path(spark, "staging")).refresh(
        tables, schemas
    )
    star.load_warehouse(staged_tables, warehouse, LAST_LOAD)
    return reconcile(tables, staged_tables, warehouse).totals
