"""Load the hospital star schema: four dimensions, then the two fact tables that reference them."""

from collections.abc import Callable, Collection
from datetime import datetime

from pyspark.sql import DataFrame

from lakeward.functions.columns import alias_expressions
from lakeward.hospital.model import (
    ADMISSIONS,
    APPOINTMENTS,
    CARE_TEAM,
    LOCATION,
    PATIENT,
    STAGING_SCHEMAS,
)
from lakeward.operators.frames import Tables, count_rows, union_all
from lakeward.operators.joins import salted_lookup_join
from lakeward.parallel import run_concurrently
from lakeward.quality.keys import KeyColumn, check_keys
from lakeward.warehouse import views
from lakeward.warehouse.calendar import extract_dates
from lakeward.warehouse.facts import get_first_member_keys, resolve_keys
from lakeward.warehouse.staging import Staging
from lakeward.warehouse.store import DATE_DIMENSION_TABLE, MONTH, FactSpec, Warehouse

ADMISSION_DATE_COLUMNS = ("admission_date", "discharge_date")
APPOINTMENT_DATE_COLUMNS = ("appointment_date",)

SOURCE_TABLES = tuple(
    n for n in STAGING_SCHEMAS if n not in ("medical_history", "notifications")
)
DIMENSIONS = (PATIENT, LOCATION, CARE_TEAM)
FACTS = (ADMISSIONS, APPOINTMENTS)


def get_fact_dates(admissions: DataFrame, appointments: DataFrame) -> DataFrame:
    """Return every ``day`` that the date dimension must cover for the two fact tables."""
    return extract_dates(admissions, *ADMISSION_DATE_COLUMNS).union(
        extract_dates(appointments, *APPOINTMENT_DATE_COLUMNS)
    )


def load_admissions(
    warehouse: Warehouse,
    pending_df: DataFrame,
    load_time: datetime,
    strict: bool = False,
) -> None:
    """Append pending admissions, using the room's first bed if the given bed is not in the room."""

    def resolve_dimension_keys(df: DataFrame) -> DataFrame:
        locations = warehouse.read(LOCATION)
        lookups = {
            PATIENT.key: [warehouse.current(PATIENT).select("patient_id", PATIENT.key)],
            LOCATION.key: [
                locations.select("room_id", "bed_id", LOCATION.key),
                get_first_member_keys(
                    locations, LOCATION.key, per="room_id", by="bed_id"
                ),
            ],
        }
        return resolve_keys(
            df, lookups, warehouse.calendar.read(), ADMISSION_DATE_COLUMNS
        )

    warehouse.load_facts(
        ADMISSIONS, pending_df, resolve_dimension_keys, load_time, strict
    )


def load_appointments(
    warehouse: Warehouse,
    pending_df: DataFrame,
    load_time: datetime,
    strict: bool = False,
) -> None:
    """Append pending appointments, using the doctor's care team with the lowest equipment ID."""

    def resolve_dimension_keys(df: DataFrame) -> DataFrame:
        teams = warehouse.current(CARE_TEAM)
        lookups = {
            PATIENT.key: [warehouse.current(PATIENT).select("patient_id", PATIENT.key)],
            CARE_TEAM.key: [
                get_first_member_keys(
                    teams, CARE_TEAM.key, per="doctor_id", by="equip_id"
                )
            ],
        }
        return resolve_keys(
            df, lookups, warehouse.calendar.read(), APPOINTMENT_DATE_COLUMNS
        )

    warehouse.load_facts(
        APPOINTMENTS, pending_df, resolve_dimension_keys, load_time, strict
    )


def load_warehouse(
    staged: Tables,
    warehouse: Warehouse,
    load_time: datetime,
    encrypted_columns: Collection[str] = (),
    strict: bool = False,
) -> None:
    """Load all six tables from staging. Rerun with the same load time to resume if interrupted.

    Pass ``encrypted_columns`` so that their random tokens cannot affect latest-row selection.
    """
    if encrypted_columns:
        staged = {name: staged[name].drop(*encrypted_columns) for name in SOURCE_TABLES}

    def get_pending_facts(
        fact: FactSpec, name: str, view: Callable[[Tables], DataFrame]
    ) -> DataFrame:
        if warehouse.has_finished(fact, load_time):
            return view(staged).limit(0)
        return warehouse.pending_uploads(
            fact, staged[name], lambda df: view({name: df})
        )

    def prepare_facts() -> list[DataFrame]:
        sources = run_concurrently(
            warehouse.spark,
            lambda: get_pending_facts(ADMISSIONS, "admissions", views.admissions),
            lambda: get_pending_facts(APPOINTMENTS, "appointments", views.appointments),
        )
        warehouse.extend_calendar(get_fact_dates(*sources), load_time)
        return sources

    (admissions, appointments), *_ = run_concurrently(
        warehouse.spark,
        prepare_facts,
        lambda: warehouse.load_dimension(PATIENT, views.patients(staged), load_time),
        lambda: warehouse.load_dimension(
            CARE_TEAM, views.care_teams(staged), load_time
        ),
        lambda: warehouse.load_dimension(LOCATION, views.locations(staged), load_time),
    )
    run_concurrently(
        warehouse.spark,
        lambda: load_admissions(warehouse, admissions, load_time, strict),
        lambda: load_appointments(warehouse, appointments, load_time, strict),
    )


def stage_and_load(
    tables: Tables,
    staging: Staging,
    warehouse: Warehouse,
    load_time: datetime,
    strict: bool = False,
) -> None:
    """Refresh staging and, if that succeeds, load the warehouse from it."""
    staged = staging.refresh(tables, STAGING_SCHEMAS, strict)
    load_warehouse(staged, warehouse, load_time, strict=strict)


def read_star(warehouse: Warehouse) -> Tables:
    """Return all six star schema tables, keyed by name."""
    tables = {spec.name: warehouse.read(spec) for spec in (*DIMENSIONS, *FACTS)}
    return {DATE_DIMENSION_TABLE: warehouse.calendar.read(), **tables}


def check_star_keys(tables: Tables) -> DataFrame:
    """Run `check_keys` on the primary and foreign keys of the tables from `read_star`.

    Only the date keys of fact tables are nullable.
    """
    keys = [
        KeyColumn(DATE_DIMENSION_TABLE, "date_key"),
        *(KeyColumn(d.name, d.key) for d in DIMENSIONS),
    ]
    dimension_by_key = {spec.key: spec.name for spec in DIMENSIONS}
    for fact in FACTS:
        keys.append(KeyColumn(fact.name, fact.columns[0]))
        keys += [
            KeyColumn(
                fact.name,
                column,
                dimension_by_key.get(column, DATE_DIMENSION_TABLE),
                column not in dimension_by_key,
            )
            for column in fact.columns
            if column.endswith("_key")
        ]
    return check_keys(tables, keys)


def count_loaded_rows(warehouse: Warehouse) -> DataFrame:
    """Return each table's stored ``row_count``, with quarantined facts as ``rejected_rows``."""
    rejects = {fact.name: warehouse.rejects(fact).read() for fact in FACTS}
    return count_rows(row_count=read_star(warehouse), rejected_rows=rejects)


def count_facts_by_month(warehouse: Warehouse) -> DataFrame:
    """Compute monthly control totals for the stored fact tables.

    The row count equals the distinct ID count unless a fact was duplicated. Patients are counted
    by joining on the stored surrogate keys.
    """
    facts = union_all(
        warehouse.read(fact).selectExpr(
            f"'{fact.name}' AS fact_table",
            MONTH,
            PATIENT.key,
            f"{fact.columns[0]} AS id",
            cost_expr,
        )
        for fact, cost_expr in [(ADMISSIONS, "total_cost"), (APPOINTMENTS, "NULL")]
    )
    patients = warehouse.read(PATIENT).select(PATIENT.key, "patient_id")
    aggregations = alias_expressions(
        fact_rows="count(*)",
        distinct_ids="count(DISTINCT id)",
        distinct_patients="count(DISTINCT patient_id)",
        total_cost="CAST(sum(total_cost) AS decimal(28, 2))",
    )
    return (
        salted_lookup_join(facts, patients, [PATIENT.key])
        .groupBy("fact_table", MONTH)
        .agg(*aggregations)
    )
