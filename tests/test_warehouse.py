"""All people and addresses in these tests are synthetic."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from lakeward.hospital.model import ADMISSIONS, APPOINTMENTS, STAGING_SCHEMAS
from lakeward.hospital.privacy import POLICY, WAREHOUSE_POLICY
from lakeward.operators import joins
from lakeward.operators.frames import literal_frame
from lakeward.operators.versions import newest_rows
from lakeward.sources import files
from lakeward.sources.files import create_whole
from lakeward.sources.scratch import written
from lakeward.warehouse import scd, store
from lakeward.warehouse.calendar import extract_dates
from lakeward.warehouse.facts import get_first_member_keys, resolve_keys
from lakeward.warehouse.queries import incremental_fact_load
from lakeward.warehouse.reconciliation import reconcile
from lakeward.warehouse.staging import (
    STAGING_DATE_TYPE,
    StagingField,
    RowsRejected,
    Staging,
    apply_policy_to_schemas,
)
from lakeward.warehouse.star import (
    check_star_keys,
    load_warehouse,
    read_star,
    stage_and_load,
)
from lakeward.warehouse.store import FactSpec, Warehouse
from tests.comparison import get_query_plan, collect_sorted_rows

FIRST, SECOND, THIRD = (datetime(2025, month, 1) for month in (1, 2, 3))

PERSON_DIMENSION = scd.DimensionSpec(
    name="dim_person",
    key="person_key",
    business_key=("id",),
    attributes=("name", "phone", "address"),
    fixed=("name",),
    versioned=("address",),
    overwritten=("phone",),
)
PERSON_SCHEMA = "id bigint, name string, phone string, address string"
VISIT_FACT = FactSpec(
    "fact_visits", ("visit_id", "person_key", "day_key"), dated_by="day_key"
)


@pytest.fixture
def warehouse(spark, folder):
    return Warehouse(spark, folder)


def test_staging_casts_valid_rows_and_quarantines_invalid_rows(frame, spark, folder):
    code_field = StagingField("short_code", width=2, renames="code")
    fields = [
        StagingField("cost", "decimal(18,2)"),
        StagingField("day", STAGING_DATE_TYPE),
        code_field,
    ]
    schema = "cost string, day string, code string, received_at timestamp_ntz"
    valid_row = ("7", "2024-02-29", "\U00020bb7é", FIRST)
    invalid_row = ("seven", "2023-02-29", "abc", FIRST)
    staging = Staging(spark, folder)
    tables = {"t": frame([valid_row, valid_row, invalid_row], schema)}
    expected_rows = [(Decimal("7.00"), datetime(2024, 2, 29), "\U00020bb7é", FIRST)] * 2

    for _ in range(2):
        staged = staging.refresh(tables, {"t": fields})
    assert collect_sorted_rows(staged["t"]) == expected_rows
    assert collect_sorted_rows(staging.balance(tables, staged)) == [("t", 3, 2, 1)]
    (rejected_row,) = staging.quarantine.read().collect()
    expected_reasons = [
        ("cost", "bad_value", 5),
        ("day", "bad_date", 10),
        ("code", "too_long", 3),
    ]
    assert (
        rejected_row.reasons == expected_reasons
        and '"cost":"seven"' in rejected_row.row_json
    )

    with pytest.raises(RowsRejected):
        staging.refresh(
            {"t": frame([valid_row, invalid_row], schema)}, {"t": fields}, strict=True
        )
    assert collect_sorted_rows(staging.zone.tables()["t"]) == expected_rows
    assert (
        staging.refresh(tables, {"t": [StagingField("code")]}, strict=True)["t"].count()
        == 3
    )


def test_policy_cannot_convert_measure_to_string():
    with pytest.raises(ValueError, match="total_cost"):
        apply_policy_to_schemas(STAGING_SCHEMAS, POLICY)
    schemas = apply_policy_to_schemas(STAGING_SCHEMAS, WAREHOUSE_POLICY)
    fields = {
        field.name: field for field in (*schemas["doctors"], *schemas["patients"])
    }
    assert fields["salary"].data_type == "string"
    assert (fields["phone"].width, fields["national_id"].width) == (50, None)


def test_dimension_load_applies_changes_by_scd_type(frame, warehouse):
    initial_df = frame(
        [(person_id, "Ash", "1", "Elm Row") for person_id in range(1, 7)], PERSON_SCHEMA
    )
    warehouse.load_dimension(
        PERSON_DIMENSION,
        scd.with_placeholders(initial_df, frame([(7,)], "id long")),
        FIRST,
    )
    updates = [
        (1, "Ash", "1", "Elm Row"),
        (2, "Ash", None, "Elm Row"),
        (3, "Ash", "1", None),
        (4, "Ash", "2", "Oak Row"),
        (5, "ash", "2", "Oak Row"),
        (7, "Fir", "3", "Bay Row"),
        (8, "Yew", "4", "Bay Row"),
    ]
    for load_time in (SECOND, SECOND, THIRD):
        warehouse.load_dimension(
            PERSON_DIMENSION, frame(updates, PERSON_SCHEMA), load_time
        )

    assert collect_sorted_rows(warehouse.read(PERSON_DIMENSION)) == [
        (1, 1, "Ash", "1", "Elm Row", FIRST, None, True, None, False),
        (2, 2, "Ash", None, "Elm Row", FIRST, None, True, None, False),
        (3, 3, "Ash", "1", "Elm Row", FIRST, SECOND, False, None, False),
        (4, 4, "Ash", "1", "Elm Row", FIRST, SECOND, False, None, False),
        (5, 5, "Ash", "1", "Elm Row", FIRST, None, True, None, False),
        (6, 6, "Ash", "1", "Elm Row", FIRST, None, True, None, False),
        (7, 7, "Fir", "3", "Bay Row", FIRST, None, True, SECOND, False),
        (8, 3, "Ash", "1", None, SECOND, None, True, None, False),
        (9, 4, "Ash", "2", "Oak Row", SECOND, None, True, None, False),
        (10, 8, "Yew", "4", "Bay Row", SECOND, None, True, None, False),
    ]
    rejected_df = warehouse.rejects(PERSON_DIMENSION).read()
    assert collect_sorted_rows(rejected_df) == [
        (*updates[4], SECOND),
        (*updates[4], THIRD),
    ]


def test_rejected_load_leaves_dimension_unchanged(frame, warehouse):
    warehouse.load_dimension(
        PERSON_DIMENSION, frame([(1, "Ash", "1", "Elm Row")], PERSON_SCHEMA), SECOND
    )
    before = collect_sorted_rows(warehouse.read(PERSON_DIMENSION))
    duplicate_keys_df = frame(
        [(1, "Ash", "1", "Oak Row"), (1, "Ash", "1", "Bay Row")], PERSON_SCHEMA
    )
    with pytest.raises(ValueError, match="several rows"):
        warehouse.load_dimension(PERSON_DIMENSION, duplicate_keys_df, THIRD)
    with pytest.raises(ValueError, match="later than"):
        warehouse.load_dimension(PERSON_DIMENSION, duplicate_keys_df.limit(1), FIRST)
    assert collect_sorted_rows(warehouse.read(PERSON_DIMENSION)) == before


def test_column_cannot_have_multiple_scd_types():
    with pytest.raises(ValueError):
        replace(PERSON_DIMENSION, fixed=("name", "phone"))


def test_first_member_keys_use_ascending_order_with_nulls_last(frame):
    rows = [(1, 5, None), (4, 5, 9), (7, 5, 8), (2, 6, None)]
    members_df = frame(rows, "key int, room int, bed int")
    assert collect_sorted_rows(
        get_first_member_keys(members_df, "key", per="room", by="bed")
    ) == [(5, 7), (6, 2)]


def test_facts_with_late_arriving_dimensions_are_retried_and_loaded_once(
    frame, warehouse
):
    visits_df = frame(
        [
            (1, 1, "2024-02-29"),
            (2, 1, None),
            (3, 2, "2025-01-01"),
            (4, 1, "2024-02-30"),
        ],
        "visit_id bigint, id bigint, day string",
    )

    def resolve(df):
        people_df = warehouse.current(PERSON_DIMENSION).select("id", "person_key")
        return resolve_keys(
            df, {"person_key": [people_df]}, warehouse.calendar.read(), ["day"]
        )

    def load(load_time, strict=False):
        pending_df = warehouse.pending_facts(VISIT_FACT, visits_df)
        warehouse.load_facts(VISIT_FACT, pending_df, resolve, load_time, strict)

    def collect_rejects():
        return collect_sorted_rows(
            warehouse.rejects(VISIT_FACT).read(), "visit_id", "unresolved_keys"
        )

    warehouse.extend_calendar(extract_dates(visits_df.filter("id = 1"), "day"), FIRST)
    warehouse.load_dimension(
        PERSON_DIMENSION, frame([(1, "Ash", "1", "Elm Row")], PERSON_SCHEMA), FIRST
    )
    with pytest.raises(RowsRejected):
        load(FIRST, strict=True)
    assert not warehouse.table(VISIT_FACT).exists()
    load(FIRST)
    assert collect_rejects() == [(3, "person_key,day_key"), (4, "day_key")]

    warehouse.extend_calendar(extract_dates(visits_df.filter("id = 2"), "day"), SECOND)
    updates_df = frame(
        [(1, "Ash", "1", "Oak Row"), (2, "Fir", "2", "Bay Row")], PERSON_SCHEMA
    )
    warehouse.load_dimension(PERSON_DIMENSION, updates_df, SECOND)
    for load_time in (SECOND, THIRD):
        load(load_time)
    assert collect_sorted_rows(warehouse.read(VISIT_FACT)) == [
        (1, 1, 20240229, FIRST, 202402),
        (2, 1, None, FIRST, 0),
        (3, 3, 20250101, SECOND, 202501),
    ]
    assert collect_rejects() == [(4, "day_key")]
    assert warehouse.calendar.read().count() == 366 + 365


@pytest.mark.parametrize("failing", [None, "/rejects/", "/visits"])
def test_incremental_load_retries_rejected_facts(
    frame, warehouse, monkeypatch, failing
):
    fact_spec = replace(VISIT_FACT, name="visits")

    def load(rows, person_ids, load_time):
        members_df = frame(
            [(person_id, person_id) for person_id in person_ids],
            "id bigint, person_key bigint",
        )
        batch_df = frame(rows, "visit_id bigint, id bigint, day_key int")
        pending_df = warehouse.pending_facts(fact_spec, batch_df, with_waiting=True)
        resolve = partial(resolve_keys, members={"person_key": [members_df]})
        warehouse.load_facts(fact_spec, pending_df, resolve, load_time)

    def create_or_fail(spark, path, content):
        if path.startswith(warehouse.path + failing):
            raise InterruptedError
        create_whole(spark, path, content)

    load(
        [(1, 1, 20240101), (2, 2, 20240102), (3, 2, 20240103), (4, 9, None)], [1], FIRST
    )
    second_load_args = [(1, 2, 20250101), (3, 2, 20250103)], [1, 2], SECOND
    if failing:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(files, "create_whole", create_or_fail)
            load(*second_load_args)
        assert warehouse.last_load(fact_spec) == FIRST
    load(*second_load_args)
    expected_rows = [
        (1, 1, 20240101, FIRST),
        (2, 2, 20240102, SECOND),
        (3, 2, 20250103, SECOND),
    ]
    assert (
        collect_sorted_rows(warehouse.read(fact_spec).drop("month_key"))
        == expected_rows
    )
    assert collect_sorted_rows(warehouse.rejects(fact_spec).read(), "visit_id") == [
        (4,)
    ]


def test_incremental_loads_read_only_new_rows_and_materialize_once(
    spark, sample_tables, monkeypatch
):
    plans = []

    def written_spy(df):
        plans.append(get_query_plan(df, "formatted"))
        return written(df)

    monkeypatch.setattr(store, "written", written_spy)
    incremental_fact_load(spark, sample_tables)
    assert ["GreaterThanOrEqual(received_at" in plan for plan in plans] == [
        False,
        True,
        True,
    ]


def load_visits(warehouse, visits_df, load_time, with_waiting=False):
    """Load visits against a dimension containing only person 1 and return the pending rows."""
    members_df = literal_frame(
        warehouse.spark, [(1, 1)], "id bigint, person_key bigint"
    )
    pending_df = warehouse.pending_facts(VISIT_FACT, visits_df, with_waiting)
    resolve = partial(resolve_keys, members={"person_key": [members_df]})
    warehouse.load_facts(VISIT_FACT, pending_df, resolve, load_time)
    return pending_df


@pytest.fixture
def copied_plans(monkeypatch):
    """Capture the query plan of every DataFrame the warehouse materializes."""
    plans = []
    monkeypatch.setattr(
        store, "written", lambda df: plans.append(get_query_plan(df)) or written(df)
    )
    return plans


def test_rejects_are_checked_against_new_and_loaded_ids_in_one_shuffle(
    spark_at_scale, folder, copied_plans
):
    warehouse = Warehouse(spark_at_scale, folder)
    make_visits = partial(
        literal_frame, spark_at_scale, schema="visit_id long, id long, day_key int"
    )
    initial_rows = [
        (1, 1, 1),
        (2, 9, 1),
        (2, 9, 1),
        (3, 9, 1),
        (9, 9, 1),
        (9, 1, 1),
        (None, 9, 1),
    ]
    load_visits(warehouse, make_visits(initial_rows), FIRST)
    batch_df = make_visits([(1, 1, 2), (3, 1, 2), (4, 1, 2), (4, 1, 2), (None, 1, 2)])
    pending_df = load_visits(warehouse, batch_df, SECOND, with_waiting=True)
    assert collect_sorted_rows(pending_df) == [
        (None, 1, 2),
        (None, 9, 1),
        *[(2, 9, 1)] * 2,
        (3, 1, 2),
        *[(4, 1, 2)] * 2,
    ]
    assert copied_plans[-1].count("Exchange") == 1 and "Join" not in copied_plans[-1]


@pytest.fixture(params=[True, False], ids=["few", "many"])
def keys_are_few(request, monkeypatch):
    """Run a test once with broadcast keys and once with the broadcast limit exceeded."""
    if not request.param:
        monkeypatch.setattr(joins, "MAX_PICKED_KEYS", 1)
    return request.param


def test_loaded_facts_are_filtered_out_before_shuffle(
    spark_at_scale, folder, copied_plans, keys_are_few
):
    warehouse = Warehouse(spark_at_scale, folder)
    schema = "visit_id long, id long, day_key int, received_at timestamp_ntz"
    uploads_df = literal_frame(
        spark_at_scale, [(n // 2, 1, n, FIRST) for n in range(10)], schema
    )
    load_visits(warehouse, newest_rows(uploads_df.filter("visit_id < 3")), FIRST)
    pending_df = warehouse.pending_uploads(VISIT_FACT, uploads_df, newest_rows)
    assert collect_sorted_rows(pending_df, "visit_id", "day_key") == [(3, 7), (4, 9)]
    assert (
        "LeftSemi" in copied_plans[-1].partition("Exchange hash")[2]
    ) == keys_are_few


def test_key_lookup_is_repeated_only_for_reject_candidates(
    spark_at_scale, folder, keys_are_few
):
    warehouse = Warehouse(spark_at_scale, folder)
    lookup_row_counts = []
    rows = [
        (1, 1, 1),
        (2, 1, 1),
        (3, 1, 1),
        (3, 9, 1),
        (4, 9, 1),
        (None, 1, 1),
        (None, 9, 1),
    ]
    visits_df = literal_frame(
        spark_at_scale, rows, "visit_id long, id long, day_key int"
    )
    members_df = literal_frame(spark_at_scale, [(1, 1)], "id long, person_key long")

    def resolve(df):
        lookup_row_counts.append(df.count())
        return resolve_keys(df, {"person_key": [members_df]})

    warehouse.load_facts(VISIT_FACT, visits_df, resolve, FIRST)
    assert collect_sorted_rows(warehouse.read(VISIT_FACT), "visit_id") == [
        (None,),
        (1,),
        (2,),
        (3,),
    ]
    rejected_df = warehouse.rejects(VISIT_FACT).read()
    assert collect_sorted_rows(rejected_df, "visit_id", "id") == [
        (None, 9),
        (3, 9),
        (4, 9),
    ]
    assert lookup_row_counts == ([7, 5] if keys_are_few else [7])


def test_full_row_comparison_runs_only_on_changed_members(
    spark_at_scale, folder, monkeypatch, keys_are_few
):
    warehouse = Warehouse(spark_at_scale, folder)
    make_df = partial(literal_frame, spark_at_scale)
    initial_df = make_df(
        [(person_id, "Ash", "1", None) for person_id in (None, 1, 2, 3)], PERSON_SCHEMA
    )
    warehouse.load_dimension(
        PERSON_DIMENSION,
        scd.with_placeholders(initial_df, make_df([(4,)], "id long")),
        FIRST,
    )
    compared_row_counts = []
    original_classify = scd.classify

    def classify_spy(source, open_versions, spec):
        compared_row_counts.extend([source.count(), open_versions.count()])
        return original_classify(source, open_versions, spec)

    monkeypatch.setattr(scd, "classify", classify_spy)
    updates = [
        (None, "Ash", "2", None),
        (1, "Ash", "1", None),
        (2, "Ash", None, "1"),
        (4, None, None, None),
        (5, "Ash", "1", None),
    ]
    changes_df = scd.find_changes(
        warehouse.read(PERSON_DIMENSION),
        make_df(updates, PERSON_SCHEMA),
        PERSON_DIMENSION,
        5,
    )
    expected_classes = [
        (None, "changing"),
        (2, "historical"),
        (4, "inferred"),
        (5, "new"),
    ]
    assert collect_sorted_rows(changes_df, "id", "change_class") == expected_classes
    assert compared_row_counts == ([4, 3] if keys_are_few else [5, 5])


@pytest.fixture
def star(spark, made_tables, folder):
    """Return the uploads, staging tables and warehouse for a synthetic one-bed hospital."""
    admission = {"admission_date": "2024-01-05", "patient_id": 1, "room_id": 1}
    rebilled = admission | {
        "admission_id": 1,
        "total_cost": 20,
        "received_at": datetime(2024, 2, 9),
    }
    uploads = made_tables(
        patients=[{"patient_id": 1}],
        rooms=[{"room_id": 1}],
        doctors=[{"doctor_id": 1}],
        admissions=[
            admission | {"admission_id": 1, "total_cost": 10},
            *[rebilled] * 2,
            admission | {"admission_id": 2, "total_cost": -3},
            admission | {"admission_id": 3, "patient_id": 9, "room_id": 9},
            admission | {"admission_id": 4, "room_id": None, "total_cost": 40},
            admission | {"admission_date": "2024-02-30", "total_cost": 50},
            admission | {"total_cost": 60},
        ],
        appointments=[
            {"appointment_id": n, "patient_id": 1, "doctor_id": n} for n in (1, 2)
        ],
    )
    staging = Staging(spark, f"{folder}/staging")
    warehouse = Warehouse(spark, f"{folder}/star")
    stage_and_load(uploads, staging, warehouse, FIRST)
    return uploads, staging.zone.tables(), warehouse


def test_restart_skips_completed_fact_loads(star, copied_plans):
    _, staged, warehouse = star
    before = {
        name: collect_sorted_rows(df) for name, df in read_star(warehouse).items()
    }
    load_warehouse(staged, warehouse, FIRST)
    assert copied_plans == []
    assert {
        name: collect_sorted_rows(df) for name, df in read_star(warehouse).items()
    } == before


def test_reconciliation_accounts_for_all_rows_and_detects_corruption(star):
    totals = [
        (table_name[:3], month.month, *rest)
        for table_name, month, *rest in collect_sorted_rows(reconcile(*star).totals)
    ]
    assert totals == [
        ("adm", 1, "loaded", 1, -3),
        ("adm", 1, "no_id", 1, 60),
        ("adm", 1, "staging_rejected", 1, 50),
        ("adm", 1, "superseded", 1, 10),
        ("adm", 1, "unknown_patient", 1, None),
        ("adm", 1, "unknown_room", 1, 40),
        ("adm", 2, "loaded", 1, 20),
        ("adm", 2, "superseded", 1, 20),
        ("app", 1, "loaded", 1, None),
        ("app", 1, "unknown_doctor", 1, None),
    ]
    warehouse = star[2]
    assert (
        collect_sorted_rows(check_star_keys(read_star(warehouse)), "status")
        == [("PASS",)] * 13
    )

    # Corrupt the facts with altered amounts, a new ID, an unknown patient and a null location.
    fact_table = warehouse.table(ADMISSIONS)
    corruptions = {
        "admission_id": "IF(admission_id = 2, 7, admission_id)",
        "patient_key": "IF(admission_id = 2, 99, patient_key)",
        "total_cost": "total_cost + 1",
        "location_key": "IF(admission_id = 1, NULL, location_key)",
    }
    fact_table.replace(
        fact_table.read().withColumns(
            {name: F.expr(sql) for name, sql in corruptions.items()}
        )
    )
    warehouse.table(APPOINTMENTS).append(warehouse.read(APPOINTMENTS))
    result = reconcile(*star)
    assert collect_sorted_rows(
        result.imbalances, "table_name", "row_id", "outcome"
    ) == [
        ("admissions", 1, "fact_differs"),
        ("admissions", 2, "fact_missing"),
        ("admissions", 7, "fact_unexpected"),
        ("appointments", 1, "fact_differs"),
    ]
    assert result.totals.filter("startswith(outcome, 'fact_')").count() == 4
    assert collect_sorted_rows(
        check_star_keys(read_star(warehouse)).filter("status = 'FAIL'").drop("status")
    ) == [
        ("fact_admissions", "location_key", 2, 1, 1, 0, 0),
        ("fact_admissions", "patient_key", 2, 0, 2, 1, 0),
        ("fact_appointments", "appointment_id", 2, 0, 1, 0, 2),
    ]
