"""Source-to-target reconciliation of row counts and costs for admissions and appointments.

Expected results are derived from staging alone, then compared with the stored facts. Rows are not
ranked per id: superseded totals are calculated as all staged rows minus the latest rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lakeward.functions.columns import ARRIVAL_COLUMN, alias_expressions
from lakeward.hospital.model import ADMISSIONS, APPOINTMENTS, MONEY, STAGING_SCHEMAS
from lakeward.operators.frames import Tables, union_all
from lakeward.operators.joins import salted_lookup_join
from lakeward.operators.versions import get_distinct_ids, newest_rows
from lakeward.warehouse.staging import ConformResult, Schemas
from lakeward.warehouse.store import FactSpec, Warehouse

LOADED = "loaded"
FACT_MISSING = "fact_missing"
FACT_UNEXPECTED = "fact_unexpected"
FACT_DIFFERS = "fact_differs"

_UPLOAD_MONTH_SQL = f"trunc(date({ARRIVAL_COLUMN}), 'month')"
_ENTRY_COLUMNS = ("upload_month", "outcome", "cost", "sign")


@dataclass(frozen=True)
class _FactSource:
    """A fact's source table, its SQL cost expression and the entities its foreign keys reference."""

    table: str
    fact: FactSpec
    cost: str
    members: tuple[str, ...]

    @property
    def id(self) -> str:
        return self.fact.columns[0]


_FACT_SOURCES = (
    _FactSource(
        "admissions",
        ADMISSIONS,
        f"TRY_CAST(total_cost AS {MONEY})",
        ("patient", "room"),
    ),
    _FactSource(
        "appointments", APPOINTMENTS, f"CAST(NULL AS {MONEY})", ("patient", "doctor")
    ),
)


@dataclass(frozen=True)
class ReconciliationResult:
    """``totals`` by table, upload month and outcome, and the ids that fail reconciliation."""

    totals: DataFrame
    imbalances: DataFrame


def reconcile(
    source_tables: Tables,
    staged_tables: Tables,
    warehouse: Warehouse,
    schemas: Schemas = STAGING_SCHEMAS,
) -> ReconciliationResult:
    """Assign each source row the first matching outcome, then aggregate row counts and costs.

    The outcomes are staging_rejected, no_id, superseded, unknown_patient, unknown_room or
    unknown_doctor, and loaded. Three more indicate a mismatch with the warehouse: fact_missing
    (an expected row is absent), fact_differs (it is duplicated or has a different amount) and
    fact_unexpected (a stored fact should not exist). Facts are immutable, so a bill corrected
    after it was loaded is reported as fact_differs.
    """
    entry_dfs, mismatch_dfs = [], []
    for source in _FACT_SOURCES:
        table_name_sql = f"'{source.table}' AS table_name"
        rejected_df = ConformResult(
            source_tables[source.table], schemas[source.table]
        ).rejected()
        latest_df = _verify_outcomes(
            _get_expected_outcomes(source, staged_tables), source, warehouse
        )
        default_outcome_sql = f"IF({source.id} IS NULL, 'no_id', 'superseded')"
        reclassify_sql = "stack(2, outcome, 1, 'superseded', -int(isnotnull(upload_month))) AS (fate, sign)"
        table_entry_dfs = [
            rejected_df.selectExpr(
                _UPLOAD_MONTH_SQL, "'staging_rejected'", source.cost, "1"
            ),
            staged_tables[source.table].selectExpr(
                _UPLOAD_MONTH_SQL, default_outcome_sql, source.cost, "1"
            ),
            latest_df.selectExpr("*", reclassify_sql).select(
                "upload_month", "fate", "cost", "sign"
            ),
        ]
        entry_dfs.append(
            union_all(table_entry_dfs)
            .toDF(*_ENTRY_COLUMNS)
            .selectExpr(table_name_sql, "*")
        )
        mismatch_dfs.append(
            latest_df.filter("startswith(outcome, 'fact_')").selectExpr(
                table_name_sql, "*"
            )
        )
    has_cost = "sum(sign) FILTER (WHERE cost IS NOT NULL) > 0"
    aggregations = alias_expressions(
        row_count="sum(sign)",
        total_cost=f"IF({has_cost}, CAST(sum(sign * cost) AS decimal(28, 2)), NULL)",
    )
    totals_df = (
        union_all(entry_dfs)
        .groupBy("table_name", "upload_month", "outcome")
        .agg(*aggregations)
    )
    return ReconciliationResult(
        totals_df.filter("row_count > 0"), union_all(mismatch_dfs)
    )


def _get_expected_outcomes(source: _FactSource, staged_tables: Tables) -> DataFrame:
    """Return the upload month, cost and expected outcome of the latest staged row for each id."""
    foreign_keys = [f"{entity}_id" for entity in source.members]
    latest_df = joined_df = newest_rows(staged_tables[source.table]).selectExpr(
        f"{source.id} AS row_id",
        f"{_UPLOAD_MONTH_SQL} AS upload_month",
        f"{source.cost} AS cost",
        *foreign_keys,
    )
    for entity, foreign_key in zip(source.members, foreign_keys):
        lookup_df = get_distinct_ids(staged_tables[f"{entity}s"]).selectExpr(
            "*", f"true AS has_{entity}"
        )
        joined_df = salted_lookup_join(
            joined_df, lookup_df, [foreign_key], keys_from=staged_tables[source.table]
        )
    unmatched_cases = " ".join(
        f"WHEN has_{entity} IS NULL THEN 'unknown_{entity}'"
        for entity in source.members
    )
    return joined_df.selectExpr(
        *latest_df.columns[:3], f"CASE {unmatched_cases} ELSE '{LOADED}' END AS outcome"
    )


def _verify_outcomes(
    expected_df: DataFrame, source: _FactSource, warehouse: Warehouse
) -> DataFrame:
    """Compare expected rows with the stored facts, overriding the outcome on a mismatch."""
    actual_df = (
        warehouse.read(source.fact)
        .groupBy(*alias_expressions(row_id=source.id))
        .agg(
            *alias_expressions(
                stored_rows="count(*)", stored_cost=f"sum({source.cost})"
            )
        )
    )
    outcome_sql = f"""CASE
        WHEN stored_rows IS NULL THEN IF(outcome = '{LOADED}', '{FACT_MISSING}', outcome)
        WHEN NOT outcome <=> '{LOADED}' THEN '{FACT_UNEXPECTED}'
        WHEN stored_rows > 1 OR NOT cost <=> stored_cost THEN '{FACT_DIFFERS}'
        ELSE outcome END AS outcome"""
    joined_df = expected_df.join(actual_df, "row_id", "full")
    return joined_df.selectExpr(
        "row_id", "upload_month", outcome_sql, "cost", *actual_df.columns[1:]
    )
