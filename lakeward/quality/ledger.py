"""Compute the counts for the quality report, using one scan per table and no joins.

Each row emits one entry for its primary key and one for each of its foreign keys. Aggregating the
entries by key then serves all checks at once: a key with several primary key entries is a
duplicate, and a key with none is referenced only by orphans. Partial aggregation runs before the
shuffle, so each task outputs a single row for a hot key.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.functions.columns import (
    ARRIVAL_COLUMN,
    common_key_type,
    alias_expressions,
    null_count_sql,
    quoted,
)
from lakeward.functions.dates import moment_sql
from lakeward.operators.frames import Tables, union_all
from lakeward.quality.references import get_comparison_type
from lakeward.quality.rules import ForeignKey, Rules

# Check ids (the ``tally`` column) for completeness and uniqueness. Foreign key checks start at 1.
NULL_CELLS, OWN_KEY = -1, 0


@dataclass(frozen=True)
class Family:
    """A table's primary key and the foreign keys to it, limited to columns in the loaded data."""

    table: str
    key: Sequence[str]
    key_types: Sequence[str]
    references: Sequence[ForeignKey]

    @classmethod
    def of(cls, table: str, tables: Tables, rules: Rules) -> "Family":
        key = rules.key_of(table)
        schema = tables[table].schema
        if not set(key) <= set(schema.names):
            return cls(table, (), (), ())
        incoming_fks = (
            fk for fk in rules.references_among(tables) if fk.parent == table
        )
        if checkable_fks := [fk for fk in incoming_fks if fk.is_checkable(tables)]:
            return cls(
                table,
                key,
                [get_comparison_type(tables, checkable_fks, rules)],
                checkable_fks,
            )
        return cls(
            table,
            key,
            [common_key_type([schema[column].dataType]) for column in key],
            (),
        )


class CheckCounter:
    """Computes the ``errors`` and ``rows`` counts for each ``family``, ``tally`` and ``run``."""

    def __init__(self, tables: Tables, rules: Rules):
        self.families = [Family.of(name, tables, rules) for name in tables]
        self._tables = tables
        self._null_is_orphan = rules.null_is_orphan
        # All families share the key columns: one per distinct (key position, data type) pair.
        slots = {
            slot for family in self.families for slot in enumerate(family.key_types)
        }
        self._slots = sorted(slots) or [(0, "bigint")]
        self._key = [f"key_{index}" for index in range(len(self._slots))]
        self._tallies = range(
            1 + max(len(family.references) for family in self.families)
        )

    def totals(self) -> DataFrame:
        """Return the counts over all rows as a single run, numbered 0."""
        return (
            self._per_key(first_run="0").groupBy("family", "run").agg(self._figures())
        )

    def totals_as_of(self, run_times: Sequence[datetime]) -> DataFrame:
        """Return counts for each run n over rows received before ``run_times[n]`` (must be ascending)."""
        cases = (
            f"WHEN {ARRIVAL_COLUMN} < {moment_sql(ts)} THEN {n}"
            for n, ts in enumerate(run_times)
        )
        per_key_df = self._per_key(
            first_run=f"CASE {' '.join(cases)} ELSE {len(run_times)} END"
        )
        # A key has at most one row per run. Each row's running totals are valid until its next_run.
        window = f"PARTITION BY family, {', '.join(self._key)} ORDER BY run"
        cumulative_df = per_key_df.filter(f"run < {len(run_times)}").selectExpr(
            "family",
            *self._key,
            "run",
            f"lead(run, 1, {len(run_times)}) OVER ({window}) AS next_run",
            *(
                f"sum({name}) OVER ({window} ROWS UNBOUNDED PRECEDING) AS {name}"
                for name in self._sums()
            ),
        )
        return (
            cumulative_df.groupBy("family", "run", "next_run")
            .agg(self._figures())
            .withColumn("run", F.expr("explode(sequence(run, next_run - 1))"))
            .groupBy("family", "tally", "run")
            .agg(*alias_expressions(errors="sum(errors)", rows="sum(rows)"))
        )

    def _per_key(self, first_run: str) -> DataFrame:
        entries_df = union_all(self._entries(name, first_run) for name in self._tables)
        return entries_df.groupBy("family", *self._key, "run").agg(
            *alias_expressions(**self._sums())
        )

    def _sums(self) -> dict[str, str]:
        row_counts = {
            f"rows_{check_id}": f"count_if(tally = {check_id})"
            for check_id in self._tallies
        }
        return {"nulls": "sum(nulls)", **row_counts}

    def _figures(self) -> Column:
        """Build an expression that aggregates the per-key counts into one row per check."""
        pk_count_column = f"rows_{OWN_KEY}"
        check_exprs = [
            f"{NULL_CELLS}, sum(nulls), sum({pk_count_column})",
            f"{OWN_KEY}, count_if({pk_count_column} > 1), sum({pk_count_column})",
        ]
        is_null = " AND ".join(f"{name} IS NULL" for name in self._key)
        for check_id in self._tallies[1:]:
            row_count_sql = (
                f"rows_{check_id}"
                if self._null_is_orphan
                else f"IF({is_null}, 0, rows_{check_id})"
            )
            orphan_count_sql = (
                f"IF({pk_count_column} = 0 OR {is_null}, {row_count_sql}, 0)"
            )
            check_exprs.append(
                f"{check_id}, sum({orphan_count_sql}), sum({row_count_sql})"
            )
        return F.expr(
            f"stack({len(check_exprs)}, {', '.join(check_exprs)}) AS (tally, errors, rows)"
        )

    def _entries(self, table_name: str, first_run: str) -> DataFrame:
        df, entries = self._tables[table_name], []
        for family_id, family in enumerate(self.families):
            if family.table == table_name:
                key_sql = self._key_values(family, family.key)
                entries.append(
                    f"{family_id}, {OWN_KEY}, {null_count_sql(df)}, {key_sql}"
                )
            for check_id, fk in enumerate(family.references, start=1):
                if fk.table == table_name:
                    key_sql = self._key_values(family, [fk.column])
                    entries.append(f"{family_id}, {check_id}, 0, {key_sql}")
        columns = ", ".join(["family", "tally", "nulls", *self._key])
        return df.selectExpr(
            f"stack({len(entries)}, {', '.join(entries)}) AS ({columns})",
            f"{first_run if ARRIVAL_COLUMN in df.columns else 0} AS run",
        )

    def _key_values(self, family: Family, columns: Sequence[str]) -> str:
        columns_by_slot = dict(zip(enumerate(family.key_types), map(quoted, columns)))
        casts = (
            f"TRY_CAST({columns_by_slot.get(slot, 'NULL')} AS {slot[1]})"
            for slot in self._slots
        )
        return ", ".join(casts)
