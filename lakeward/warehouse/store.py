"""Warehouse storage and incremental dimension and fact loads.

A load is identified by its load time. Each table commits it once, so a rerun performs only the
unfinished work. A later load of the same input is also a no-op. Every load writes only the rows
that it inserts or updates.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.dates import (
    as_utc,
    parse_time_label,
    timestamp_literal,
    format_time_label,
)
from lakeward.operators.joins import (
    materialize_keys_if_small,
    can_broadcast,
    filter_by_keys,
)
from lakeward.sources.scratch import written
from lakeward.sources.tables import MergeOnReadTable, StoredTable
from lakeward.warehouse import scd
from lakeward.warehouse.calendar import build_date_dimension, extract_dates
from lakeward.warehouse.facts import UNRESOLVED_KEYS_COLUMN, get_unloaded_records
from lakeward.warehouse.staging import RowsRejected

DATE_DIMENSION_TABLE = "dim_date"
MONTH = "month_key"


@dataclass(frozen=True)
class FactSpec:
    """A fact table definition: its columns (source ID first) and the date key for partitioning.

    Stored facts also have a ``load_date`` and are partitioned by `MONTH`: the date key's yyyyMM,
    or 0 if the key is null.
    """

    name: str
    columns: tuple[str, ...]
    dated_by: str


class Warehouse:
    """Dimension and fact tables stored under one directory, each with its own rejects table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.calendar = StoredTable(spark, f"{path}/{DATE_DIMENSION_TABLE}")

    def table(self, spec: scd.DimensionSpec | FactSpec) -> StoredTable:
        """Return the stored table for a dimension or fact."""
        path = f"{self.path}/{spec.name}"
        if isinstance(spec, FactSpec):
            return StoredTable(self.spark, path, partition_by=[MONTH])
        if spec.append_only:
            return StoredTable(self.spark, path)
        return MergeOnReadTable(self.spark, path, [spec.key])

    def rejects(self, spec: scd.DimensionSpec | FactSpec) -> StoredTable:
        """Return the table of rejected dimension changes, or of quarantined facts to retry."""
        return StoredTable(self.spark, f"{self.path}/rejects/{spec.name}")

    def read(self, spec: scd.DimensionSpec | FactSpec) -> DataFrame:
        return self.table(spec).read()

    def current(self, spec: scd.DimensionSpec) -> DataFrame:
        """Return the current version of each dimension member."""
        return (
            self.read(spec)
            if spec.append_only
            else self.read(spec).filter("is_current")
        )

    def last_load(self, spec: scd.DimensionSpec | FactSpec) -> datetime | None:
        """Return the last completed load's time. Rows received before it need not be resent."""
        label = (
            self.rejects(spec) if isinstance(spec, FactSpec) else self.table(spec)
        ).last_label()
        return parse_time_label(label) if label else None

    def has_finished(self, fact: FactSpec, load_time: datetime) -> bool:
        """Return whether this load has committed both its facts and its rejects."""
        return self.rejects(fact).holds(format_time_label(load_time))

    def extend_calendar(self, days: DataFrame, load_time: datetime) -> None:
        """Extend the date dimension to cover the years of the given dates."""
        if self.calendar.exists():
            days = days.union(extract_dates(self.calendar.read(), "full_date"))
        self.calendar.replace(build_date_dimension(days), format_time_label(load_time))

    def load_dimension(
        self, spec: scd.DimensionSpec, source: DataFrame, load_time: datetime
    ) -> None:
        """Merge a source with one row per member. The dimension stays readable on failure."""
        table = self.table(spec)
        label = format_time_label(load_time)
        if table.holds(label):
            return
        self._require_in_order(spec, load_time)
        existing_df, max_key = (
            (table.read(), table.highest(spec.key)) if table.exists() else (None, 0)
        )
        if spec.append_only:
            new_members = scd.find_new_members(existing_df, source, spec, max_key)
            table.append(
                new_members,
                label,
                [lambda: scd.require_unique_business_keys(new_members, spec)],
            )
            return
        changes = scd.find_changes(existing_df, source, spec, max_key)
        merge_result = scd.apply_changes(changes, spec, load_time)
        table.upsert(
            merge_result.versions,
            label,
            provided=[
                lambda: scd.require_unique_business_keys(changes, spec),
                lambda: self.rejects(spec).append(merge_result.rejects, label),
            ],
        )

    def pending_facts(
        self, fact: FactSpec, source: DataFrame, with_waiting: bool = False
    ) -> DataFrame:
        """Materialize source rows with IDs not yet loaded. This is the only copy a fact load makes.

        Set ``with_waiting`` if the source contains only rows received since `last_load`. This also
        includes rows quarantined by earlier loads, unless the source has newer versions.
        """
        id_column = fact.columns[0]
        if with_waiting and self.last_load(fact):
            quarantined_df = self.rejects(fact).read().select(*source.columns)
            loaded_ids = self._loaded_ids(fact, source.unionByName(quarantined_df))
            source = get_unloaded_records(loaded_ids, source, quarantined_df)
        elif self.table(fact).exists():
            source = source.join(self._loaded_ids(fact, source), id_column, "left_anti")
        return written(source)

    def pending_uploads(
        self, fact: FactSpec, uploads: DataFrame, view: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return `pending_facts` for a ``view`` that reduces uploads to one row per non-null ID.

        IDs are compared first to avoid shuffling the full rows of previously loaded uploads.
        """
        if self.table(fact).exists():
            ids = uploads.select(fact.columns[0]).dropna()
            new_ids = materialize_keys_if_small(
                ids.join(self._loaded_ids(fact, ids), ids.columns, "left_anti")
            )
            if new_ids is not None:
                return written(view(filter_by_keys(uploads, new_ids)))
        return self.pending_facts(fact, view(uploads))

    def load_facts(
        self,
        fact: FactSpec,
        pending_df: DataFrame,
        resolve_keys: Callable[[DataFrame], DataFrame],
        load_time: datetime,
        strict: bool = False,
    ) -> None:
        """Append the `pending_facts` whose dimension lookups in ``resolve_keys`` succeed.

        Unresolved rows are quarantined and retried by the next load. If ``strict``, any unresolved
        row fails the load and no facts are appended.
        """
        table = self.table(fact)
        rejects = self.rejects(fact)
        label = format_time_label(load_time)
        if self.has_finished(fact, load_time):
            return
        self._require_in_order(fact, load_time)

        def resolve_with_load_date(df: DataFrame) -> DataFrame:
            return resolve_keys(df).withColumn(
                "load_date", timestamp_literal(load_time)
            )

        facts_df = resolve_with_load_date(pending_df)
        is_unresolved = f"{UNRESOLVED_KEYS_COLUMN} != ''"
        unresolved_df = facts_df.filter(is_unresolved)
        if strict and not unresolved_df.isEmpty():
            rejects.replace(unresolved_df)
            raise RowsRejected(f"Lookups failed for {fact.name}; see {rejects.path}")
        resolved_df = facts_df.filter(f"{UNRESOLVED_KEYS_COLUMN} = ''").selectExpr(
            *fact.columns,
            "load_date",
            f"int(coalesce({fact.dated_by} DIV 100, 0)) AS {MONTH}",
        )
        # Rebalance to write well-sized files per month and split skewed partitions.
        append_facts = partial(
            table.append, resolved_df.hint("rebalance", MONTH), label
        )
        if not table.holds(label) and not can_broadcast(pending_df):
            # To get rejection reasons, repeat the lookups only for IDs that were not appended.
            append_facts()
            appended_df = table.read().filter(
                F.col("load_date") == timestamp_literal(load_time)
            )
            pending_ids, appended_ids = (
                df.select(fact.columns[0]) for df in (pending_df, appended_df)
            )
            if (
                unresolved_ids := materialize_keys_if_small(
                    pending_ids.exceptAll(appended_ids)
                )
            ) is not None:
                unresolved_df = resolve_with_load_date(
                    filter_by_keys(pending_df, unresolved_ids)
                ).filter(is_unresolved)
        # Commit the rejects last so that no row leaves quarantine before its fact is stored.
        rejects.replace(unresolved_df, label, provided=[append_facts])

    def _loaded_ids(self, fact: FactSpec, near: DataFrame) -> DataFrame:
        """Return the stored IDs between the minimum and maximum ID in ``near``."""
        id_column = F.col(fact.columns[0])
        # The range filter is pushed down to the scan, which skips files containing only older IDs.
        id_range = near.agg(F.min(id_column), F.max(id_column)).first()
        existing_df = self.table(fact).read(if_missing=near.schema)
        return existing_df.filter(id_column.between(*id_range)).select(id_column)

    def _require_in_order(
        self, spec: scd.DimensionSpec | FactSpec, load_time: datetime
    ) -> None:
        last_load = self.last_load(spec)
        if last_load and last_load > as_utc(load_time):
            raise ValueError(f"{spec.name} already holds a load later than {load_time}")
