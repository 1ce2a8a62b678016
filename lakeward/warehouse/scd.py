"""Set-based merges for slowly changing dimensions (SCD).

A dimension row is one version of a member, valid from ``start_ts`` up to ``end_ts``. The current
(open) version has a null ``end_ts`` and ``is_current`` set. An inferred member is a placeholder for
a late-arriving member that a fact references, and has ``is_inferred`` set until ``filled_ts``.
All comparisons are exact and null-safe. In large dimensions, unchanged members are first filtered
out using a 128-bit row hash.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from lakeward.functions.columns import ARRIVAL_COLUMN, sql_text
from lakeward.functions.dates import moment_sql
from lakeward.operators.deliveries import CONTENT_HASH_COLUMNS, fingerprint
from lakeward.operators.joins import (
    materialize_keys_if_small,
    can_broadcast,
    filter_by_keys,
)
from lakeward.operators.numbering import number_rows

NEW, INFERRED, FIXED = "new", "inferred", "fixed"
HISTORICAL = "historical"
CHANGING = "changing"
UNCHANGED = "unchanged"

_OPENS_VERSION_SQL = f"change_class IN ('{NEW}', '{HISTORICAL}')"
_NULL_TIMESTAMP = "CAST(NULL AS timestamp_ntz)"


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension's columns and the SCD type of each attribute.

    Attributes:
        key: The immutable surrogate key that identifies each version.
        fixed: A change causes the entire source row to be rejected.
        versioned: A change expires the current version and inserts a new one (type 2).
        overwritten: A change updates the current version in place (type 1).
        append_only: The dimension is unversioned: members are inserted and never compared.

    Attributes in none of the three groups are stored with each version and never compared.
    """

    name: str
    key: str
    business_key: tuple[str, ...]
    attributes: tuple[str, ...]
    fixed: tuple[str, ...] = ()
    versioned: tuple[str, ...] = ()
    overwritten: tuple[str, ...] = ()
    append_only: bool = False

    def __post_init__(self):
        tracked_columns = [*self.fixed, *self.versioned, *self.overwritten]
        if len(set(tracked_columns) & set(self.attributes)) < len(tracked_columns):
            raise ValueError(
                f"{self.name}: each compared column must be one attribute, named once"
            )
        if not all(name.isidentifier() for name in (self.key, *self.columns)):
            raise ValueError(f"{self.name}: column names must be plain identifiers")

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.business_key, *self.attributes)


@dataclass(frozen=True)
class MergeResult:
    """The versions to upsert, and the source rows rejected for changing a fixed attribute."""

    versions: DataFrame
    rejects: DataFrame


def _build_change_condition(
    columns: Sequence[str], baseline_struct: str = "kept"
) -> str:
    return (
        "("
        + (
            " OR ".join(f"NOT {c} <=> {baseline_struct}.{c}" for c in columns)
            or "false"
        )
        + ")"
    )


def _build_business_key_condition(spec: DimensionSpec) -> Column:
    return F.expr(" AND ".join(f"{name} <=> kept.{name}" for name in spec.business_key))


def with_placeholders(source: DataFrame, referenced_keys: DataFrame) -> DataFrame:
    """Add an inferred member for each non-null referenced business key missing from the source."""
    keys_df = referenced_keys.dropna().distinct()
    joined_df = source.withColumn("is_inferred", F.lit(False)).join(
        keys_df, keys_df.columns, "full"
    )
    return joined_df.fillna(True, ["is_inferred"])


def classify(
    source: DataFrame, open_versions: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Join each source row to its current version (the ``kept`` struct) and add ``change_class``.

    The class is the first match among new, inferred (populates an inferred member), fixed,
    historical, changing and unchanged. Both inputs must have at most one row per member.
    """

    def ensure_inferred_flag(df: DataFrame) -> DataFrame:
        return (
            df
            if "is_inferred" in df.columns
            else df.selectExpr("*", "false is_inferred")
        )

    change_class_sql = f"""CASE
        WHEN kept IS NULL THEN '{NEW}'
        WHEN is_inferred THEN '{UNCHANGED}'
        WHEN kept.is_inferred THEN '{INFERRED}'
        WHEN {_build_change_condition(spec.fixed)} THEN '{FIXED}'
        WHEN {_build_change_condition(spec.versioned)} THEN '{HISTORICAL}'
        WHEN {_build_change_condition(spec.overwritten)} THEN '{CHANGING}'
        ELSE '{UNCHANGED}' END"""
    current_df = ensure_inferred_flag(open_versions).selectExpr("struct(*) AS kept")
    joined_df = ensure_inferred_flag(source).join(
        current_df, _build_business_key_condition(spec), "left"
    )
    return joined_df.selectExpr("*", f"{change_class_sql} AS change_class")


def get_fixed_attribute_changes(
    classified: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return one row per rejected fixed-attribute change, with the current and incoming values.

    ``loses_other_change`` flags source rows that also contained an otherwise valid change.
    """
    stack_args = ", ".join(
        f"'{name}', string(kept.{name}), string({name})" for name in spec.fixed
    )
    return (
        classified.filter(f"change_class = '{FIXED}'")
        .selectExpr(
            *spec.business_key,
            f"stack({len(spec.fixed)}, {stack_args}) AS (column_name, kept_value, offered_value)",
            ARRIVAL_COLUMN,
            f"{_build_change_condition(spec.versioned + spec.overwritten)} AS loses_other_change",
        )
        .filter("NOT kept_value <=> offered_value")
    )


def find_changes(
    dimension: DataFrame | None, source: DataFrame, spec: DimensionSpec, last_key: int
) -> DataFrame:
    """Classify the source rows, drop the unchanged ones and materialize the result.

    Rows that start a new version get surrogate keys after ``last_key``, in business-key order.
    Members missing from the source are left unchanged. Pass None as ``dimension`` for the initial
    load.
    """
    if dimension is None:
        empty_df = source.limit(0).selectExpr("*", f"0L AS {spec.key}")
        dimension = empty_df.selectExpr(*_opened(spec, _NULL_TIMESTAMP))
    elif (
        changed_keys_df := _find_changed_keys_if_few(dimension, source, spec)
    ) is not None:
        dimension = filter_by_keys(dimension, changed_keys_df)
        source = filter_by_keys(source, changed_keys_df)
    changes_df = (
        classify(source, dimension.filter("is_current"), spec)
        .filter(f"change_class != '{UNCHANGED}'")
        .selectExpr(*spec.columns, "is_inferred", "change_class", "kept")
    )
    order_by = [F.expr(f"NOT {_OPENS_VERSION_SQL}"), *spec.business_key]
    return number_rows(changes_df, order_by, spec.key, last_key)


def _find_changed_keys_if_few(
    dimension: DataFrame, source: DataFrame, spec: DimensionSpec
) -> DataFrame | None:
    """Return the business keys of new or changed source rows, if that key set is small.

    The comparison shuffles row hashes instead of attributes. Returns None if a full comparison
    is required.
    """
    compared_columns = (
        *spec.business_key,
        *spec.fixed,
        *spec.versioned,
        *spec.overwritten,
    )
    current_df = dimension.filter("is_current")
    incoming_df = source.select(*compared_columns)
    existing_df = current_df.filter("NOT is_inferred").select(*compared_columns)
    is_flat = all(
        isinstance(field.dataType, AtomicType) for field in incoming_df.schema
    )
    if (
        can_broadcast(current_df)
        or incoming_df.dtypes != existing_df.dtypes
        or not is_flat
    ):
        return None
    hash_exprs = fingerprint(incoming_df.schema)
    changed_df = incoming_df.selectExpr(*spec.business_key, *hash_exprs).join(
        existing_df.selectExpr(*hash_exprs).hint("merge"),
        list(CONTENT_HASH_COLUMNS),
        "left_anti",
    )
    return materialize_keys_if_small(changed_df.select(*spec.business_key))


def require_unique_business_keys(changes: DataFrame, spec: DimensionSpec) -> None:
    """Raise on duplicate business keys, which would give a member multiple current versions."""
    if not changes.groupBy(*spec.business_key).count().filter("count > 1").isEmpty():
        raise ValueError(f"The source of {spec.name} has several rows for one member")


def apply_changes(
    changes: DataFrame, spec: DimensionSpec, load_time: datetime
) -> MergeResult:
    """Return the versions to insert, expire, overwrite or populate, and the rejected rows."""
    load_time_sql = moment_sql(load_time)

    def update_when(change_classes: Sequence[str], name: str, value: str) -> str:
        condition = f"change_class IN ({', '.join(map(sql_text, change_classes))})"
        return f"IF({condition}, {value}, kept.{name}) AS {name}"

    def update_attribute(name: str) -> str:
        return update_when(
            [INFERRED, CHANGING] if name in spec.overwritten else [INFERRED], name, name
        )

    inserts_df = changes.filter(_OPENS_VERSION_SQL).selectExpr(
        *_opened(spec, load_time_sql), "is_inferred"
    )
    updates_df = changes.filter(f"change_class NOT IN ('{NEW}', '{FIXED}')").selectExpr(
        f"kept.{spec.key}",
        *spec.business_key,
        *map(update_attribute, spec.attributes),
        "kept.start_ts",
        update_when([HISTORICAL], "end_ts", load_time_sql),
        update_when([HISTORICAL], "is_current", "false"),
        update_when([INFERRED], "filled_ts", load_time_sql),
        update_when([INFERRED], "is_inferred", "false"),
    )
    rejected_df = changes.filter(f"change_class = '{FIXED}'")
    return MergeResult(
        versions=inserts_df.unionByName(updates_df),
        rejects=rejected_df.selectExpr(*spec.columns, f"{load_time_sql} AS offered_at"),
    )


def _opened(spec: DimensionSpec, start_ts_sql: str) -> list[str]:
    validity_exprs = [
        f"{start_ts_sql} AS start_ts",
        f"{_NULL_TIMESTAMP} AS end_ts",
        "true AS is_current",
    ]
    return [spec.key, *spec.columns, *validity_exprs, f"{_NULL_TIMESTAMP} AS filled_ts"]


def find_new_members(
    dimension: DataFrame | None, source: DataFrame, spec: DimensionSpec, last_key: int
) -> DataFrame:
    """Return source members missing from an append-only dimension, with new surrogate keys."""
    new_members_df = source.select(*spec.columns)
    if dimension is not None:
        existing_keys_df = dimension.select(F.struct(*spec.business_key).alias("kept"))
        new_members_df = new_members_df.join(
            existing_keys_df, _build_business_key_condition(spec), "left_anti"
        )
    return number_rows(new_members_df, spec.business_key, spec.key, last_key)


def replay_loads(
    open_versions: DataFrame, updates: DataFrame, spec: DimensionSpec
) -> MergeResult:
    """Apply multiple loads at once, one per arrival time in ``updates``, without surrogate keys.

    Returns the final state of ``open_versions`` and all subsequent versions. No loop over the
    loads is needed: fixed attributes never change, so they can be checked against the member's
    first row, and each run of accepted rows with equal versioned attributes forms one version.
    A member has at most one update per arrival time, which bounds its window partition.

    Updates no newer than the current version are also rejected, as they would corrupt the history.
    """
    window_spec = (
        f"PARTITION BY {', '.join(spec.business_key)} ORDER BY is_offer, offered_at"
    )
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    row_struct = f"struct(is_offer, offered_at, {', '.join(spec.attributes)})"
    events_df = (
        open_versions.selectExpr(
            *spec.columns, "start_ts AS offered_at", "false AS is_offer"
        )
        .union(updates.selectExpr(*spec.columns, ARRIVAL_COLUMN, "true"))
        .selectExpr("*", f"first({row_struct}) {running_window} AS original")
    )
    is_late = "is_offer AND NOT original.is_offer AND offered_at <= original.offered_at"
    is_rejected = f"({_build_change_condition(spec.fixed, 'original')} OR {is_late})"
    is_new_version = (
        f"previous IS NULL OR {_build_change_condition(spec.versioned, 'previous')}"
    )
    versions_df = (
        events_df.filter(f"NOT {is_rejected}")
        .selectExpr("*", f"lag({row_struct}) OVER ({window_spec}) AS previous")
        .selectExpr(
            "*",
            f"last(IF({is_new_version}, {row_struct}, NULL), true) {running_window} AS opener",
            f"lead({is_new_version}, 1, true) OVER ({window_spec}) AS is_last_of_version",
            f"lead(offered_at) OVER ({window_spec}) AS end_ts",
        )
        .filter("is_last_of_version")
        .selectExpr(
            *spec.business_key,
            *(
                name if name in spec.overwritten else f"opener.{name}"
                for name in spec.attributes
            ),
            "opener.offered_at AS start_ts",
            "end_ts",
            "end_ts IS NULL AS is_current",
        )
    )
    return MergeResult(
        versions_df, events_df.filter(is_rejected).select(*spec.columns, "offered_at")
    )
