"""Select fact rows and resolve their dimension keys. Lookups never drop or duplicate rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.functions.columns import alias_expressions
from lakeward.operators.joins import salted_lookup_join
from lakeward.warehouse.calendar import with_date_key

UNRESOLVED_KEYS_COLUMN = "unresolved_keys"


def get_unloaded_records(
    loaded_ids_df: DataFrame, new_df: DataFrame, pending_df: DataFrame
) -> DataFrame:
    """Return new and pending records whose ID is not loaded, preferring new ones for the same ID.

    Null IDs never match. All three inputs are combined in a single shuffle. Joining the few
    pending rows to just the IDs of the other inputs would put millions of IDs in one task,
    because they take up so few bytes.
    """
    (id_column,), origin = loaded_ids_df.columns, F.col("_origin")
    tagged_loaded_df, tagged_new_df, tagged_pending_df = (
        df.withColumn("_origin", F.lit(priority))
        for priority, df in enumerate([loaded_ids_df, new_df, pending_df])
    )
    combined_df = tagged_new_df.unionByName(tagged_pending_df).unionByName(
        tagged_loaded_df, allowMissingColumns=True
    )
    is_top_priority = origin == F.min(origin).over(Window.partitionBy(id_column))
    should_load = (origin > 0) & (is_top_priority | F.isnull(id_column))
    return (
        combined_df.withColumn("_wanted", should_load)
        .filter("_wanted")
        .drop("_origin", "_wanted")
    )


def get_first_member_keys(members: DataFrame, key: str, per: str, by: str) -> DataFrame:
    """Return the key of the member with the lowest ``by`` in each ``per`` group, nulls last."""
    return members.groupBy(per).agg(
        *alias_expressions(**{key: f"coalesce(min_by({key}, {by}), min({key}))"})
    )


def resolve_keys(
    rows: DataFrame,
    members: Mapping[str, Sequence[DataFrame]],
    calendar: DataFrame | None = None,
    dates: Sequence[str] = (),
) -> DataFrame:
    """Add dimension keys and list unresolved ones, comma-separated, in `UNRESOLVED_KEYS_COLUMN`.

    ``members`` maps each key to its lookup tables in priority order. Each table contains that key
    and the join columns, and must be unique on the join columns. A null date gets a null key and
    counts as resolved.
    """
    resolved_df = rows
    for key, lookups in members.items():
        candidate_columns = [f"_{key}_{i}" for i in range(len(lookups))]
        for alias, lookup_df in zip(candidate_columns, lookups):
            join_keys = [column for column in lookup_df.columns if column != key]
            resolved_df = salted_lookup_join(
                resolved_df,
                lookup_df.withColumnRenamed(key, alias),
                join_keys,
                keys_from=rows,
            )
        resolved_df = resolved_df.withColumn(key, F.coalesce(*candidate_columns)).drop(
            *candidate_columns
        )
    for column in dates:
        resolved_df = with_date_key(resolved_df, calendar, column)
    unresolved_exprs = [f"IF({key} IS NULL, '{key}', NULL)" for key in members]
    unresolved_exprs += [
        f"IF({d} IS NOT NULL AND {d}_key IS NULL, '{d}_key', NULL)" for d in dates
    ]
    return resolved_df.selectExpr(
        "*",
        f"concat_ws(',', {', '.join(unresolved_exprs)}) AS {UNRESOLVED_KEYS_COLUMN}",
    )
