"""Equi-joins for skewed data, where one join key, or null, accounts for a large share of the rows.

Adaptive query execution (AQE) splits a skewed partition only if both inputs come directly from a
shuffle, which is not the case when one was just aggregated. These joins salt hot keys explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.columns import quoted, quote_columns
from lakeward.sources.scratch import written

# The hot key list is broadcast, so its size is capped. A key beyond the cap accounts for less
# than 1/10,000 of the rows and is joined unsalted, with the same result.
MAX_HOT_KEYS = 10_000

# Maximum number of keys broadcast to filter rows before a shuffle. Above it, all rows are shuffled.
MAX_PICKED_KEYS = 1_000_000

# Session config for the salt bucket size. In a lookup join, a key with more rows than this is hot.
ROWS_PER_SALT_BUCKET_CONF = "spark.lakeward.rowsPerSlice"
FAN_OUT_ROWS_PER_SALT_BUCKET = 16

_SALT_COLUMN = "_salt"


def can_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def salted_lookup_join(
    rows: DataFrame,
    members: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to ``members``, a lookup table with few rows per key.

    A hot key's rows are split across salt buckets, and its lookup rows are replicated to each.

    ``how`` is left, inner, left_semi or left_anti. If either side is small, this falls back to a
    regular join planned by Spark. When chaining lookups, pass the input of the first one as
    ``keys_from`` so that hot key detection does not recompute the earlier joins.
    """
    keys_from = rows if keys_from is None else keys_from
    if can_broadcast(members) or can_broadcast(keys_from):
        return rows.join(members, list(on), how)
    hot_keys = _find_hot_keys(keys_from, on, _get_rows_per_salt_bucket(rows))
    return (
        _salt_skewed_rows(rows, hot_keys, on)
        .join(_replicate_across_salts(members, hot_keys, on), [*on, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )


def fan_out_join(rows: DataFrame, right_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a many-to-many left join whose output is much larger than its input.

    Repartitions to a fixed number of partitions, because AQE would otherwise size them based on
    the small input.
    """
    num_partitions = _get_shuffle_partitions(rows)
    if can_broadcast(right_df):
        row_hash = F.expr(f"xxhash64({quote_columns(rows.columns)})")
        return rows.repartition(num_partitions, row_hash).join(
            right_df, list(on), "left"
        )
    hot_keys = _find_hot_keys(
        rows, on, min(FAN_OUT_ROWS_PER_SALT_BUCKET, _get_rows_per_salt_bucket(rows))
    )
    salted_df = _salt_skewed_rows(rows, hot_keys, on).repartition(
        num_partitions, *map(quoted, on), _SALT_COLUMN
    )
    return salted_df.join(
        _replicate_across_salts(right_df, hot_keys, on), [*on, _SALT_COLUMN], "left"
    ).drop(_SALT_COLUMN)


def materialize_keys_if_small(keys: DataFrame) -> DataFrame | None:
    """Return the materialized keys, or None if there are too many for `filter_by_keys`."""
    materialized_df = written(keys)
    count = materialized_df.count()
    if count > MAX_PICKED_KEYS:
        return None
    return materialized_df if count else materialized_df.limit(0)


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter rows with a null-safe broadcast semi join, avoiding a shuffle.

    ``keys`` should come from `materialize_keys_if_small`.
    """
    aliases = [f"_key_{index}" for index in range(len(keys.columns))]
    join_condition = " AND ".join(
        f"{quoted(column)} <=> {alias}" for column, alias in zip(keys.columns, aliases)
    )
    return rows.join(
        F.broadcast(keys.toDF(*aliases)), F.expr(join_condition), "left_semi"
    )


def _get_rows_per_salt_bucket(df: DataFrame) -> int:
    # More shuffle partitions imply a larger table, where many more keys would exceed a fixed limit.
    default = max(10_000, 100 * _get_shuffle_partitions(df))
    return int(df.sparkSession.conf.get(ROWS_PER_SALT_BUCKET_CONF, str(default)))


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_hot_keys(
    rows: DataFrame, on: Sequence[str], rows_per_bucket: int
) -> DataFrame:
    """Return the hottest keys as ``_hot_0``, ``_hot_1``, ..., with bucket counts in ``_slices``."""
    aliases = [f"_hot_{index}" for index in range(len(on))]
    # Salt buckets are hash-partitioned, so an even distribution needs several per partition.
    num_buckets_sql = f"CAST(least(ceil(count / {rows_per_bucket}), {8 * _get_shuffle_partitions(rows)}) AS int)"
    return (
        rows.groupBy(*map(quoted, on))
        .count()
        .toDF(*aliases, "count")
        .filter(f"count > {rows_per_bucket}")
        .orderBy(F.desc("count"), *aliases)
        .limit(MAX_HOT_KEYS)
        .selectExpr(*aliases, f"{num_buckets_sql} AS _slices")
    )


def _with_salt(
    df: DataFrame, hot_keys: DataFrame, on: Sequence[str], salt_sql: str
) -> DataFrame:
    join_condition = " AND ".join(
        f"{quoted(name)} <=> _hot_{index}" for index, name in enumerate(on)
    )
    joined_df = df.join(F.broadcast(hot_keys), F.expr(join_condition), "left")
    return joined_df.selectExpr(
        *map(quoted, df.columns), f"{salt_sql} AS {_SALT_COLUMN}"
    )


def _salt_skewed_rows(
    rows: DataFrame, hot_keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    # Hashing the partition id spreads even identical rows across buckets. Unlike a random salt,
    # it stays the same when a lost task is recomputed.
    hash_sql = f"hash(spark_partition_id(), {quote_columns(rows.columns)})"
    return _with_salt(
        rows, hot_keys, on, f"IF(_slices IS NULL, 0, pmod({hash_sql}, _slices))"
    )


def _replicate_across_salts(
    members: DataFrame, hot_keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    return _with_salt(
        members, hot_keys, on, "explode(sequence(0, coalesce(_slices, 1) - 1))"
    )
