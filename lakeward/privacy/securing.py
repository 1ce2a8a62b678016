"""Secured zone writes, key rotation and privacy metrics."""

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.columns import alias_expressions, quoted, sql_text
from lakeward.operators.cells import COLUMN_NAMES, melt, melt_as_text
from lakeward.operators.frames import (
    Tables,
    literal_frame,
    get_spark_session,
    union_all,
)
from lakeward.parallel import TableResults, for_each_table, try_each_table
from lakeward.privacy.audit import AuditTrail
from lakeward.privacy.keys import Key
from lakeward.privacy.policy import Policy, apply_policy, reencrypt_columns
from lakeward.sources.zones import Zone


class OldCopiesRemain(UserWarning):
    """Copies written with an earlier policy or key stay readable until these folders are deleted."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"Delete the replaced copies of earlier runs: {', '.join(folders)}"
        )
        self.folders = folders


def secure_tables(
    tables: Tables, policy: Policy, key: Key, secured: Zone, audit: AuditTrail
) -> TableResults[DataFrame]:
    """Apply the policy to each table, overwrite its secured copy and audit the run.

    Failed tables are returned and recorded in the zone without stopping the others. Copies written
    by an earlier run cannot be deleted here, so they trigger a `OldCopiesRemain`.
    """
    if not tables:
        raise ValueError("There are no tables to secure")
    results = try_each_table(
        secured.spark,
        tables,
        lambda name: secured.replace(name, apply_policy(tables[name], policy, key)),
    )
    audit.record("system", "run_security")
    secured.note_failures(results.failed)
    _warn_stale_copies(secured)
    return results


def rotate_key(
    secured: Zone, policy: Policy, old_key: Key, new_key: Key, audit: AuditTrail
) -> Tables:
    """Re-encrypt all encrypted columns with a new key and return the rewritten tables.

    Plaintext exists only inside Spark tasks. An interrupted rotation is safe to rerun.
    Hashes cannot be recomputed, so they only match hashes created with the same key. Stale
    copies are deleted or trigger a warning, as in `secure_tables`.
    """
    tables = secured.tables().load()

    def reencrypt_table(name: str) -> DataFrame:
        return secured.replace(
            name, reencrypt_columns(tables[name], policy.encrypted, old_key, new_key)
        )

    affected_names = [
        name for name in tables if set(tables[name].columns) & set(policy.encrypted)
    ]
    rotated_tables = for_each_table(secured.spark, affected_names, reencrypt_table)
    audit.record("system", f"rotate_key {old_key.id} to {new_key.id}")
    _warn_stale_copies(secured)
    return rotated_tables


def _warn_stale_copies(secured: Zone) -> None:
    if folders := secured.leftovers():
        warnings.warn(OldCopiesRemain(folders), stacklevel=3)


def count_decryptable_tokens(secured: Tables, policy: Policy, key: Key) -> DataFrame:
    """Count the tokens in each encrypted column and how many of them ``key`` can decrypt."""
    tokens = melt(
        secured,
        "token string",
        lambda _, field: quoted(field.name) if field.name in policy.encrypted else None,
    )
    decryptable_count = F.count(
        key.try_decrypt(get_spark_session(secured), F.col("token"))
    ).alias("readable_count")
    counts_df = tokens.summarize(decryptable_count, token_count="count(token)")
    return counts_df.select(*COLUMN_NAMES, "token_count", "readable_count")


def count_protected_cells(secured: Tables, policy: Policy) -> DataFrame:
    """Count the non-null ``masked_cells`` and ``encrypted_cells`` in each secured table."""

    def non_null_count_sql(df: DataFrame, columns: Sequence[str]) -> str:
        return " + ".join(
            ["0L", *(f"count({quoted(c)})" for c in df.columns if c in columns)]
        )

    return union_all(
        df.selectExpr(
            f"{sql_text(name)} AS table_name",
            f"{non_null_count_sql(df, policy.masked)} AS masked_cells",
            f"{non_null_count_sql(df, policy.encrypted)} AS encrypted_cells",
            "count(*) AS row_count",
        )
        for name, df in secured.items()
    ).drop("row_count")


def describe_secured(secured: Tables, policy: Policy) -> DataFrame:
    """Return each secured column's treatment and its row, null and distinct counts as stored.

    Sensitive columns that the policy does not cover appear here as 'clear'.
    """
    treatments_df = literal_frame(
        get_spark_session(secured),
        [
            (name, c, policy.treatment(c))
            for name in secured
            for c in secured[name].columns
        ],
        "table_name string, column_name string, treatment string",
    )
    aggregations = {
        "row_count": "sum(count)",
        "null_count": "sum(IF(value IS NULL, count, 0))",
        "distinct_count": "count(value)",
    }
    counts_df = melt_as_text(secured).counted().summarize(**aggregations)
    return counts_df.join(treatments_df, list(COLUMN_NAMES)).select(
        *COLUMN_NAMES, "treatment", *aggregations
    )


def summarize_k_anonymity(df: DataFrame, quasi_identifiers: Sequence[str]) -> DataFrame:
    """Group rows by their quasi-identifiers and return the distribution of group sizes.

    N rows yield fewer than sqrt(2N) distinct group sizes, so the unpartitioned window stays small.
    """
    running_total_sql = "sum(member_count) OVER (ORDER BY group_size)"
    return (
        df.groupBy(*quasi_identifiers)
        .agg(*alias_expressions(group_size="count(*)"))
        .groupBy("group_size")
        .agg(*alias_expressions(group_count="count(*)", member_count="sum(group_size)"))
        .selectExpr(
            "*", f"{running_total_sql} / sum(member_count) OVER () AS cumulative_share"
        )
    )
