"""Column-level protection policies and the transformations that apply them."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from lakeward.functions import protection
from lakeward.functions.columns import as_column, quoted
from lakeward.privacy.keys import Key, secret_as_subquery

MASK = "mask"
ENCRYPT = "encrypt"
HASH = "hash"
CLEAR = "clear"


@dataclass(frozen=True)
class Policy:
    """Columns to protect, matched by exact name in every table. Missing columns are ignored."""

    masked: tuple[str, ...] = ()
    encrypted: tuple[str, ...] = ()
    hashed: tuple[str, ...] = ()

    def __post_init__(self):
        names = [*self.masked, *self.encrypted, *self.hashed]
        if duplicates := {name for name in names if names.count(name) > 1}:
            raise ValueError(f"Columns named more than once: {sorted(duplicates)}")

    @classmethod
    def from_dict(cls, config: Mapping) -> "Policy":
        """Create a policy from parsed JSON whose keys match this class's fields."""
        return cls(**{treatment: tuple(names) for treatment, names in config.items()})

    def treatment(self, column: str) -> str:
        """Return how the column is protected: 'mask', 'encrypt', 'hash' or 'clear'."""
        columns_by_treatment = {
            MASK: self.masked,
            ENCRYPT: self.encrypted,
            HASH: self.hashed,
        }
        return next(
            (
                treatment
                for treatment in columns_by_treatment
                if column in columns_by_treatment[treatment]
            ),
            CLEAR,
        )

    def leaving_clear(self, *columns: str) -> "Policy":
        """Return a copy of this policy that leaves the given columns unprotected."""
        column_groups = (self.masked, self.encrypted, self.hashed)
        return Policy(
            *(
                tuple(name for name in names if name not in columns)
                for names in column_groups
            )
        )


def apply_policy(df: DataFrame, policy: Policy, key: Key) -> DataFrame:
    """Mask, hash and encrypt a batch or streaming DataFrame. Protected columns become strings."""
    df = mask_columns(df, policy.masked)
    df = hash_columns(df, policy.hashed, key.hash_salt)
    return encrypt_columns(df, policy.encrypted, key)


def mask_columns(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Irreversibly mask values, keeping at most their first two characters."""
    return _transform_columns(df, columns, protection.masked)


def hash_columns(df: DataFrame, columns: Collection[str], salt: bytes) -> DataFrame:
    """Replace values with one-way hashes. Equal values still match under the same salt."""
    return _transform_columns(
        df,
        columns,
        lambda value: protection.salted_hash(
            value, secret_as_subquery(df.sparkSession, salt)
        ),
    )


def encrypt_columns(df: DataFrame, columns: Collection[str], key: Key) -> DataFrame:
    """Encrypt values into authenticated tokens, which differ even for equal values."""
    return _transform_columns(df, columns, partial(key.encrypt, df.sparkSession))


def decrypt_columns(df: DataFrame, columns: Collection[str], key: Key) -> DataFrame:
    """Decrypt tokens encrypted with ``key``, leaving other values unchanged."""
    spark = df.sparkSession
    return _transform_columns(
        df, columns, lambda value: F.coalesce(key.try_decrypt(spark, value), value)
    )


def reencrypt_columns(
    df: DataFrame, columns: Collection[str], old_key: Key, new_key: Key
) -> DataFrame:
    """Re-encrypt tokens from ``old_key`` with ``new_key``, leaving other values unchanged."""
    spark = df.sparkSession

    def reencrypt(token: Column) -> Column:
        return F.coalesce(
            new_key.encrypt(spark, old_key.try_decrypt(spark, token)), token
        )

    return _transform_columns(df, columns, reencrypt)


def decrypt_for_review(df: DataFrame, column: str, key: Key) -> DataFrame:
    """Decrypt a column that may mix plaintext and tokens, and add an ``outcome`` column.

    The outcome is 'decrypted', 'unchanged' or 'missing'. Tokens from other keys become null.
    """
    original = as_column(column)
    decrypted = F.col("_opened")
    outcome = F.when(decrypted.isNotNull(), "decrypted").when(
        original.isNotNull(), "unchanged"
    )
    display_value = F.coalesce(
        decrypted, F.when(~protection.is_token(original), original)
    )
    return (
        df.withColumn("_opened", key.try_decrypt(df.sparkSession, original))
        .withColumns({"outcome": outcome.otherwise("missing"), column: display_value})
        .drop("_opened")
    )


def _transform_columns(
    df: DataFrame, columns: Collection[str], transform: Callable[[Column], Column]
) -> DataFrame:
    """Cast each listed column, if present, to string and apply ``transform``. NaN counts as null."""
    replacements = {}
    for field in df.schema:
        if field.name in columns:
            value_sql = quoted(field.name)
            if isinstance(field.dataType, FloatType | DoubleType):
                value_sql = f"IF(isnan({value_sql}), NULL, {value_sql})"
            replacements[field.name] = transform(F.expr(f"CAST({value_sql} AS string)"))
    return df.withColumns(replacements) if replacements else df
