"""Role-based access control for decrypted data.

The role check is advisory and provides an audit record. The actual security boundary is that
only trusted jobs hold the key.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile
from operator import and_

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lakeward.functions.columns import ARRIVAL_COLUMN, quoted
from lakeward.operators.frames import literal_frame
from lakeward.parallel import try_each_table
from lakeward.privacy.audit import AuditTrail
from lakeward.privacy.keys import Key
from lakeward.privacy.policy import Policy, decrypt_columns
from lakeward.sources.zones import Zone

PREVIEW_ROWS = 10
CELL_SCHEMA = "table_name string, row_no int, column_name string, cell_value string"


class AccessDenied(PermissionError):
    """Raised when the user's role is not authorized to read decrypted data."""


@dataclass(frozen=True)
class AccessPolicy:
    """User-to-role assignments and the roles authorized to read decrypted data."""

    roles: Mapping[str, str]
    readers: Collection[str]

    def allows(self, user: str) -> bool:
        return self.roles.get(user) in self.readers


@dataclass(frozen=True)
class Preview:
    """Preview cells in `CELL_SCHEMA` format, plus any tables that failed."""

    cells: DataFrame
    failed: dict[str, str]


@dataclass(frozen=True)
class Vault:
    """Provides audited, role-based access to decrypted data in a secured zone."""

    secured: Zone
    policy: Policy
    key: Key
    access: AccessPolicy
    audit: AuditTrail

    def read(self, user: str, table: str) -> DataFrame:
        """Read a table and decrypt its encrypted columns. Masked columns stay masked."""
        self._admit(user)
        return decrypt_columns(
            self.secured.table(table).read(), self.policy.encrypted, self.key
        )

    def preview(self, user: str, num_rows: int = PREVIEW_ROWS) -> Preview:
        """Return the first rows of each table, sorted by column values after decryption, nulls last.

        The rows are held in memory only, so decrypted data is never written to storage.
        """
        self._admit(user)
        spark = self.secured.spark
        tables = self.secured.tables().require_tables()
        results = try_each_table(
            spark, tables, lambda name: self._first(tables[name], num_rows)
        )
        cells = [
            (name, row_no, column, value)
            for name, first_rows in results.done.items()
            for row_no, row in enumerate(first_rows, start=1)
            for column, value in row.asDict().items()
        ]
        return Preview(literal_frame(spark, cells, CELL_SCHEMA), results.failed)

    def _admit(self, user: str) -> None:
        allowed = self.access.allows(user)
        self.audit.record(user, "decrypt_data" if allowed else "decrypt_data_refused")
        if not allowed:
            raise AccessDenied(f"{user} may not read decrypted data")

    def _first(self, table: DataFrame, num_rows: int) -> list[Row]:
        table = table.drop(ARRIVAL_COLUMN)
        prefix_columns = list(
            takewhile(lambda name: name not in self.policy.encrypted, table.columns)
        )
        if 0 < len(prefix_columns) < len(table.columns):
            # Prefilter on the unencrypted prefix of the sort key to decrypt only candidate rows.
            aliases = [f"_leading_{index}" for index in range(len(prefix_columns))]
            top_keys_df = _get_first_sorted_rows(
                table.select(*map(quoted, prefix_columns)), num_rows
            ).toDF(*aliases)
            join_conditions = (
                F.expr(f"{quoted(name)} <=> {alias}")
                for name, alias in zip(prefix_columns, aliases)
            )
            table = table.join(
                F.broadcast(top_keys_df), reduce(and_, join_conditions), "left_semi"
            )
        preview_df = _get_first_sorted_rows(
            decrypt_columns(table, self.policy.encrypted, self.key), num_rows
        )
        string_casts = (
            f"string({name}) AS {name}" for name in map(quoted, preview_df.columns)
        )
        return preview_df.selectExpr(*string_casts).collect()


def _get_first_sorted_rows(table: DataFrame, num_rows: int) -> DataFrame:
    return table.orderBy(
        *(F.asc_nulls_last(quoted(name)) for name in table.columns)
    ).limit(num_rows)
