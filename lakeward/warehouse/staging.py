"""Conform raw tables to their staging schemas and quarantine rows that fail validation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.columns import ARRIVAL_COLUMN, as_column, quoted, sql_text
from lakeward.functions.dates import parse_date_column
from lakeward.operators.deliveries import common_id_type
from lakeward.operators.frames import Tables, count_rows, union_all
from lakeward.parallel import run_concurrently, for_each_table
from lakeward.privacy.policy import CLEAR, MASK, Policy
from lakeward.sources.formats import ZSTD_PARQUET
from lakeward.sources.tables import StoredTable
from lakeward.sources.zones import Zone

STAGING_DATE_TYPE = "timestamp_ntz"
"""Dates are staged as midnight timestamps. Only valid dates in 1900-2099 are accepted."""


class RowsRejected(ValueError):
    """Raised when a strict load encounters rows that must be quarantined."""


@dataclass(frozen=True)
class StagingField:
    """A column definition in a staging schema.

    Attributes:
        width: Maximum string length in code points.
        renames: Source column name, if different from ``name``.
        may_be_text: True if no computation uses it, so it can be staged as a string when protected.
    """

    name: str
    data_type: str = "string"
    width: int | None = None
    renames: str | None = None
    may_be_text: bool = False

    @property
    def source(self) -> str:
        return self.renames or self.name

    def problem(self, table: DataFrame) -> Column | None:
        """Return a rejection reason column (null for valid values), or None if no check applies."""
        column_sql = quoted(self.source)
        source_type = table.schema[self.source].dataType.simpleString()
        if self.data_type == STAGING_DATE_TYPE:
            is_invalid = (
                as_column(self.source).isNotNull()
                & parse_date_column(table, self.source).isNull()
            )
            return F.when(is_invalid, "bad_date")
        if self.width is not None:
            # Check byte length first: it is cheap and lets most values skip the code point count.
            string_sql = f"string({column_sql})"
            too_long = f"octet_length({string_sql}) > {self.width} AND length({string_sql}) > {self.width}"
            return F.expr(f"IF({too_long}, 'too_long', NULL)")
        if self.data_type in ("string", source_type):
            return None
        cast_failed = f"{column_sql} IS NOT NULL AND TRY_CAST({column_sql} AS {self.data_type}) IS NULL"
        return F.expr(f"IF({cast_failed}, 'bad_value', NULL)")


Schemas = Mapping[str, Sequence[StagingField]]


def apply_policy_to_schemas(schemas: Schemas, policy: Policy) -> Schemas:
    """Adapt staging schemas for tables that the privacy policy has already been applied to.

    Protected columns become strings, and tokens and hashes have no length limit. Raises
    ValueError if the policy would turn a key, date or measure into a string.
    """

    def adapt_field(field: StagingField) -> StagingField:
        treatment = policy.treatment(field.source)
        if treatment == CLEAR:
            return field
        if field.data_type != "string" and not field.may_be_text:
            raise ValueError(
                f"Cannot {treatment} {field.source}: it must be {field.data_type}"
            )
        return replace(
            field, data_type="string", width=field.width if treatment == MASK else None
        )

    return {
        name: [adapt_field(field) for field in fields]
        for name, fields in schemas.items()
    }


def renamed(table: DataFrame, fields: Sequence[StagingField]) -> DataFrame:
    """Select the schema's columns under their staging names, without casting or validation."""
    return table.selectExpr(
        *(f"{quoted(f.source)} AS {quoted(f.name)}" for f in fields), ARRIVAL_COLUMN
    )


class ConformResult:
    """The result of validating a table against a staging schema."""

    def __init__(self, table: DataFrame, fields: Sequence[StagingField]):
        self._table, self._fields = table, fields
        checks = [(field.source, field.problem(table)) for field in fields]
        self._checks = [
            (source, reason) for source, reason in checks if reason is not None
        ]
        self._problem = F.coalesce(
            *(reason for _, reason in self._checks), F.expr("string(NULL)")
        )

    def accepted(self) -> DataFrame:
        """Return the valid rows, renamed and cast. IDs, nulls and duplicates are preserved."""
        cast_exprs = (
            f"TRY_CAST({quoted(field.source)} AS {field.data_type}) AS {quoted(field.name)}"
            for field in self._fields
        )
        return self._table.filter(F.isnull(self._problem)).selectExpr(
            *cast_exprs, ARRIVAL_COLUMN
        )

    def rejected(self) -> DataFrame:
        """Return the invalid rows unchanged, plus ``reasons``: column, reason and value length."""
        invalid_df = self._table.filter(F.isnotnull(self._problem))
        reason_codes = F.array(*(reason for _, reason in self._checks)).alias(
            "_problems"
        )
        reason_structs = [
            f"named_struct('column_name', {sql_text(source)}, 'reason', _problems[{index}],"
            f" 'value_length', length(string({quoted(source)})))"
            for index, (source, _) in enumerate(self._checks)
        ]
        reasons_type = (
            "array<struct<column_name: string, reason: string, value_length: int>>"
        )
        reasons_sql = f"filter(CAST(array({', '.join(reason_structs)}) AS {reasons_type}), r -> r.reason IS NOT NULL)"
        return invalid_df.select("*", reason_codes).selectExpr(
            "* EXCEPT (_problems)", f"{reasons_sql} AS reasons"
        )

    def quarantined(self, table_name: str) -> DataFrame:
        """Return the rejected rows in the shared quarantine schema, each serialized as JSON."""
        json_options = "map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
        return self.rejected().selectExpr(
            f"{sql_text(table_name)} AS table_name",
            "reasons",
            f"to_json(struct(* EXCEPT (reasons)), {json_options}) AS row_json",
        )


def find_schema_violations(tables: Tables, schemas: Schemas) -> DataFrame:
    """Return one row per invalid value, reporting its length but not the value itself."""
    selected_tables = {name: tables[name] for name in schemas}
    row_id_type = common_id_type(selected_tables)
    return union_all(
        ConformResult(table, schemas[name])
        .rejected()
        .selectExpr(
            f"{sql_text(name)} AS table_name",
            f"CAST({quoted(table.columns[0])} AS {row_id_type}) AS row_id",
            ARRIVAL_COLUMN,
            "inline(reasons)",
        )
        for name, table in selected_tables.items()
    )


class Staging:
    """The staging tables and a quarantine table of rows rejected by the last refresh."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.zone = Zone(spark, path, ZSTD_PARQUET)
        self.quarantine = StoredTable(spark, f"{path}/quarantine")

    def refresh(self, tables: Tables, schemas: Schemas, strict: bool = False) -> Tables:
        """Overwrite each schema's staging table with its valid rows and return the staged tables.

        If ``strict``, any rejected row fails the load before any staging table is written.
        """
        results = for_each_table(
            self.spark, schemas, lambda n: ConformResult(tables[n], schemas[n])
        )

        def write_quarantine() -> None:
            self.quarantine.replace(
                union_all(results[name].quarantined(name) for name in results)
            )

        def stage_table(name: str) -> DataFrame:
            return self.zone.replace(name, results[name].accepted())

        stage_all = partial(for_each_table, self.spark, results, stage_table)
        if not strict:
            return run_concurrently(self.spark, stage_all, write_quarantine)[0]
        write_quarantine()
        if not self.quarantine.read().isEmpty():
            raise RowsRejected(
                f"Rows do not fit their staging schema; see {self.quarantine.path}"
            )
        return stage_all()

    def balance(self, sources: Tables, staged: Tables) -> DataFrame:
        """Count source, staged and rejected rows per table independently, for reconciliation."""
        rejected_counts = self.quarantine.read().groupBy("table_name").count()
        counts = count_rows(
            source_rows={n: sources[n] for n in staged}, staged_rows=staged
        )
        return counts.join(rejected_counts, "table_name", "left").selectExpr(
            *counts.columns, "coalesce(count, 0) AS rejected_rows"
        )
