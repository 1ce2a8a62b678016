"""The quality report: completeness, uniqueness and referential integrity of a set of tables."""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.columns import content_columns
from lakeward.functions.dates import as_utc, moment_sql
from lakeward.functions.ratios import error_rate
from lakeward.operators.frames import Tables, literal_frame
from lakeward.quality.ledger import NULL_CELLS, OWN_KEY, CheckCounter
from lakeward.quality.rules import Rules

PASS, FAIL, SKIPPED = "PASS", "FAIL", "SKIPPED"
COMPLETENESS = "completeness"
UNIQUENESS = "uniqueness"

REPORT_COLUMNS = (
    "table_name",
    "metric",
    "error_count",
    "total",
    "error_rate",
    "status",
)

# One row per check. (family, tally) identifies its counts; size is what each row adds to the total.
_CHECK_SCHEMA = "table_name string, metric string, threshold double, family int, tally int, size int"


def check_tables(tables: Tables, rules: Rules) -> DataFrame:
    """Run the quality checks and return one row of `REPORT_COLUMNS` per table and metric.

    - ``completeness``, for every table: null cells out of all cells.
    - ``uniqueness``, where a key is declared: duplicated key values relative to the row count.
    - ``fk_<column>``, where the parent is loaded: rows whose foreign key has no matching parent.

    A check is SKIPPED if its column is missing from the upload.
    """
    counter = CheckCounter(tables, rules)
    report = _evaluate_checks(_checks(counter, tables, rules), counter.totals(), runs=1)
    return report.selectExpr(*REPORT_COLUMNS)


def check_tables_as_of(
    tables: Tables, rules: Rules, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return a report for each ``run_ts`` in ``timestamps``, covering the rows received before it.

    All reports are computed in a single pass over the tables.
    """
    counter = CheckCounter(tables, rules)
    timestamps = sorted(set(map(as_utc, timestamps)))
    reports = _evaluate_checks(
        _checks(counter, tables, rules),
        counter.totals_as_of(timestamps),
        len(timestamps),
    )
    run_ts_expr = f"array({', '.join(map(moment_sql, timestamps))})[run] AS run_ts"
    return reports.selectExpr(*REPORT_COLUMNS, run_ts_expr)


def _checks(counter: CheckCounter, tables: Tables, rules: Rules) -> Iterator[tuple]:
    """Yield a `_CHECK_SCHEMA` row per check in the rules. Skipped checks have a null ``tally``."""
    fk_tally_ids = {}
    for family_id, family in enumerate(counter.families):
        name = family.table
        column_count = len(content_columns(tables[family.table]))
        yield name, COMPLETENESS, rules.null_rate_limit, family_id, NULL_CELLS, column_count
        if rules.key_of(name):
            tally_id = OWN_KEY if family.key else None
            yield name, UNIQUENESS, rules.max_repeat_rate, family_id, tally_id, 1
        fk_tally_ids |= {
            fk: (family_id, tally_id)
            for tally_id, fk in enumerate(family.references, start=1)
        }
    for fk in rules.references_among(tables):
        family_id, tally_id = fk_tally_ids.get(fk, (None, None))
        yield fk.table, f"fk_{fk.column}", rules.max_orphan_rate, family_id, tally_id, 1


def _evaluate_checks(
    checks: Iterator[tuple], totals: DataFrame, runs: int
) -> DataFrame:
    status_expr = f"""CASE
        WHEN tally IS NULL THEN '{SKIPPED}'
        WHEN error_count = 0 THEN '{PASS}'
        WHEN error_count / total > threshold THEN '{FAIL}'
        WHEN error_count / total = threshold AND metric = '{COMPLETENESS}' THEN '{FAIL}'
        ELSE '{PASS}' END"""
    return (
        literal_frame(totals.sparkSession, checks, _CHECK_SCHEMA)
        .selectExpr("*", f"explode(sequence(0, {runs - 1})) AS run")
        .join(totals, ["family", "tally", "run"], "left")
        .selectExpr(
            "*",
            "coalesce(errors, 0) AS error_count",
            "coalesce(rows, 0) * size AS total",
        )
        .withColumns({"error_rate": error_rate(), "status": F.expr(status_expr)})
    )
