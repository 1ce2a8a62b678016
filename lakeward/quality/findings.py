"""The rows behind failed checks, listed so that their source can be corrected."""

from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.columns import (
    ARRIVAL,
    named,
    null_cells_sql,
    null_columns_sql,
    quoted,
    quoted_list,
    sql_text,
)
from lakeward.operators.deliveries import CONTENT, arrival_or_null, deliveries, id_type
from lakeward.operators.frames import Tables, session_of, union_all
from lakeward.operators.joins import lookup
from lakeward.operators.versions import newest_rows
from lakeward.parallel import for_each_table
from lakeward.quality.references import ReferenceEnds, comparison_type
from lakeward.quality.rules import Reference, Rules
from lakeward.sources.scratch import written


def find_incomplete_rows(table: DataFrame) -> DataFrame:
    """The id and arrival of every row with a null, with how many columns it lacks and which."""
    return table.selectExpr(
        quoted(table.columns[0]),
        arrival_or_null(table),
        f"{null_cells_sql(table)} AS null_count",
        f"{null_columns_sql(table)} AS null_columns",
    ).filter("null_count > 0")


def find_orphans(tables: Tables, rules: Rules) -> DataFrame:
    """One row per reference and child row whose value is no key of the parent.

    The missing keys are found among the different values first. Where they are few, as they should
    be, the child rows are then only scanned and never shuffled.
    """
    ends = ReferenceEnds(tables, rules)
    on = ["parent_no", "value"]
    wanted = ends.children().selectExpr(*on, "true AS is_missing")
    keys = wanted.union(ends.parents().selectExpr(*on, "false")).dropna().groupBy(*on)
    missing = written(
        keys.agg(*named(is_missing="bool_and(is_missing)")).filter("is_missing")
    )
    orphans = lookup(ends.children(), missing, on).filter("value IS NULL OR is_missing")
    return orphans.join(F.broadcast(ends.catalog()), "reference_no").selectExpr(
        "table_name",
        "column_name",
        "parent_table",
        "row_id",
        "value AS missing_value",
        ARRIVAL,
    )


def find_repeated_ids(tables: Tables) -> DataFrame:
    """One row per table and id that occurs more than once; all null ids count as one.

    A ``version_count`` of 1 means plain copies. ``conflict_in_upload`` tells that a single upload
    brought different rows for the id, so that arrival time cannot decide between them.
    """
    # The costly distinct counts are made for repeated ids only. Those are found by hash, which
    # also takes null ids through the join; one that slips in by collision fails the last filter.
    rows = deliveries(tables).drop("null_cells")
    rows = rows.selectExpr("*", "xxhash64(table_name, row_id) AS id_hash")
    repeated = rows.groupBy("id_hash").count().filter("count > 1").select("id_hash")
    content = ", ".join(CONTENT)
    figures = named(
        row_count="count(*)",
        version_count=f"count(DISTINCT {content})",
        conflict_in_upload=f"count(DISTINCT {ARRIVAL}, {content}) > count(DISTINCT {ARRIVAL})",
        first_received_at=f"min({ARRIVAL})",
        last_received_at=f"max({ARRIVAL})",
    )
    suspects = lookup(rows, repeated, ["id_hash"], "left_semi")
    return (
        suspects.groupBy("table_name", "row_id").agg(*figures).filter("row_count > 1")
    )


def find_cascade(tables: Tables, rules: Rules) -> DataFrame:
    """The newest rows that must be withheld before every non-null reference finds its parent.

    ``round_no`` is 1 for a row that refers to an unknown id, and otherwise one more than that of
    its earliest withheld parent. Parents are settled before their children, so each table is
    visited once; the references must not form a cycle.
    """
    references = [
        each for each in rules.references_among(tables) if each.is_checkable(tables)
    ]
    outgoing = {
        name: [each for each in references if each.table == name] for name in tables
    }
    parents = {each.parent for each in references}
    settled: dict[str, DataFrame] = {}

    def settle(name: str) -> DataFrame:
        fates = _fates(tables, name, outgoing[name], rules, settled)
        return written(fates) if name in parents else fates

    order = TopologicalSorter(
        {name: [r.parent for r in outgoing[name]] for name in tables}
    )
    order.prepare()
    while ready := order.get_ready():
        settled.update(for_each_table(session_of(tables), ready, settle))
        order.done(*ready)
    row_id = f"CAST(row_id AS {id_type(settled)}) AS row_id"
    return union_all(
        fates.selectExpr(f"{sql_text(name)} AS table_name", row_id, "round_no")
        for name, fates in settled.items()
    ).filter("round_no IS NOT NULL")


def _fates(
    tables: Tables,
    name: str,
    references: list[Reference],
    rules: Rules,
    settled: Tables,
) -> DataFrame:
    """``row_id`` and ``round_no`` for each of the table's keys. The number is null if it stays."""
    key = rules.key_of(name) or tables[name].columns[:1]
    row_id = f"({quoted_list(key)}) AS row_id"
    current = newest_rows(
        tables[name], *key, *(each.column for each in references), key=key
    )
    if not references:
        return current.selectExpr(row_id, "CAST(NULL AS int) AS round_no")
    types = [comparison_type(tables, [each], rules) for each in references]
    pointers = [
        f"TRY_CAST({quoted(each.column)} AS {types[n]}) AS to_{n}"
        for n, each in enumerate(references)
    ]
    rows = joined = current.selectExpr(row_id, *pointers)
    causes = ["NULL"]
    for n, each in enumerate(references):
        parent = settled[each.parent].selectExpr(
            f"TRY_CAST(row_id AS {types[n]}) AS to_{n}",
            f"true AS known_{n}",
            f"round_no AS gone_{n}",
        )
        joined = lookup(joined, parent, [f"to_{n}"], keys_from=rows)
        causes.append(
            f"CASE WHEN known_{n} THEN gone_{n} + 1 WHEN to_{n} IS NOT NULL THEN 1 END"
        )
    return joined.selectExpr("row_id", f"least({', '.join(causes)}) AS round_no")
