"""Both ends of all references as two long tables, so that one join serves them all."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from lakeward.functions.columns import key_type, quoted
from lakeward.operators.deliveries import arrival_or_null, id_type
from lakeward.operators.frames import Tables, literal_frame, session_of, union_all
from lakeward.quality.rules import Reference, Rules


def comparison_type(
    tables: Tables, references: Sequence[Reference], rules: Rules
) -> str:
    """The type in which the references are compared with their parents' keys."""
    parents = [
        tables[each.parent].schema[each.parent_key].dataType for each in references
    ]
    children = [tables[each.table].schema[each.column].dataType for each in references]
    as_text = key_type(parents + children)
    by_value = not rules.keys_as_text and all(
        isinstance(each, NumericType) for each in parents
    )
    return "decimal(38, 9)" if by_value and as_text == "string" else as_text


class ReferenceEnds:
    """The checkable references among some tables. Ends meet on ``parent_no`` and ``value``."""

    def __init__(self, tables: Tables, rules: Rules):
        self._tables = tables
        self._rules = rules
        self._references = [
            r for r in rules.references_among(tables) if r.is_checkable(tables)
        ]
        if not self._references:
            raise ValueError("The rules name no reference between the loaded tables")
        self._parents = sorted({(r.parent, r.parent_key) for r in self._references})
        self._type = comparison_type(tables, self._references, rules)

    def catalog(self) -> DataFrame:
        """One row per reference, with the names behind its ``reference_no``."""
        return literal_frame(
            session_of(self._tables),
            [
                (no, r.table, r.column, r.parent)
                for no, r in enumerate(self._references)
            ],
            "reference_no int, table_name string, column_name string, parent_table string",
        )

    def children(self) -> DataFrame:
        """One row per reference and child row that it applies to, with the row's id and arrival."""
        tables = {each.table: self._tables[each.table] for each in self._references}
        row_id_type = id_type(tables)

        def ends(name: str, table: DataFrame) -> DataFrame:
            own = [
                f"{number}, {self._parents.index((each.parent, each.parent_key))}, "
                f"{self._value(each.column)}, {quoted(each.column)} IS NULL"
                for number, each in enumerate(self._references)
                if each.table == name
            ]
            return table.selectExpr(
                f"stack({len(own)}, {', '.join(own)}) AS (reference_no, parent_no, value, is_null)",
                f"CAST({quoted(table.columns[0])} AS {row_id_type}) AS row_id",
                arrival_or_null(table),
            )

        rows = union_all(ends(*each) for each in tables.items())
        return rows if self._rules.null_is_orphan else rows.filter("NOT is_null")

    def parents(self) -> DataFrame:
        """One row per parent row, so keys may be null or repeated."""
        return union_all(
            self._tables[name].selectExpr(str(number), self._value(key))
            for number, (name, key) in enumerate(self._parents)
        ).toDF("parent_no", "value")

    def _value(self, column: str) -> str:
        return f"TRY_CAST({quoted(column)} AS {self._type})"
