"""Quality check configuration: primary keys, foreign keys and thresholds."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from lakeward.operators.frames import Tables


@dataclass(frozen=True)
class TableRules:
    """A table's primary key and a mapping from its foreign key columns to their parent tables."""

    key: tuple[str, ...] = ()
    references: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class ForeignKey:
    """A child table's column and the parent key that it references."""

    table: str
    column: str
    parent: str
    parent_key: str

    def is_checkable(self, tables: Tables) -> bool:
        """Return whether the child column and parent key both exist in the loaded tables."""
        child_df = tables[self.table]
        parent_df = tables[self.parent]
        return self.column in child_df.columns and self.parent_key in parent_df.columns


@dataclass(frozen=True)
class Rules:
    """Rules by table name, and the thresholds that apply to all tables.

    Attributes:
        null_rate_limit: Completeness fails when the fraction of null cells is at or above this.
        max_repeat_rate: Uniqueness fails when the ratio of duplicated keys to rows exceeds this.
        max_orphan_rate: A foreign key check fails when the fraction of orphans exceeds this.
        null_is_orphan: If false, foreign keys are nullable and only non-null values are checked.
        keys_as_text: Compare foreign keys as strings, so '7' matches 7 and 7.0 does not. If false,
            foreign keys that reference a numeric key are compared numerically.
    """

    tables: Mapping[str, TableRules] = field(default_factory=dict)
    null_rate_limit: float = 0.10
    max_repeat_rate: float = 0.0
    max_orphan_rate: float = 0.05
    null_is_orphan: bool = True
    keys_as_text: bool = True

    def __post_init__(self):
        for name, table_rules in self.tables.items():
            for column, parent in table_rules.references.items():
                if len(self.key_of(parent)) != 1:
                    raise ValueError(
                        f"{name}.{column} needs a one-column key on {parent}"
                    )

    @classmethod
    def from_dict(cls, config: Mapping) -> "Rules":
        """Build rules from parsed JSON whose keys match this class's attribute names."""
        tables = {
            name: TableRules(
                tuple(table_config.get("key", ())), table_config.get("references", {})
            )
            for name, table_config in config.get("tables", {}).items()
        }
        return cls(**{**config, "tables": tables})

    def key_of(self, table: str) -> tuple[str, ...]:
        return self.tables.get(table, TableRules()).key

    def references_among(self, tables: Tables) -> list[ForeignKey]:
        """Return the foreign keys whose child and parent tables are both loaded."""
        return [
            ForeignKey(name, column, parent, self.key_of(parent)[0])
            for name, table_rules in self.tables.items()
            for column, parent in table_rules.references.items()
            if name in tables and parent in tables
        ]
