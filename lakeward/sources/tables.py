"""File-based tables with atomic, idempotent writes.

Each write goes to a new subfolder and is committed by creating a marker file there. A failed
write therefore leaves the table unchanged, and a job can read a table while overwriting it.
A run deletes only its own obsolete writes; `StoredTable.superseded` lists those left by
earlier runs for a retention job to clean up. Plain appends can run concurrently; all other
operations assume a single writer per table.
"""

import json
import re
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeward.functions.columns import quoted, quote_columns
from lakeward.operators.frames import empty_frame
from lakeward.parallel import run_concurrently
from lakeward.sources import files
from lakeward.sources.formats import PARQUET, FileFormat, Schema

REPLACE, APPEND = "replace", "append"

Jobs = Sequence[Callable[[], object]]

# Write folders use partition-style names, so Spark can expose the write ID as a column.
_WRITE_ID_COLUMN = "write_id"
_KEY_RANGE_COLUMN = "key_range"
_COMMIT_MARKER = "_COMMITTED"
# Mode prefix for a compaction, followed by the number of the first commit it supersedes.
_COMPACTION_PREFIX = "fold-"


@dataclass(frozen=True)
class Commit:
    """Metadata for a write, parsed from its folder name."""

    number: int
    mode: str
    label: str
    path: str

    @classmethod
    def at(cls, path: str) -> "Commit":
        number, mode, label, _ = path.rpartition("=")[2].split(".")
        return cls(int(number), mode, label, path)

    def hides(self, earlier: "Commit") -> bool:
        if self.mode.startswith(_COMPACTION_PREFIX):
            return earlier.number >= int(self.mode.removeprefix(_COMPACTION_PREFIX))
        return self.mode == REPLACE


@dataclass(frozen=True)
class KeyRangePartitioner:
    """Partition by ranges of an integer key to co-locate consecutive IDs.

    Partitions wrap around after ``count`` ranges. Null and non-integer keys go to partition 0.
    """

    column: str
    width: int = 1 << 20
    count: int = 4096

    @property
    def sql(self) -> str:
        key = f"coalesce(TRY_CAST(string({quoted(self.column)}) AS bigint), 0)"
        return f"int(pmod({key} DIV {self.width}, {self.count})) AS {_KEY_RANGE_COLUMN}"


class StoredTable:
    """A table that supports appends and full overwrites.

    A write can have a label, such as a load timestamp or a streaming batch ID. A second write
    with the same label is a no-op, which makes restarts and replays idempotent.

    Once there are ``fold_after`` active commits, the latest are compacted into one. An older
    commit is included only if it is at most twice their total size, so small appends never
    rewrite a large table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: FileFormat = PARQUET,
        partition_by: Sequence[str] = (),
        *,
        ranges: KeyRangePartitioner | None = None,
        fold_after: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self.partition_by = (_KEY_RANGE_COLUMN,) if ranges else tuple(partition_by)
        self.ranges = ranges
        self.fold_after = fold_after

    def exists(self) -> bool:
        return bool(self.commits())

    def commits(self) -> list[Commit]:
        """Return all committed writes, oldest first."""
        markers = files.glob_paths(
            self.spark, self.path, f"{_WRITE_ID_COLUMN}=*/{_COMMIT_MARKER}"
        )
        return [Commit.at(marker.rpartition("/")[0]) for marker in markers]

    def last_label(self) -> str:
        """Return the label of the latest commit, or an empty string if there is none."""
        return commits[-1].label if (commits := self.commits()) else ""

    def holds(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return bool(label) and any(commit.label == label for commit in self.commits())

    def append(self, df: DataFrame, label: str = "", provided: Jobs = ()) -> None:
        """Append rows, committing only if the concurrently run ``provided`` jobs also succeed."""
        if not self.holds(label):
            # Compact first so the latest label stays in the active commits for a replay to find.
            self._fold()
            self._write(df, APPEND, label, provided)

    def replace(self, df: DataFrame, label: str = "", provided: Jobs = ()) -> None:
        """Overwrite the table. The old snapshot is kept for readers until the next overwrite."""
        if not self.holds(label):
            self.remove_superseded()
            self._write(df, REPLACE, label, provided)

    def read(
        self, if_missing: Schema | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the table. Pass a schema as ``if_missing`` to read a table with no commits as empty.

        With a `KeyRangePartitioner`, ``near`` prunes the scan to the partitions of its keys.
        """
        if active := _get_active_commits(self.commits()):
            return self._combine(
                active, None if near is None else self._range_folders(near)
            )
        if if_missing is None:
            raise FileNotFoundError(f"No finished write in {self.path}")
        return empty_frame(self.spark, if_missing)

    def highest(self, column: str) -> int:
        """Return the maximum of a monotonically increasing column, or 0 if the table is empty.

        Only the latest non-empty commit is read.
        """
        max_values = (
            self._highest_in([commit], column)
            for commit in reversed(_get_active_commits(self.commits()))
        )
        return next(filter(None, max_values), 0)

    def write_folders(self) -> list[str]:
        """List the folders of all writes, committed or not."""
        return files.glob_paths(self.spark, self.path, f"{_WRITE_ID_COLUMN}=*")

    def superseded(self) -> list[str]:
        """List superseded and abandoned write folders. Call only while the table has no writer."""
        active = _get_active_commits(self.commits())
        writes = map(Commit.at, self.write_folders()) if active else ()
        return [
            w.path for w in writes if w not in active and w.number <= active[-1].number
        ]

    def remove_superseded(self) -> None:
        """Delete the `superseded` folders that this run created."""
        for folder in self.superseded():
            files.remove_if_owned(self.spark, folder)

    @contextmanager
    def writing(
        self, mode: str, label: str = "", schema: StructType | None = None
    ) -> Iterator[str]:
        """Yield a new write folder and commit it if the block exits without an error."""
        if not re.fullmatch(r"[\w-]*", label):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and '-': {label!r}"
            )
        number = max((commit.number for commit in self.commits()), default=0) + 1
        folder = f"{self.path}/{_WRITE_ID_COLUMN}={number:010d}.{mode}.{label}.{files.generate_owned_name()}"
        yield folder
        schema_json = "" if schema is None else schema.json()
        files.create_whole(
            self.spark, f"{folder}/{_COMMIT_MARKER}", schema_json.encode()
        )

    def _write(self, df: DataFrame, mode: str, label: str, provided: Jobs = ()) -> None:
        with self.writing(mode, label, df.schema) as folder:
            if self.ranges:
                # Rebalance to get well-sized files for each range and to split large ranges.
                df = df.selectExpr("*", self.ranges.sql).hint(
                    "rebalance", _KEY_RANGE_COLUMN
                )
            writer = self.file_format.writer(df, self.partition_by)
            run_concurrently(self.spark, lambda: writer.save(folder), *provided)

    def _fold(self) -> None:
        if not self.fold_after or len(
            active := _get_active_commits(self.commits())
        ) < max(self.fold_after, 2):
            return
        self.remove_superseded()
        sizes = [files.get_total_size(self.spark, commit.path) for commit in active]
        start = len(active) // 2 - 1
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        self._write(
            self._combine(active[start:]),
            f"{_COMPACTION_PREFIX}{active[start].number}",
            active[-1].label,
        )

    def _range_folders(self, df: DataFrame) -> list[str]:
        key_ranges = df.selectExpr(self.ranges.sql).distinct().collect()
        range_ids = ",".join(str(range_id) for (range_id,) in key_ranges)
        return files.glob_paths(
            self.spark,
            self.path,
            f"{_WRITE_ID_COLUMN}=*/{_KEY_RANGE_COLUMN}={{{range_ids}}}",
        )

    def _combine(
        self, commits: Sequence[Commit], partition_paths: Collection[str] | None = None
    ) -> DataFrame:
        schema = self._schema(commits[-1])
        if self.partition_by:
            return self._scan(commits, schema, partition_paths).drop(_WRITE_ID_COLUMN)
        return self.file_format.read(
            self.spark, *(commit.path for commit in commits), schema=schema
        )

    def _scan(
        self,
        commits: Sequence[Commit],
        schema: StructType,
        partition_paths: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the commits with a write ID column, optionally limited to ``partition_paths``."""
        folders = [commit.path for commit in commits]
        if partition_paths is not None:
            folders = [
                folder
                for folder in partition_paths
                if folder.rpartition("/")[0] in folders
            ]
        if folders:
            df = self.file_format.read(
                self.spark, *folders, schema=schema, basePath=self.path
            )
        else:
            df = empty_frame(self.spark, schema)
        write_id_expr = (
            _WRITE_ID_COLUMN
            if _WRITE_ID_COLUMN in df.columns
            else f"'' AS {_WRITE_ID_COLUMN}"
        )
        return df.selectExpr(*map(quoted, schema.names), write_id_expr)

    def _highest_in(self, commits: Sequence[Commit], column: str) -> int:
        values_df = self._scan(commits, StructType().add(column, "long"))
        return values_df.selectExpr(f"coalesce(max({quoted(column)}), 0)").collect()[0][
            0
        ]

    def _schema(self, commit: Commit) -> StructType | None:
        schema_json = files.read_bytes(self.spark, f"{commit.path}/{_COMMIT_MARKER}")
        return StructType.fromJson(json.loads(schema_json)) if schema_json else None


class MergeOnReadTable(StoredTable):
    """A table with one row per non-null key, suited to small, frequent updates to large datasets.

    An upsert writes only the changed rows, which are merged with the existing ones at read time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        *,
        ranges: KeyRangePartitioner | None = None,
        fold_after: int = 16,
    ):
        super().__init__(spark, path, ranges=ranges, fold_after=fold_after)
        self.key = list(key)

    def upsert(self, df: DataFrame, label: str = "", provided: Jobs = ()) -> None:
        """Insert or replace rows. ``df`` must have at most one row per key."""
        self.append(df, label, provided)

    def highest(self, column: str) -> int:
        """Return the column's maximum over all active commits, as upserts can rewrite old rows."""
        return self._highest_in(_get_active_commits(self.commits()), column)

    def _combine(
        self, commits: Sequence[Commit], partition_paths: Collection[str] | None = None
    ) -> DataFrame:
        schema = self._schema(commits[-1])
        base_df = self._scan(commits[:1], schema, partition_paths).drop(
            _WRITE_ID_COLUMN
        )
        if len(commits) == 1:
            return base_df
        changes_df = self._scan(commits[1:], schema, partition_paths)
        unchanged_df = base_df.join(changes_df, self.key, "left_anti")
        if len(commits) == 2:
            return changes_df.drop(_WRITE_ID_COLUMN).unionByName(unchanged_df)
        latest = F.expr(
            f"max_by(struct({quote_columns(schema.names)}), {_WRITE_ID_COLUMN}) AS _last"
        )
        return (
            changes_df.groupBy(*self.key)
            .agg(latest)
            .select("_last.*")
            .unionByName(unchanged_df)
        )


def find_superseded_folders(
    spark: SparkSession, root: str, depth: int = 3
) -> list[str]:
    """List the `StoredTable.superseded` folders of tables up to ``depth`` levels below ``root``."""
    patterns = ("*/" * level + f"{_WRITE_ID_COLUMN}=*" for level in range(depth + 1))
    write_paths = (
        path for pattern in patterns for path in files.glob_paths(spark, root, pattern)
    )
    table_paths = sorted({path.rpartition("/")[0] for path in write_paths})
    return [
        folder
        for path in table_paths
        for folder in StoredTable(spark, path).superseded()
    ]


def _get_active_commits(commits: Sequence[Commit]) -> list[Commit]:
    """Return the commits not superseded by a later one, oldest first."""
    active: list[Commit] = []
    for commit in commits:
        while active and commit.hides(active[-1]):
            active.pop()
        active.append(commit)
    return active
