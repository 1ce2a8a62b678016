"""Read and write folders of named tables."""

import re
from collections.abc import Collection, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from lakeward.functions.dates import utc_now
from lakeward.operators.frames import literal_frame
from lakeward.parallel import for_each_table
from lakeward.sources import files
from lakeward.sources.formats import PARQUET, TABLE_FORMATS, FileFormat, Schema
from lakeward.sources.tables import StoredTable, find_superseded_folders

_FAILURE_SCHEMA = "table_name string, error_message string, failed_at timestamp_ntz"


class TableFolder(Mapping[str, DataFrame]):
    """A mapping of names to the tables found in a folder at construction time.

    A table is ``<name>.parquet`` or ``<name>.csv``: a single file, a folder of part files or a
    `StoredTable`. Other entries are ignored, and a missing folder raises an error. Tables are
    read lazily, so a corrupt table does not block access to the others.

    ``only`` filters the table names. ``parquet_schemas`` avoids the Spark job for schema
    inference; CSV schemas are applied by position, so the CSV header is always read instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        only: Collection[str] | None = None,
        parquet_schemas: Mapping[str, Schema] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._parquet_schemas = parquet_schemas or {}
        self._plain: dict[str, FileFormat] = {}
        self._stored: dict[str, StoredTable] = {}
        self._opened: dict[str, DataFrame] = {}
        for entry in files.list_visible_entries(spark, path):
            name, _, extension = entry.name.rpartition(".")
            if name and extension in TABLE_FORMATS and (only is None or name in only):
                self._register(name, entry, TABLE_FORMATS[extension])

    def _register(
        self, name: str, entry: files.FileEntry, file_format: FileFormat
    ) -> None:
        if name in self:
            raise ValueError(f"{self.path} holds the table {name} in two formats")
        table = StoredTable(self.spark, entry.path, file_format)
        if entry.is_folder and table.exists():
            self._stored[name] = table
        elif not (entry.is_folder and table.write_folders()):
            self._plain[name] = file_format

    def _open(self, name: str) -> DataFrame:
        if name in self._stored:
            return self._stored[name].read()
        file_format = self._plain[name]
        schema = self._parquet_schemas.get(name) if file_format is PARQUET else None
        return file_format.read(
            self.spark, f"{self.path}/{name}.{file_format.name}", schema=schema
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"No table {name} in {self.path}")
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self._plain or name in self._stored

    def __iter__(self) -> Iterator[str]:
        return iter(sorted([*self._plain, *self._stored]))

    def __len__(self) -> int:
        return len(self._plain) + len(self._stored)

    def require_tables(self) -> "TableFolder":
        """Return ``self``, or raise `FileNotFoundError` if the folder has no tables."""
        if not self:
            raise FileNotFoundError(f"No tables in {self.path}")
        return self

    def load(self) -> dict[str, DataFrame]:
        """Load all tables, inferring their schemas concurrently."""
        return for_each_table(self.spark, self.require_tables(), self.__getitem__)


class Zone:
    """An output folder of named tables that share one file format."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: FileFormat = PARQUET
    ):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self._failures = StoredTable(spark, f"{path}/failures")

    def table(self, name: str) -> StoredTable:
        # Names come from uploads and database catalogs, so guard against path traversal.
        if not re.fullmatch(r"[^._/\\:][^/\\:]*", name):
            raise ValueError(f"Not usable as a table name: {name!r}")
        path = f"{self.path}/{name}.{self.file_format.name}"
        return StoredTable(self.spark, path, self.file_format)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return it as read back from storage.

        Old snapshots from this run are deleted immediately. `leftovers` lists those from earlier
        runs.
        """
        table = self.table(name)
        table.replace(df)
        table.remove_superseded()
        return table.read()

    def leftovers(self) -> list[str]:
        """List the folders of superseded snapshots that are still on disk."""
        return find_superseded_folders(self.spark, self.path, depth=1)

    def failures(self) -> DataFrame:
        """Return this zone's failed table writes, with the error and time of each attempt."""
        return self._failures.read(if_missing=_FAILURE_SCHEMA)

    def note_failures(self, errors_by_table: Mapping[str, str]) -> None:
        if errors_by_table:
            rows = [(name, error, utc_now()) for name, error in errors_by_table.items()]
            self._failures.append(literal_frame(self.spark, rows, _FAILURE_SCHEMA))

    def tables(self) -> TableFolder:
        """Return the tables currently in the zone."""
        return TableFolder(self.spark, self.path)
