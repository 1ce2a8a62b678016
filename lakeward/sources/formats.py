"""Data lake file formats, shared so that all jobs use the same read and write options."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from lakeward.sources import files
from lakeward.sources.inference import Schema, with_inferred_types

_CSV_SUFFIX_PATTERN = re.compile(r"(?i)\.csv(\.(gz|bz2|deflate|lz4|snappy|zst))?$")


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with its read and write options."""

    name: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self,
        spark: SparkSession,
        *paths: str,
        schema: Schema | None = None,
        **options: str,
    ) -> DataFrame:
        """Read files or folders of part files, inferring the schema if none is given."""
        escaped_paths = [files.escape_glob(path) for path in paths]
        return spark.read.load(
            escaped_paths, self.name, schema, **{**self.read_options, **options}
        )

    def reading(self, **options: str) -> "FileFormat":
        """Return a copy of this format with the given read options overridden."""
        return replace(self, read_options={**self.read_options, **options})

    def writer(
        self, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrameWriter:
        writer = df.write.format(self.name).options(**self.write_options)
        return writer.partitionBy(*partition_by) if partition_by else writer


class _CsvWithHeaderFormat(FileFormat):
    def read(
        self,
        spark: SparkSession,
        *paths: str,
        schema: Schema | None = None,
        **options: str,
    ) -> DataFrame:
        """Read CSV. Without a schema, skip non-CSV part files and fail on mismatched headers.

        A column is cast to an inferred type only if the cast is lossless for all its values.
        """
        if schema is not None:
            return super().read(spark, *paths, schema=schema, **options)
        paths = [entry.path for path in paths for entry in list_csv_files(spark, path)]
        # Columns are matched by position across files. Skip header validation for a single file,
        # because Spark fills in blank column names.
        options = {
            "enforceSchema": str(len(paths) == 1),
            **self.read_options,
            **options,
        }
        raw_df = super().read(spark, *paths, **options | {"inferSchema": "false"})
        return (
            with_inferred_types(raw_df)
            if options["inferSchema"].lower() == "true"
            else raw_df
        )


def list_csv_files(spark: SparkSession, path: str) -> list[files.FileEntry]:
    """List a folder's files with a plain or compressed CSV extension, or the given file itself."""
    entries = [
        entry
        for entry in files.list_visible_entries(spark, path)
        if not entry.is_folder
    ]
    qualified_path = files.qualify_path(spark, path)
    csv_files = [
        entry
        for entry in entries
        if entry.path == qualified_path or _CSV_SUFFIX_PATTERN.search(entry.name)
    ]
    if not csv_files:
        raise FileNotFoundError(f"No CSV files in {path}")
    return csv_files


PARQUET = FileFormat("parquet")

ZSTD_PARQUET = FileFormat("parquet", write_options={"compression": "zstd"})
"""For text-heavy tables that are fully rewritten on every run."""

TEXT = FileFormat(
    "text", read_options={"lineSep": "\n"}, write_options={"lineSep": "\n"}
)

_COMMON_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"'}

CSV = _CsvWithHeaderFormat(
    "csv",
    read_options={**_COMMON_CSV_OPTIONS, "multiLine": "true", "inferSchema": "true"},
    write_options={
        **_COMMON_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    },
)
"""UTF-8 CSV with a header row. Only empty fields are read as null.

Fields may contain line breaks, so files are not splittable. For files without multiline fields,
use ``CSV.reading(multiLine="false")`` to split the read across tasks.
"""

TABLE_FORMATS = {file_format.name: file_format for file_format in (PARQUET, CSV)}
