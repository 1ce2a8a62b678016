"""Copy raw uploads to the landing zone, so downstream tables can be traced to their source."""

import re
from collections.abc import Iterable
from contextlib import ExitStack

from pyspark.sql import SparkSession

from lakeward.functions.dates import timestamp_literal, utc_now
from lakeward.ingestion.transfer import copy_files
from lakeward.operators.frames import literal_frame
from lakeward.sources import files
from lakeward.sources.formats import CSV, list_csv_files
from lakeward.sources.tables import REPLACE, StoredTable
from lakeward.sources.zones import Zone

_FILES_SCHEMA = "table_name string, upload_path string, landed_path string, size bigint"


def infer_table_name(upload_path: str) -> str:
    """Return the upload's base name without ``.csv`` and any compression suffix after it."""
    return re.sub(r"(?i)\.csv(\.\w+)?$", "", upload_path.rstrip("/").rpartition("/")[2])


def open_landing_manifest(spark: SparkSession, landing_dir: str) -> StoredTable:
    """Open the manifest of all files ever landed: source path, landed path, size and SHA-256."""
    return StoredTable(spark, f"{landing_dir}/manifest")


def land_uploads(
    spark: SparkSession, upload_paths: Iterable[str], landing_dir: str
) -> list[str]:
    """Copy uploads to the landing zone byte for byte and return their table names.

    An upload is a CSV file with a header row, or a directory of CSV part files for one table. It
    replaces the previous upload of the same name once all files are copied; other tables are
    unaffected. All files are copied on the executors, regardless of size.
    """
    zone = Zone(spark, files.qualify_path(spark, landing_dir), CSV)
    uploads_by_table = {
        infer_table_name(upload_path): upload_path for upload_path in upload_paths
    }
    with ExitStack() as stack:
        transfers = []
        for table_name, upload_path in uploads_by_table.items():
            part_files = list_csv_files(spark, upload_path)
            target_dir = stack.enter_context(zone.table(table_name).writing(REPLACE))
            transfers += [
                (table_name, part.path, f"{target_dir}/{part.name}", part.size)
                for part in part_files
            ]
        landed_df = copy_files(literal_frame(spark, transfers, _FILES_SCHEMA))
        open_landing_manifest(spark, landing_dir).append(
            landed_df.withColumn("landed_at", timestamp_literal(utc_now()))
        )
    return list(uploads_by_table)
