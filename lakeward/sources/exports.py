"""Plain CSV exports for downstream tools."""

from contextlib import suppress

from pyspark.sql import DataFrame

from lakeward.sources import files
from lakeward.sources.formats import CSV


def export_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write CSV part files with headers directly to the folder and read them back.

    A previous export from this run is deleted once the new one is complete. Other content is
    never deleted, so a folder containing any raises `FileExistsError` to avoid duplicate rows.
    """
    spark, existing_paths = df.sparkSession, []
    with suppress(FileNotFoundError):
        existing_paths = [
            entry.path for entry in files.list_visible_entries(spark, folder)
        ]
    if not all(map(files.is_own, existing_paths)):
        raise FileExistsError(
            f"{folder} holds files of another run; clear it or name a new folder"
        )
    writer = CSV.writer(df).option(
        "mapreduce.output.basename", f"part-{files.generate_owned_name()}"
    )
    writer.mode("append").save(folder)
    for path in existing_paths:
        files.remove_if_owned(spark, path)
    return CSV.read(spark, folder, schema=df.schema)
