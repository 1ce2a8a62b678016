"""Predefined export and catalog jobs over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from lakeward.hospital.tables import open_hospital_tables
from lakeward.sources.exports import export_csv
from lakeward.sources.scratch import new_scratch_path


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the free-text medical history as CSV, overwrite the export and read it back.

    All values are preserved, except that CSV cannot distinguish empty strings from nulls.
    """
    history = open_hospital_tables(spark, data_dir)["medical_history"]
    export_path = f"{new_scratch_path(spark, 'exports')}/medical_history.csv"
    export_csv(history, export_path)
    return export_csv(history, export_path)
