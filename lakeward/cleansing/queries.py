"""Predefined cleansing job for the hospital tables in a directory. Writes to a new scratch path."""

from pyspark.sql import DataFrame, SparkSession

from lakeward.cleansing.repairs import cleanse_tables
from lakeward.hospital.rules import CLEANSING_RULES
from lakeward.hospital.tables import open_hospital_tables
from lakeward.sources.scratch import new_scratch_path
from lakeward.sources.zones import Zone


def cleanse_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Cleanse string columns, drop exact duplicates, write all tables and return change counts."""
    clean_zone = Zone(spark, new_scratch_path(spark, "clean"))
    return cleanse_tables(
        open_hospital_tables(spark, folder).load(), CLEANSING_RULES, clean_zone
    )
