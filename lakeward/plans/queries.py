"""Preconfigured end-to-end pipeline over a folder of tables, writing to a new scratch lake."""

from pyspark.sql import DataFrame, SparkSession

from lakeward.functions.dates import utc_now
from lakeward.hospital.tables import SCHEMAS
from lakeward.plans.curate import curate
from lakeward.privacy.keys import Key
from lakeward.sources.scratch import new_scratch_path


def curate_end_to_end(spark: SparkSession, input_folder: str) -> DataFrame:
    """Trial-run all five stages on the hospital tables with an ephemeral key and return counts."""
    lake_path = new_scratch_path(spark, "lake")
    return curate(
        spark, input_folder, lake_path, Key.generate(), utc_now(), only=SCHEMAS
    )
