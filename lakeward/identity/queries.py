"""Predefined patient identity resolution queries over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from lakeward.functions.columns import ARRIVAL_COLUMN, alias_expressions
from lakeward.hospital.rules import CLEANSING_RULES
from lakeward.hospital.tables import IDENTIFIER_PATTERNS, open_hospital_tables
from lakeward.identity.clusters import nullify_invalid_identifiers, with_clusters
from lakeward.identity.matching import match_patients
from lakeward.identity.survivorship import build_golden_records
from lakeward.operators.versions import newest_rows
from lakeward.sources.scratch import written

SURVIVORSHIP_COLUMNS = (
    "first_name",
    "last_name",
    "date_of_birth",
    "gender",
    "phone",
    "address",
)


def _cluster_patients(patients: DataFrame) -> DataFrame:
    records = written(nullify_invalid_identifiers(patients, IDENTIFIER_PATTERNS))
    return with_clusters(records, list(IDENTIFIER_PATTERNS))


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each patient to a master id: the lowest id transitively linked by shared identifiers."""
    patients = newest_rows(
        open_hospital_tables(spark, data_dir)["patients"], *IDENTIFIER_PATTERNS
    )
    return _cluster_patients(patients).selectExpr(
        "patient_id", "master_id AS master_patient_id", "cluster_size"
    )


def match_duplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return probable duplicate record pairs that share no identifier, for manual review."""
    return match_patients(
        _cluster_patients(
            newest_rows(open_hospital_tables(spark, data_dir)["patients"])
        )
    )


def golden_patient_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per person, with each attribute's latest valid value across their ids."""
    clustered_df = _cluster_patients(
        newest_rows(open_hospital_tables(spark, data_dir)["patients"])
    )
    cleansed = alias_expressions(
        **{name: CLEANSING_RULES.sql("patients", name) for name in SURVIVORSHIP_COLUMNS}
    )
    records = clustered_df.select("patient_id", "master_id", ARRIVAL_COLUMN, *cleansed)
    golden_records = build_golden_records(records, SURVIVORSHIP_COLUMNS)
    return golden_records.withColumnRenamed("master_id", "master_patient_id")
