"""Streaming jobs configured for the hospital tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakeward.hospital.model import PATIENT
from lakeward.hospital.privacy import POLICY
from lakeward.hospital.rules import QUALITY_RULES
from lakeward.hospital.tables import SCHEMAS
from lakeward.privacy.keys import Key
from lakeward.runlog.log import EVENT_SCHEMA
from lakeward.streaming.job import read_file_stream
from lakeward.streaming.monitors import (
    CompletenessMonitor,
    OrphanMonitor,
    RunHealthMonitor,
    UniquenessMonitor,
)
from lakeward.streaming.tables import (
    VersionedDimensionJob,
    LatestRecordsJob,
    SecureLandingJob,
)
from lakeward.warehouse.views import select_patient_details

_INBOX_SCHEMAS = {**SCHEMAS, "run_log": EVENT_SCHEMA}


@dataclass(frozen=True)
class HospitalStreams:
    """Factory for jobs that stream Parquet files from ``<inboxes>/<table>``.

    Each job stores its checkpoint and tables in its own folder under ``home``.
    """

    spark: SparkSession
    inboxes: str
    home: str

    def secure_landing(self, key: Key) -> SecureLandingJob:
        """Build a job that masks and encrypts patient uploads as they arrive."""
        return SecureLandingJob(
            self._arrivals("patients"), f"{self.home}/secure_landing", POLICY, key
        )

    def completeness_monitor(self) -> CompletenessMonitor:
        """Build a job that checks daily completeness of patients, admissions and appointments."""
        table_names = ("patients", "admissions", "appointments")
        uploads = {name: self._arrivals(name) for name in table_names}
        return CompletenessMonitor(
            uploads, f"{self.home}/completeness_monitor", QUALITY_RULES
        )

    def uniqueness_monitor(self) -> UniquenessMonitor:
        """Build a job that counts notifications with duplicate IDs per day."""
        return UniquenessMonitor(
            self._arrivals("notifications"), f"{self.home}/uniqueness_monitor"
        )

    def orphan_monitor(self) -> OrphanMonitor:
        """Build a job that flags notifications whose appointment does not arrive within a week."""
        return OrphanMonitor(
            children=self._arrivals("notifications").drop("message"),
            parents=self._arrivals("appointments"),
            home=f"{self.home}/orphan_monitor",
            column="appointment_id",
        )

    def patient_dimension(self) -> VersionedDimensionJob:
        """Build a job that applies each upload to the SCD Type 2 patient dimension."""
        uploads = select_patient_details(self._arrivals("patients"))
        return VersionedDimensionJob(uploads, f"{self.home}/patient_dimension", PATIENT)

    def admission_upsert(self) -> LatestRecordsJob:
        """Build a job that upserts open stays, discharges and corrections by admission ID."""
        return LatestRecordsJob(
            self._arrivals("admissions"), f"{self.home}/admission_upsert"
        )

    def run_health(self) -> RunHealthMonitor:
        """Build a job that maintains daily health metrics for each layer."""
        return RunHealthMonitor(self._arrivals("run_log"), f"{self.home}/run_health")

    def _arrivals(self, table: str) -> DataFrame:
        return read_file_stream(
            self.spark, f"{self.inboxes}/{table}", _INBOX_SCHEMAS[table]
        )
