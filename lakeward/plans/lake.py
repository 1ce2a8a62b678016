"""Directory layout of a data lake."""

from pyspark.sql import SparkSession

from lakeward.privacy.audit import AuditTrail
from lakeward.runlog.log import RunLog
from lakeward.sources.tables import StoredTable
from lakeward.sources.zones import Zone
from lakeward.warehouse.staging import Staging
from lakeward.warehouse.store import Warehouse


class Lake:
    """The zones of a data lake, in pipeline order.

    Secured, staging, warehouse and dashboard contain only protected values. Upstream zones,
    streams and results may contain plaintext and need the same access controls as the source.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.landing = f"{root}/landing"
        self.loaded = Zone(spark, f"{root}/loaded")
        self.catalog = Zone(spark, f"{root}/catalog")
        self.clean = Zone(spark, f"{root}/clean")
        self.profiles = f"{root}/profiles"
        self.reports = f"{root}/reports"
        self.trusted = Zone(spark, f"{root}/trusted")
        self.secured = Zone(spark, f"{root}/secured")
        self.staging = Staging(spark, f"{root}/staging")
        self.warehouse = Warehouse(spark, f"{root}/warehouse")
        self.dashboard = StoredTable(spark, f"{root}/dashboard")
        self.streams = f"{root}/streams"
        self.results = Zone(spark, f"{root}/results")
        self.run_log = RunLog(spark, f"{root}/run_log")
        self.audit = AuditTrail(spark, f"{root}/audit")
