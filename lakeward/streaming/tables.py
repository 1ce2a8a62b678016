"""Streaming jobs that maintain a secured table, a latest-records table or a dimension."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lakeward.functions.columns import ARRIVAL_COLUMN, quoted
from lakeward.operators.versions import get_distinct_ids, newest_rows
from lakeward.parallel import run_concurrently
from lakeward.privacy.keys import Key
from lakeward.privacy.policy import Policy, apply_policy
from lakeward.sources.formats import PARQUET
from lakeward.streaming.job import MicroBatchJob, StreamJob
from lakeward.warehouse import scd


class SecureLandingJob(StreamJob):
    """Apply the privacy policy and append rows exactly once. Unprotected rows are never stored."""

    def __init__(self, uploads: DataFrame, home: str, policy: Policy, key: Key):
        super().__init__(apply_policy(uploads, policy, key), home)
        self._path = f"{home}/secured"

    def result(self) -> DataFrame:
        return PARQUET.read(self.spark, self._path, schema=self.stream.schema)

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.format(PARQUET.name).option("path", self._path)


class LatestRecordsJob(MicroBatchJob):
    """Upsert the latest record per ID, even with out-of-order data, and quarantine null IDs."""

    def __init__(self, uploads: DataFrame, home: str):
        super().__init__(uploads, home)
        self._id = uploads.columns[0]
        self.table = self._keyed_table("current", self._id)
        self.quarantine = self._growing_table("quarantine")

    def result(self) -> DataFrame:
        return self.table.read(if_missing=self.stream.schema)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        pruned_df = self.table.read(
            if_missing=self.stream.schema, near=batch_df.dropna(subset=self._id)
        )
        existing_df = pruned_df.join(get_distinct_ids(batch_df), self._id, "left_semi")
        run_concurrently(
            self.spark,
            lambda: self.table.upsert(
                newest_rows(existing_df.unionByName(batch_df)), label
            ),
            lambda: self.quarantine.append(
                batch_df.filter(f"{quoted(self._id)} IS NULL"), label
            ),
        )


class VersionedDimensionJob(MicroBatchJob):
    """Maintain an SCD Type 2 dimension, treating each upload as a separate load.

    Uploads must be processed in arrival order, and rows with the same arrival time must be in
    the same batch. A batch writes versions only for the business keys it contains.
    """

    def __init__(self, uploads: DataFrame, home: str, spec: scd.DimensionSpec):
        super().__init__(uploads, home)
        self._spec = spec
        self.table = self._keyed_table("versions", *spec.business_key, "start_ts")
        self.rejects = self._growing_table("rejects")
        validity_exprs = (
            f"{ARRIVAL_COLUMN} AS start_ts",
            f"{ARRIVAL_COLUMN} AS end_ts",
            "true AS is_current",
        )
        self._schema = uploads.selectExpr(*spec.columns, *validity_exprs).schema

    def result(self) -> DataFrame:
        return self.table.read(if_missing=self._schema)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        business_key = list(self._spec.business_key)
        updates_df = newest_rows(
            batch_df, *self._spec.attributes, key=[*business_key, ARRIVAL_COLUMN]
        )
        batch_keys_df = batch_df.select(*business_key).dropna().distinct()
        pruned_df = self.table.read(if_missing=self._schema, near=batch_keys_df)
        current_df = pruned_df.filter("is_current").join(
            batch_keys_df, business_key, "left_semi"
        )
        merged = scd.replay_loads(current_df, updates_df, self._spec)
        # Commit the versions last, or a replay would compare the updates with their own result.
        write_rejects = partial(self.rejects.append, merged.rejects, label)
        self.table.upsert(merged.versions, label, provided=[write_rejects])
