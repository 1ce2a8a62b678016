"""Streaming jobs that monitor upload data quality and pipeline run health.

Daily metrics are kept in Spark's state store. ID sets, which grow with the data and must never
expire, are kept in deduplicated, range-partitioned tables. A batch scans only the ranges it
touches and appends only new IDs, and the rows of a hot key never end up in a single partition.
"""

import threading
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeward.functions.columns import (
    ARRIVAL_COLUMN,
    content_columns,
    alias_expressions,
    null_count_sql,
    quoted,
    sql_text,
)
from lakeward.functions.ratios import error_rate
from lakeward.operators.frames import Tables, union_all
from lakeward.operators.joins import can_broadcast, salted_lookup_join
from lakeward.quality.checks import FAIL, PASS
from lakeward.quality.rules import Rules
from lakeward.runlog.health import summarize_daily_health
from lakeward.sources.scratch import written
from lakeward.sources.tables import StoredTable
from lakeward.streaming.job import MicroBatchJob

_UPLOAD_DAY = f"date({ARRIVAL_COLUMN}) AS upload_day"

_conf_lock = threading.Lock()


class _DailyAggregateJob(MicroBatchJob):
    """Store a streaming aggregate with a few rows per day, overwriting it after every batch.

    There is no watermark: state grows only with the number of days, and all late rows are counted.
    """

    output_mode = "complete"
    state_partitions = 4

    def __init__(self, metrics_df: DataFrame, home: str):
        super().__init__(metrics_df, home)
        self.report = StoredTable(self.spark, f"{home}/report")

    def start(self, interval: str | None = None) -> StreamingQuery:
        # A query keeps its initial shuffle partition count and commits a state file per partition.
        conf_key = "spark.sql.shuffle.partitions"
        with _conf_lock:
            original_partitions = self.spark.conf.get(conf_key)
            self.spark.conf.set(conf_key, self.state_partitions)
            try:
                return super().start(interval)
            finally:
                self.spark.conf.set(conf_key, original_partitions)

    def result(self) -> DataFrame:
        return self.report.read(if_missing=self.stream.schema)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        # Write without a label: a replayed batch must be fully evaluated or its state is not saved.
        self.report.replace(batch_df)


class CompletenessMonitor(_DailyAggregateJob):
    """Check the daily null rate of each table's uploads against the configured limit."""

    def __init__(self, uploads: Tables, home: str, rules: Rules):
        null_counts_df = union_all(
            stream.selectExpr(
                f"{sql_text(name)} AS table_name",
                _UPLOAD_DAY,
                f"{null_count_sql(stream)} AS nulls",
                f"{len(content_columns(stream))} AS cells",
            )
            for name, stream in uploads.items()
        )
        fail_condition = (
            f"error_count > 0 AND error_count / total >= {rules.null_rate_limit}D"
        )
        results_df = (
            null_counts_df.groupBy("table_name", "upload_day")
            .agg(*alias_expressions(error_count="sum(nulls)", total="sum(cells)"))
            .withColumn("error_rate", error_rate())
            .selectExpr("*", f"IF({fail_condition}, '{FAIL}', '{PASS}') AS status")
        )
        super().__init__(results_df, home)


class RunHealthMonitor(_DailyAggregateJob):
    """Maintain daily health metrics for each layer from run events, including late ones."""

    def __init__(self, events_df: DataFrame, home: str):
        super().__init__(summarize_daily_health(events_df), home)


class UniquenessMonitor(MicroBatchJob):
    """Count rows per day that duplicate any previously seen ID, treating null as a single ID.

    Uploads must be processed in arrival order.
    """

    def __init__(self, uploads: DataFrame, home: str):
        ids_df = uploads.selectExpr(f"{quoted(uploads.columns[0])} AS id", _UPLOAD_DAY)
        super().__init__(ids_df, home)
        self._seen = self._growing_table("seen", ranged_by="id")
        self.report = StoredTable(self.spark, f"{home}/report")

    def result(self) -> DataFrame:
        return self.report.read(
            if_missing="upload_day date, row_count bigint, new_ids bigint, repeat_rows bigint"
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        if self._seen.holds(label):
            return
        ids_df = batch_df.groupBy("id").agg(
            *alias_expressions(upload_day="min(upload_day)")
        )
        seen_df = self._seen.read(
            if_missing=ids_df.select("id").schema, near=batch_df
        ).toDF("seen")
        join_condition = F.expr("id <=> seen")
        if can_broadcast(batch_df):
            # Pre-filter with a small batch so the stored ranges are scanned but not shuffled.
            seen_df = seen_df.join(batch_df, join_condition, "left_semi")
        new_ids_df = written(ids_df.join(seen_df, join_condition, "left_anti"))
        partial_counts = [
            self.result().drop("repeat_rows"),
            batch_df.selectExpr("upload_day", "1L", "0L"),
            new_ids_df.selectExpr("upload_day", "0L", "1L"),
        ]
        counts_df = (
            union_all(partial_counts)
            .groupBy("upload_day")
            .agg(*alias_expressions(row_count="sum(row_count)", new_ids="sum(new_ids)"))
            .selectExpr("*", "row_count - new_ids AS repeat_rows")
        )
        # Commit the IDs last so a replay still treats them as new.
        write_report = partial(self.report.replace, counts_df, label)
        self._seen.append(new_ids_df.select("id"), label, provided=[write_report])


class OrphanMonitor(MicroBatchJob):
    """Flag child rows whose parent does not arrive within ``grace_days`` after them.

    A parent that arrived earlier matches regardless of its age. Parents must be processed in
    arrival order. Either stream can run ahead of the other, since deadlines expire only as the
    parent stream advances.
    """

    def __init__(
        self,
        children: DataFrame,
        parents: DataFrame,
        home: str,
        column: str,
        grace_days: int = 7,
    ):
        children_df = children.selectExpr(
            "*", f"{ARRIVAL_COLUMN} + INTERVAL {grace_days} DAYS AS deadline"
        )
        parent_arrivals_df = parents.selectExpr(
            f"{quoted(parents.columns[0])} AS {quoted(column)}",
            f"{ARRIVAL_COLUMN} AS parent_at",
        )
        super().__init__(
            children_df.unionByName(parent_arrivals_df, allowMissingColumns=True), home
        )
        self._column = column
        self._schema = children_df.schema
        self._parents = self._growing_table("parents", ranged_by=column)
        self._waiting = StoredTable(self.spark, f"{home}/waiting")
        self._flagged = self._growing_table("flagged")

    def result(self) -> DataFrame:
        return self._flagged.read(if_missing=self._schema)

    def waiting(self) -> DataFrame:
        """Return the unmatched child rows that are still within their grace period."""
        return self._waiting.read(if_missing=self._schema)

    def close(self) -> None:
        """Treat the streams as ended and flag all pending rows as orphans."""
        pending_df = self.waiting()
        self._flagged.append(pending_df, "end")
        self._waiting.replace(pending_df.limit(0), "end")

    def apply(self, batch_df: DataFrame, label: str) -> None:
        if self._waiting.holds(label):
            return
        join_keys = [self._column]
        columns = self._schema.names
        parents_df = batch_df.filter("parent_at IS NOT NULL").select(
            *join_keys, "parent_at"
        )
        ids_df = batch_df.select(*join_keys).dropna().distinct()
        # Pending rows have no stored parent, so only this batch's IDs need a lookup.
        stored_df = self._parents.read(if_missing=parents_df.schema, near=ids_df).join(
            ids_df, join_keys, "left_semi"
        )
        first_arrivals_df = written(
            parents_df.dropna()
            .selectExpr("*", "true AS is_new")
            .union(stored_df.selectExpr("*", "false"))
            .groupBy(*join_keys)
            .agg(
                *alias_expressions(
                    parent_at="min(parent_at)", _is_new="bool_and(is_new)"
                )
            )
        )
        self._parents.append(first_arrivals_df.filter("_is_new").drop("_is_new"), label)

        pending_df = self.waiting().union(
            batch_df.filter("parent_at IS NULL").select(*columns)
        )
        is_expired = (
            F.col("deadline") < parents_df.selectExpr("max(parent_at)").scalar()
        )
        is_unmatchable = F.expr(
            f"{quoted(self._column)} IS NULL OR parent_at IS NOT NULL"
        )
        unmatched_df = written(
            salted_lookup_join(pending_df, first_arrivals_df, join_keys)
            .filter("parent_at IS NULL OR parent_at > deadline")
            .select(*columns, (is_unmatchable | is_expired).alias("_is_due"))
        )
        # Write the pending rows last so a replay still reads those of the previous batch.
        self._flagged.append(unmatched_df.filter("_is_due").drop("_is_due"), label)
        self._waiting.replace(
            unmatched_df.filter("_is_due IS NOT TRUE").drop("_is_due"), label
        )
