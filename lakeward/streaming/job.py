"""File source and base classes that define how streaming jobs store data and run."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakeward.sources.formats import PARQUET, FileFormat, Schema
from lakeward.sources.scratch import temporary_steps
from lakeward.sources.tables import MergeOnReadTable, KeyRangePartitioner, StoredTable


def read_file_stream(
    spark: SparkSession,
    source_path: str,
    schema: Schema,
    files_per_batch: int | None = None,
    file_format: FileFormat = PARQUET,
) -> DataFrame:
    """Read the files arriving in a folder as a stream, oldest first."""
    reader = spark.readStream.format(file_format.name).options(
        **file_format.read_options
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.schema(schema).load(source_path)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``home``.

    When restarted with the same ``home``, it resumes from the checkpoint. Replaying a batch
    after a restart is idempotent.
    """

    def __init__(self, stream: DataFrame, home: str):
        self.spark = stream.sparkSession
        self.stream = stream
        self.home = home

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes', or else ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer().option("checkpointLocation", f"{self.home}/checkpoint")
        return writer.trigger(**trigger).start()

    def catch_up(self) -> None:
        """Process all available data and stop."""
        self.start().awaitTermination()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return the stream writer configured with the job's sink."""


class MicroBatchJob(StreamJob):
    """A job that updates stored tables per micro-batch, labelling each write with the batch ID.

    Tables used for lookups are partitioned by ID range, so a batch scans only the ranges it needs.
    """

    output_mode = "append"
    ids_per_range = KeyRangePartitioner.width
    fold_after = 16

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Process one micro-batch. Must be idempotent for a given label."""

    def _writer(self) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_steps(self.spark):
                self.apply(batch_df, f"batch-{batch_id}")

        return self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )

    def _growing_table(self, name: str, ranged_by: str | None = None) -> StoredTable:
        """Return a table for per-batch appends, compacted to limit the number of commits."""
        partitioner = (
            KeyRangePartitioner(ranged_by, self.ids_per_range) if ranged_by else None
        )
        path = f"{self.home}/{name}"
        return StoredTable(
            self.spark, path, ranges=partitioner, fold_after=self.fold_after
        )

    def _keyed_table(self, name: str, *key: str) -> MergeOnReadTable:
        """Return a table for upserts, range-partitioned by the first key column."""
        partitioner = KeyRangePartitioner(key[0], self.ids_per_range)
        path = f"{self.home}/{name}"
        return MergeOnReadTable(
            self.spark, path, key, ranges=partitioner, fold_after=self.fold_after
        )
