"""Helpers for running vectorized Python in Spark tasks on blocks of bounded size."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeward.llm.arrays import lengths_to_offsets, run_lengths
from lakeward.sources import files
from lakeward.sources.scratch import new_scratch_path, written

BLOCK_SIZE = 1 << 20
"""Target block size, in bytes of text or list elements. A single larger value is never split."""

Columns = Mapping[str, np.ndarray | pa.Array | list]

_FILE_BYTES = 16 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ship_lock = threading.Lock()
_shipped_to: set[str] = set()


def materialize_stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame with `written` and have Spark delete its shuffle files immediately.

    This limits shuffle disk usage to one step at a time instead of the whole job.
    """
    conf = rows.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        return written(rows)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return written(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def materialize_compacted(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Run `materialize_stage` with a file count based on ``max_bytes``, not on shuffle partitions.

    The rows are still computed at full shuffle parallelism. Small files are expensive: on a mounted
    directory, Hadoop without its native library spawns several processes per file on the executor.
    """
    return materialize_stage(rows.repartition(max_bytes // _FILE_BYTES + 1))


def with_computed_columns(
    rows: DataFrame,
    compute_fn: Callable[..., Columns],
    schema: str,
    *input_cols: Column | str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to Arrow arrays.

    The function must return one row per input row. Only ``input_cols`` are sent to Python, in
    blocks sized by the first input column.
    """
    _ship_package(rows.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    @F.arrow_udf(result_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in _split_batch(batch, batch.field(0), block_size):
                yield _to_record_batch(
                    compute_fn(*block.flatten()), arrow_schema
                ).to_struct_array()

    # Wrap the UDF in a generator so it is evaluated once, even if several filters use its result.
    results = F.inline(F.array(compute_udf(F.struct(*input_cols))))
    return rows.select(rows.drop(*result_type.names)["*"], results)


def map_blocks(
    rows: DataFrame,
    compute_fn: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Map each block of rows to any number of output rows, sizing blocks by the first column."""

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from map(compute_fn, _split_batch(batch, batch.column(0), block_size))

    return map_batches(rows, process_blocks, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    compute_fn: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Like `map_blocks`, but blocks are sorted by an integer key and contain complete groups.

    Small groups are batched into a single call. The caller must ensure group sizes are bounded.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return map(compute_fn, _rebatch_by_key(batches, key, block_rows))

    return map_batches(
        rows.repartition(key).sortWithinPartitions(key), process_groups, schema
    )


def map_batches(
    rows: DataFrame,
    transform_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `DataFrame.mapInArrow` with a function that yields mappings of column name to values."""
    _ship_package(rows.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(columns, arrow_schema) for columns in transform_fn(batches)
        )

    return rows.mapInArrow(process_batches, result_type)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over rows as Python dicts, converting one batch at a time."""
    return (row for batch in batches for row in batch.to_pylist())


def as_columns(rows: Sequence[dict]) -> Columns:
    """Convert a non-empty sequence of rows to a mapping of column name to values."""
    return {name: [row[name] for row in rows] for name in rows[0]}


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(
        values: np.ndarray | pa.Array | list, data_type: pa.DataType
    ) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def _split_batch(
    batch: pa.RecordBatch | pa.Array, values: pa.Array, block_size: int
) -> Iterator:
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy()
    return map(batch.slice, *run_lengths(lengths_to_offsets(sizes)[:-1] // block_size))


def _rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str, block_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        keys = buffer[key].to_numpy()
        while len(keys) > block_rows and keys[block_rows - 1] != keys[-1]:
            split_index = np.searchsorted(keys, keys[block_rows - 1], "right")
            yield buffer.slice(0, split_index)
            buffer = buffer.slice(split_index)
            keys = keys[split_index:]
    if buffer:
        yield buffer


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to executors once per application, so they do not need it installed."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_to:
            return
        package_dir = Path(__file__).parents[1]
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{new_scratch_path(spark, 'code')}.zip"
        files.create_whole(spark, path, zip_buffer.getvalue())
        files.remove_owned_at_exit(spark, path)
        sc.addPyFile(files.qualify_path(spark, path))
        _shipped_to.add(sc.applicationId)
