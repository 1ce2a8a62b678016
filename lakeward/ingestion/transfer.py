"""Copy uploaded files in chunks on the executors."""

import hashlib
import re
import sys
from collections.abc import Iterator
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_BYTES = 8 << 20
_OBJECT_STORES = ("abfs", "gcs", "s3")


def copy_files(transfers: DataFrame) -> DataFrame:
    """Copy each ``upload_path`` to its ``landed_path`` and add its ``sha256``.

    Each copy is atomic, even if its task is retried.
    """

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [
                _copy_with_checksum(row["upload_path"], row["landed_path"])
                for row in batch.to_pylist()
            ]
            yield batch.append_column("sha256", pa.array(digests, pa.string()))

    return transfers.mapInArrow(
        copy_partition, StructType([*transfers.schema]).add("sha256", "string")
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))


def _copy_with_checksum(upload_path: str, landed_path: str) -> str:
    (source_fs, source), (target_fs, target) = _resolve_filesystem(
        upload_path
    ), _resolve_filesystem(landed_path)
    target_dir = target.rpartition("/")[0]
    target_fs.create_dir(target_dir)
    # Object store writes are already atomic. Elsewhere, write a temporary file and rename it.
    write_path = (
        target
        if target_fs.type_name in _OBJECT_STORES
        else f"{target_dir}/_{uuid4().hex}"
    )
    digest = hashlib.sha256()
    with (
        source_fs.open_input_stream(source, compression=None) as reader,
        target_fs.open_output_stream(write_path, compression=None) as writer,
    ):
        while chunk := reader.read(_CHUNK_BYTES):
            writer.write(chunk)
            digest.update(chunk)
    if write_path != target:
        target_fs.move(write_path, target)
    return digest.hexdigest()
