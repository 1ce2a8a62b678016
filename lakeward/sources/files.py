"""Helpers for directory listings and small control files on any file system Spark supports.

The library only deletes paths created by the current run. Ownership is tracked by a random token
in the name, generated by this process, so no argument, setting or value can redirect a deletion.
"""

import re
import secrets
import threading
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_own_names: set[str] = set()
_file_creation_lock = threading.Lock()


@dataclass(frozen=True)
class FileEntry:
    """A file or folder in a directory listing."""

    path: str
    is_folder: bool
    size: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify the path with its file system scheme so it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern in the folder, which need not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(hadoop_path)
    )
    # Fetch as one "{uri,uri}" string, since each call into the JVM costs a network round trip.
    listing = _get_jvm_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )[1:-1]
    return sorted(re.split(r",(?=[\w+.-]+:/)", listing)) if listing else []


def require_exists(spark: SparkSession, path: str) -> None:
    """Raise `FileNotFoundError` unless the path exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"No such file or folder: {path}")


def list_visible_entries(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a folder's entries, or a single file, excluding hidden and marker files."""
    require_exists(spark, path)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    entries = (
        FileEntry(status.getPath().toString(), status.isDirectory(), status.getLen())
        for status in fs.listStatus(hadoop_path)
    )
    return [entry for entry in entries if not entry.name.startswith(("_", "."))]


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_whole(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def create_if_absent(spark: SparkSession, path: str) -> bool:
    """Create an empty file if it does not exist, and return whether this call created it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    # Check-then-create is not atomic on a local file system, so lock to prevent a thread race.
    with _file_creation_lock:
        try:
            fs.create(hadoop_path, False).close()
        except Py4JJavaError:
            if fs.exists(hadoop_path):
                return False
            raise
    return True


def get_total_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in the folder and its subfolders."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def generate_owned_name() -> str:
    """Generate a random token that marks a file or folder name as owned by this run."""
    token = secrets.token_hex(10)
    _own_names.add(token)
    return token


def is_own(path: str) -> bool:
    """Return whether the path's basename contains a token from `generate_owned_name`."""
    return not _own_names.isdisjoint(re.findall(r"\w+", path.rpartition("/")[2]))


def remove_if_owned(spark: SparkSession, path: str) -> None:
    """Delete a file or folder only if this run created it."""
    if is_own(path):
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


def remove_owned_at_exit(spark: SparkSession, path: str) -> None:
    """Like `remove_if_owned`, but defer deletion until the application exits."""
    if is_own(path):
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.deleteOnExit(hadoop_path)
