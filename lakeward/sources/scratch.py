"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import re
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakeward.sources import files
from lakeward.sources.formats import PARQUET

# Stored as a Spark local property so that a job's child threads inherit it.
_STEP_FOLDER_KEY = "lakeward.stepFolder"

_folder_selection_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    with _folder_selection_lock:
        active_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="lakeward-")
        if not active_dir:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path owned by this run in the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark)}/lakeward-{purpose}-{files.generate_owned_name()}"
    )


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, preserving its partitions."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet and read it back.

    Unlike `checkpoint_frame`, this gives downstream plans column pruning and size statistics.
    The files are deleted when the enclosing `temporary_steps` block exits, or at application exit
    if there is none.
    """
    spark = df.sparkSession
    step_dir = spark.sparkContext.getLocalProperty(_STEP_FOLDER_KEY)
    path = (
        f"{step_dir}/{files.generate_owned_name()}"
        if step_dir
        else new_scratch_path(spark, "step")
    )
    PARQUET.writer(df).save(path)
    if not step_dir:
        files.remove_owned_at_exit(spark, path)
    return PARQUET.read(spark, path, schema=df.schema)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Delete the files that `written` creates inside the block on exit, even after an error."""
    sc = spark.sparkContext
    step_dir = new_scratch_path(spark, "steps")
    previous_dir = sc.getLocalProperty(_STEP_FOLDER_KEY)
    sc.setLocalProperty(_STEP_FOLDER_KEY, step_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_STEP_FOLDER_KEY, previous_dir)
        files.remove_if_owned(spark, step_dir)
