"""Helpers for Hadoop file system access, reliable checkpoints and shared temporary storage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from triloom.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_STEPS_PER_MEASUREMENT = 6


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def require_path(spark: SparkSession, path: str, role: str) -> None:
    """Raise ``FileNotFoundError``, naming the path and its ``role``, if the path does not exist."""
    if not path or not exists(spark, path):
        raise FileNotFoundError(f"The {role} does not exist: {path!r}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Concatenate in the JVM, since fetching entries individually costs three Py4J calls each.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        paths
    ).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


@contextmanager
def appearing_at_once(spark: SparkSession, folder: str, staging: str) -> Iterator[str]:
    """Yield a temporary path under ``staging`` and commit it by renaming it to ``folder`` if the block succeeds."""
    temp_path = f"{staging}/{uuid.uuid4().hex}"
    yield temp_path
    file_system, target_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        _resolve_hadoop_path(spark, temp_path)[1], target_path
    ):
        raise OSError(f"Could not move {temp_path!r} to {folder!r}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, so catalogs and readers resolve it identically."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="triloom-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def generate_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_root(spark).rstrip('/')}/triloom/{purpose}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a reliable checkpoint that survives executor loss."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame, purpose: str) -> DataFrame:
    """Checkpoint to Parquet, which provides compression, column pruning and accurate size statistics."""
    temp_path = generate_temp_path(rows.sparkSession, purpose)
    rows.write.parquet(temp_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(temp_path)


def checkpoint_iteration(rows: DataFrame, iteration: int) -> DataFrame:
    """Checkpoint the state of an iterative computation. ``iteration`` starts at 1.

    A checkpoint inherits Spark's size estimate, and every self-join squares that estimate until the planner
    spends minutes on the arithmetic. Writing to Parquet every few iterations resets it to the actual size.
    """
    return (
        checkpoint(rows)
        if iteration % _STEPS_PER_MEASUREMENT
        else checkpoint_to_parquet(rows, "loop-state")
    )
