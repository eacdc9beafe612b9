"""Hadoop file system utilities and scratch storage shared by all executors."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from civiclake.jvm import get_checkpoint_path, hadoop_path
from civiclake.session import is_local

# DataFrame attribute in which `checkpoint` and `stage` record the scratch folder they created.
# Only these folders are ever deleted.
_OWN_FOLDER = "_own_scratch_folder"
# Scratch folders created during the current `run_with_cleanup` step, keyed by thread ID.
_MADE_IN_STEP: dict[int, list[str]] = {}


def join_path(folder: str, *names: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, location = hadoop_path(spark, path)
    return file_system.exists(location)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    file_system, location = hadoop_path(spark, path)
    return file_system.isFile(location)


def get_disk_usage(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes of a path."""
    file_system, location = hadoop_path(spark, path)
    summary = file_system.getContentSummary(location)
    return summary.getFileCount(), summary.getLength()


def get_size_and_mtime(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a file's size in bytes and its modification time in epoch milliseconds."""
    file_system, location = hadoop_path(spark, path)
    status = file_system.getFileStatus(location)
    return status.getLen(), status.getModificationTime()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and without percent-encoding."""
    file_system, location = hadoop_path(spark, path)
    return file_system.makeQualified(location).toString()


def list_child_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the names of a folder's direct children, or nothing if it does not exist."""
    file_system, location = hadoop_path(spark, folder)
    if file_system.exists(location):
        children = file_system.listStatusIterator(location)
        while children.hasNext():
            yield children.next().getPath().getName()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, location = hadoop_path(spark, folder)
    file_system.mkdirs(location)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder within a file system; fail if the target already exists."""
    (file_system, src), (_, dst) = hadoop_path(spark, path), hadoop_path(spark, target)
    file_system.mkdirs(file_system.makeQualified(dst).getParent())
    if file_system.exists(dst) or not file_system.rename(src, dst):
        raise OSError(f"Cannot move {path} to {target}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file; fail if it already exists."""
    file_system, location = hadoop_path(spark, path)
    file_system.create(location, False).close()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This session's folder under `spark.checkpoint.dir`, which outlives any executor.

    Only a session on a single machine falls back to a temporary folder when the setting is unset.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="civiclake-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint folder."""
    return join_path(get_checkpoint_folder(spark), f"{purpose}-{uuid.uuid4().hex}")


def _owning(saved: DataFrame, folder: str) -> DataFrame:
    vars(saved)[_OWN_FOLDER] = folder
    _MADE_IN_STEP.get(threading.get_ident(), []).append(folder)
    return saved


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly materialize `rows` in the checkpoint folder and truncate their lineage."""
    get_checkpoint_folder(rows.sparkSession)
    saved = rows.checkpoint()
    return _owning(saved, get_checkpoint_path(saved))


def stage(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write `rows` to scratch storage as Parquet and read them back, in `session` if given.

    Unlike a checkpoint, the staged copy supports column pruning and gives Spark accurate size
    statistics, which it uses to choose between a broadcast and a shuffle join.
    """
    folder = new_scratch_path(rows.sparkSession, "stage")
    rows.write.parquet(folder)
    saved = (session or rows.sparkSession).read.schema(rows.schema).parquet(folder)
    return _owning(saved, folder)


def _remove_scratch(spark: SparkSession, folder: str) -> None:
    file_system, location = hadoop_path(spark, folder)
    file_system.delete(location, True)


def release(*tables: DataFrame) -> None:
    """Delete the scratch data of `checkpoint` or `stage` results that will not be read again.

    Other DataFrames are ignored.
    """
    for rows in tables:
        if folder := vars(rows).pop(_OWN_FOLDER, None):
            _remove_scratch(rows.sparkSession, folder)


def run_with_cleanup(step: Callable[[], DataFrame]) -> DataFrame:
    """Run a step that returns a checkpointed or staged DataFrame, then delete its intermediates."""
    scratch_folders = _MADE_IN_STEP[threading.get_ident()] = []
    try:
        result = step()
    finally:
        _MADE_IN_STEP.pop(threading.get_ident(), None)
    for folder in set(scratch_folders) - {vars(result)[_OWN_FOLDER]}:
        _remove_scratch(result.sparkSession, folder)
    return result
