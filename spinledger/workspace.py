"""Working space in the folder that all machines share, named by `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from fnmatch import fnmatchcase
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from spinledger.session import default_settings

# Folders created by this process, and the folder backing each working table. Nothing else is ever deleted.
_OWNED_FOLDERS: set[str] = set()
_WORKING_TABLES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Each rename costs a round trip, and a copy on object stores, so renames run concurrently.
MAX_CONCURRENT_RENAMES = 16


def get_shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared folder. Only local mode may fall back to a temporary folder."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="spinledger-"))
    return context.getCheckpointDir()


def generate_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a path, including its file system, for use on any node."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and return its fully qualified URI. Raises `FileExistsError` if the path already exists."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if file_system.exists(path):
        raise FileExistsError(folder)
    file_system.mkdirs(path)
    uri = file_system.makeQualified(path).toString()
    register_owned_folder(uri)
    return uri


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder that is deleted on application exit, and return its fully qualified URI."""
    folder = create_folder(spark, generate_folder_path(spark, prefix))
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a working table and return a DataFrame that reads it back.

    The table survives executor loss, truncates the lineage of iterative jobs, and gives the planner accurate
    size statistics, which determine whether a join can broadcast it. Upstream shuffle files are cleaned up
    immediately. The table itself is kept until it is dropped or the application exits.
    """
    spark = df.sparkSession
    folder = create_temp_folder(spark, "working")
    with default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df.write.mode("append").parquet(folder)
    table = spark.read.schema(df.schema).parquet(folder)
    _WORKING_TABLES[table] = folder
    return table


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and compute `aggregates` in the same pass. If `df` is empty, they may all be None."""
    observation = Observation()
    table = materialize(
        df.observe(
            observation,
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )
    return table, {**dict.fromkeys(aggregates), **observation.get}


def drop_working_tables(*tables: DataFrame) -> None:
    """Delete working tables that are no longer needed. DataFrames not returned by `materialize` are ignored."""
    for table in tables:
        if folder := _WORKING_TABLES.pop(table, None):
            remove_owned_folder(table.sparkSession, folder)


def replace_working_table(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize an iteration's result, `next_df`, then drop the working table `previous_df` it was derived from."""
    materialized_df = materialize(next_df)
    drop_working_tables(previous_df)
    return materialized_df


def write_once(
    spark: SparkSession, folder: str, write_fn: Callable[[str], None]
) -> str:
    """Return the URI of a subfolder of `folder` written by `write_fn`, skipping the write if one already completed.

    Each attempt writes to a new subfolder and then creates a completion marker, so partial output from an
    interrupted attempt is never read.
    """
    if markers := glob_paths(spark, folder, "*.complete"):
        return qualify_path(spark, f"{folder}/{markers[0].removesuffix('.complete')}")
    attempt_folder = create_folder(spark, f"{folder}/{uuid.uuid4().hex}")
    write_fn(attempt_folder)
    create_marker_file(spark, f"{attempt_folder}.complete")
    return attempt_folder


def get_folder_size(spark: SparkSession, folder: str) -> int:
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the direct children of `folder`, or an empty list if it doesn't exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the relative paths under `folder` that match the glob `pattern`, segment by segment."""
    paths = [""]
    for segment in pattern.split("/"):
        children = (
            (path, name)
            for path in paths
            for name in list_child_names(spark, f"{folder}/{path}")
        )
        paths = [
            f"{path}/{name}".lstrip("/")
            for path, name in children
            if fnmatchcase(name, segment)
        ]
    return paths


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def create_marker_file(spark: SparkSession, location: str) -> None:
    """Create an empty file if it doesn't already exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


def move_files(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Move each source file to its target path, which must be a new path on the same file system."""
    if not targets:
        return
    file_system, _ = _resolve_hadoop_path(spark, next(iter(targets)))
    hadoop_path = _get_hadoop_class(spark, "Path")

    def move_file(source: str) -> None:
        if not file_system.rename(hadoop_path(source), hadoop_path(targets[source])):
            raise OSError(f"Could not move {source} to {targets[source]}.")

    parent_folders = {target.rpartition("/")[0] for target in targets.values()}
    with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(file_system.mkdirs, map(hadoop_path, parent_folders)))
        list(pool.map(move_file, targets))


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder if it is registered as owned by this process; otherwise do nothing."""
    if folder in _OWNED_FOLDERS:
        _OWNED_FOLDERS.remove(folder)
        file_system, path = _resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def register_owned_folder(folder: str) -> None:
    """Register a folder as created by this process, allowing `remove_owned_folder` to delete it."""
    _OWNED_FOLDERS.add(folder)


def _get_hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")


def _resolve_hadoop_path(spark: SparkSession, folder: str):
    path = _get_hadoop_class(spark, "Path")(folder)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
