"""Write files with custom names from tasks, which Spark's writers do not support.

Tasks access storage through Arrow file systems: a mounted folder, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spinledger.operators.shipping import register_pickle_by_value
from spinledger.workspace import qualify_path

register_pickle_by_value(__name__)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI to an Arrow file system and a path within it."""
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class TaskFolder:
    """Task-side access to a folder, given its fully qualified URI."""

    def __init__(self, uri: str):
        self.files, self.path = resolve_filesystem(uri)
        self.files.create_dir(self.path)

    def read(self, name: str) -> bytes | None:
        try:
            with self.files.open_input_stream(
                f"{self.path}/{name}", compression=None
            ) as stream:
                return stream.read()
        except FileNotFoundError:
            return None

    def commit(self, contents: Iterable[tuple[str, bytes]]) -> None:
        """Stage all (name, content) pairs as hidden temporary files, then rename them, overwriting existing files."""
        staged_files = {}
        try:
            for name, content in contents:
                if not name or "/" in name:
                    raise ValueError(f"{name!r} is no name for a file.")
                temp_path = f"{self.path}/.{uuid.uuid4().hex}.draft"
                with self.files.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    staged_files[temp_path] = name
                    stream.write(content)
            for temp_path, name in list(staged_files.items()):
                self.files.move(temp_path, f"{self.path}/{name}")
                del staged_files[temp_path]
        finally:
            for temp_path in staged_files:
                self.files.delete_file(temp_path)


def write_named_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's `content` to the file `name` in `folder`. Names must be unique across rows.

    Each task commits its own files without involving the driver. Readers never see a partial file, a failed task
    leaves the old files in place, and task retries are idempotent.
    """
    folder_uri = qualify_path(files_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in zip(batch["name"], batch["content"])
        )
        TaskFolder(folder_uri).commit(
            (name.as_py(), content.as_py()) for name, content in rows
        )
        yield from ()

    binary_df = files_df.select("name", col("content").cast("binary"))
    binary_df.mapInArrow(write_partition, "name STRING").write.format("noop").mode(
        "append"
    ).save()
