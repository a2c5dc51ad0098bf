"""File and folder utilities for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Resolve a path to its Hadoop ``FileSystem`` and ``Path`` objects."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Check whether the folder has a ``_SUCCESS`` marker from a committed write."""
    return exists(spark, f"{folder}/_SUCCESS")


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files in a folder, in bytes."""
    fs, hadoop_path = locate(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, glob = locate(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(glob) or [])


def list_complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of subfolders that have a ``_SUCCESS`` marker."""
    return sorted(
        marker.split("/")[-2] for marker in glob_paths(spark, f"{folder}/*/_SUCCESS")
    )


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a ``_SUCCESS`` marker to commit a folder populated by multiple writes."""
    fs, marker = locate(spark, f"{folder}/_SUCCESS")
    fs.create(marker).close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. The destination must not exist."""
    fs, hadoop_path = locate(spark, path)
    if not fs.rename(hadoop_path, locate(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def create_new_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder that must not exist yet, and return its fully qualified URI."""
    fs, hadoop_path = locate(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{folder} already exists")
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toString()


class ScratchFolder:
    """A uniquely named temporary folder. It has no other writers, so its owner can safely delete it."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = locate(self._spark, self.path)
        fs.delete(hadoop_path, True)


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that replaces ``folder`` if the ``with`` block succeeds.

    The folder is unchanged until then. Its previous contents are moved to a sibling ``_replaced`` folder, for
    rollback or a retention policy. The swap takes two renames, which object stores implement as copies.
    """
    fs, hadoop_path = locate(spark, folder)
    parent = fs.makeQualified(hadoop_path).getParent().toString()
    scratch = ScratchFolder(spark, parent, "_draft")
    backup_path = None
    try:
        yield (staging_path := f"{scratch.path}/{hadoop_path.getName()}")
        if fs.exists(hadoop_path):
            fs.mkdirs(locate(spark, f"{parent}/_replaced")[1])
            backup_path = f"{parent}/_replaced/{hadoop_path.getName()}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
            rename(spark, folder, backup_path)
        rename(spark, staging_path, folder)
    finally:
        if backup_path and not fs.exists(hadoop_path):
            rename(spark, backup_path, folder)
        scratch.remove()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file, such as a config or a report."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(
            bytearray(json.dumps(content, indent=2, ensure_ascii=False) + "\n", "utf-8")
        )
    finally:
        stream.close()


def commit_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a JSON file atomically by renaming a temporary file. The destination must not exist."""
    write_json(spark, f"{path}.draft", content)
    rename(spark, f"{path}.draft", path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by ``write_json``."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
