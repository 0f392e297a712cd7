"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from tallyword.errors import InputError


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with `InputError` if the output path already exists."""
    if exists(spark, path):
        raise InputError(f"{path} exists already. Name a new folder.")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, so it resolves the same way everywhere."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_subpath(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether the fully qualified `path` is under `folder`, which may be unqualified."""
    return path.startswith(f"{qualify_path(spark, folder)}/")


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the qualified path as a percent-encoded URI for non-Hadoop libraries."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if there is no such directory."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a directory recursively. Use only on scratch directories created by this process."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Serialize a small value to a new JSON file."""
    write_bytes(spark, path, json.dumps(value).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Deserialize a JSON file written by `write_json`."""
    return json.loads(read_bytes(spark, path))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes()
    finally:
        stream.close()


def publish_once(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Publish `path` atomically, or do nothing if it already exists.

    `write` writes to a hidden sibling path, which is then renamed. An interrupted run leaves only
    that temporary path behind, so retries are always safe.
    """
    fs, target_path = _get_fs_and_path(spark, path)
    if fs.exists(target_path):
        return
    temp_path = f"{target_path.getParent()}/_draft-{uuid.uuid4().hex}"
    write(temp_path)
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, temp_path)[1], target_path
    ):
        raise OSError(f"Could not publish {path}. Is another job writing to it?")


def read_or_init_json(spark: SparkSession, path: str, value: Any) -> Any:
    """Read a JSON file, first initializing it with `value` if it does not exist."""
    publish_once(spark, path, lambda temp_path: write_json(spark, temp_path, value))
    return read_json(spark, path)
