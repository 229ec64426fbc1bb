"""Helpers for marker files and directory listings on any Hadoop-compatible file system.

PySpark has no file system API, so this module uses Hadoop's. It does not process table data.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

PARALLEL_REQUESTS = 8


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI so that it resolves consistently."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted paths directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().toString() for status in fs.listStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, or overwrite an existing one to update its modification time."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, True).close()


def touch_all(spark: SparkSession, paths: Iterable[str]) -> None:
    """Call :func:`touch` on the paths concurrently, since each call is a storage round trip."""
    with ThreadPoolExecutor(PARALLEL_REQUESTS) as pool:
        list(pool.map(lambda path: touch(spark, path), paths))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory, creating parent directories. Fail if ``new_path`` exists."""
    fs, source_path = _get_fs_and_path(spark, path)
    target_path = _get_fs_and_path(spark, new_path)[1]
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {path} to {new_path}")


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small value to a JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(json.dumps(value).encode()))
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a value written by :func:`write_json`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_session_dir(spark: SparkSession, parent: str, purpose: str) -> str:
    """Create a unique directory under ``parent`` that is deleted when the application exits."""
    session_dir = f"{parent.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, session_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


@contextmanager
def work_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique staging directory under ``parent`` and delete it if the block succeeds.

    On failure the directory is retained so that a later run can recover from its contents.
    """
    staging_dir = f"{parent.rstrip('/')}/{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, staging_dir)
    fs.mkdirs(hadoop_path)
    yield staging_dir
    fs.delete(hadoop_path, True)
