"""Hadoop FileSystem helpers for HDFS, object store and local paths."""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def filter_existing_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Return only the paths that exist."""
    return [path for path in paths if exists(spark, path)]


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def count_entries(spark: SparkSession, directory: str, pattern: str = "*") -> int:
    """Count directory entries matching a glob pattern without fetching each one from the JVM."""
    return len(_list_matching_entries(spark, directory, pattern))


def find_first_entry(
    spark: SparkSession, directory: str, pattern: str = "*"
) -> str | None:
    """Return the name of any one directory entry matching a glob pattern, or None."""
    entries = _list_matching_entries(spark, directory, pattern)
    return entries[0].getPath().getName() if len(entries) else None


def get_folder_size(spark: SparkSession, directory: str) -> int:
    """Return the total size of a directory's contents in bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes. The URI is percent-encoded, as in ``DataFrame.inputFiles``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file to a temporary path and rename it once it is complete."""
    directory, name = path.rsplit("/", 1)
    fs, temp_path = _get_filesystem_and_path(
        spark, f"{directory}/.{name}.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(json.dumps(content).encode()))
    finally:
        stream.close()
    if not fs.rename(temp_path, _get_filesystem_and_path(spark, path)[1]):
        raise OSError(f"Could not create {path}; is another job writing there?")


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {path}")


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique directory under ``parent`` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/apron-{uuid.uuid4().hex}"
    create_folder(spark, path)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique directory under ``parent`` that is deleted when the context exits."""
    path, cleanup = _create_folder_with_cleanup(spark, parent)
    try:
        yield path
    finally:
        cleanup()


def rotate_temporary_folders(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield new temporary directories under ``parent``, retaining only the latest two."""
    cleanups = []
    while True:
        if len(cleanups) == 2:
            cleanups.pop(0)()
        path, cleanup = _create_folder_with_cleanup(spark, parent)
        cleanups.append(cleanup)
        yield path


def _create_folder_with_cleanup(
    spark: SparkSession, parent: str
) -> tuple[str, Callable[[], None]]:
    """Create a temporary directory and return its path and a callback that deletes it early."""
    path = create_temporary_folder(spark, parent)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)

    def cleanup() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return path, cleanup


def _list_matching_entries(
    spark: SparkSession, directory: str, pattern: str
) -> Sequence[JavaObject]:
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return fs.listStatus(hadoop_path, _get_hadoop_class(spark, "GlobFilter")(pattern))


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")
