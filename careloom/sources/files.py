"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop configuration, so they work on any storage Spark can write to.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme, as catalogs require."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or None if none match."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    statuses = file_system.globStatus(path)
    return statuses[-1].getPath().toString() if statuses else None


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def read_text(spark: SparkSession, location: str) -> str:
    """Return the content of a small text file."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file, raising ``FileExistsError`` if it already exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(location)


def create_session_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted when Spark exits."""
    location = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return location


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` that is deleted when the context exits."""
    location = create_session_folder(spark, parent, prefix)
    try:
        yield location
    finally:
        file_system, path = _get_filesystem_and_path(spark, location)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)
