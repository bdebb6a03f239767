"""Lightweight file utilities for any file system that Spark can read."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import SparkSession

from mapseam.errors import StorageError


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def escape_glob(location: str) -> str:
    """Escape glob characters so that Spark's readers treat the location as a literal path."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", location)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    fs, path = resolve_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a single file."""
    fs, path = resolve_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def get_size_bytes(spark: SparkSession, location: str) -> int | None:
    """Return the total size of all files at or under a location, or None if it does not exist."""
    fs, path = resolve_path(spark, location)
    return fs.getContentSummary(path).getLength() if fs.exists(path) else None


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    fs, path = resolve_path(spark, folder)
    if not fs.exists(path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(path)]


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = resolve_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a file atomically by renaming a temporary file. Fail if the target exists."""
    fs, path = resolve_path(spark, location)
    temp_path = path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise StorageError(f"{location} was written by another job; run this one again")
