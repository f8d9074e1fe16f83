"""File operations missing from Spark's readers and writers, for any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, which resolves identically on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``folder`` that match a glob pattern."""
    escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", folder)
    fs, glob_path = _get_fs_and_path(spark, f"{escaped_dir}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (status.getPath().toString() for status in fs.globStatus(glob_path) or ())
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. Fails if ``new_path`` already exists."""
    (fs, source), (_, destination) = _get_fs_and_path(spark, path), _get_fs_and_path(
        spark, new_path
    )
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"cannot rename {path} to {new_path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file. An existing file is never overwritten."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
