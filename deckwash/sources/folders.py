"""Filesystem operations missing from the DataFrame API, for any Hadoop-compatible storage."""

from __future__ import annotations

import re
from typing import Any

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches any file or directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def get_total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files and directories matching a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or ()
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def has_success_marker(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker, indicating a completed write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def list_completed_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the subdirectories of ``path`` that have a ``_SUCCESS`` marker."""
    fs, pattern = _resolve_hadoop_path(
        spark, f"{escape_pattern(path)}/*/{SUCCESS_MARKER}"
    )
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or ()
    ]


def escape_pattern(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def reserve_output_path(spark: SparkSession, path: str) -> None:
    """Reserve ``path`` for output so that a write never overwrites unrelated data.

    A hidden marker is created next to the directory before the write, so it survives interruptions.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    marker_path = f"{hadoop_path.getParent()}/.{hadoop_path.getName()}.deckwash"
    if exists(spark, marker_path):
        return
    if fs.exists(hadoop_path):
        raise FileExistsError(
            f"{path} exists and is no earlier output, so it is left untouched."
        )
    touch(spark, marker_path)


def remove_at_exit(spark: SparkSession, scratch_path: str) -> None:
    """Mark a scratch directory written by this application for deletion on shutdown."""
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch_path)
    fs.deleteOnExit(hadoop_path)


def remove_scratch(spark: SparkSession, scratch_path: str) -> None:
    """Delete a scratch directory written by this application."""
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch_path)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
