"""Folder-level operations on Spark's configured file system.

Results are published by renaming a fully written folder into place, so readers never see a partial
write. Like Spark's streaming checkpoints, this requires a file system with atomic renames.
Published data is never deleted: a replaced folder is kept as a backup.
"""

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class ContentSummary(NamedTuple):
    """File count and total size at or under a path."""

    files: int
    bytes: int


def _resolve_hadoop_path(spark: SparkSession, path: str):
    # Prefix bare names with "./", or Hadoop would parse any text before a colon as a URI scheme.
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(
        path if "/" in path else f"./{path}"
    )
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify `path` with its scheme and authority, matching the file paths that Spark reports."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folders(spark: SparkSession, *folders: str) -> None:
    for folder in folders:
        file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
        if not file_system.mkdirs(hadoop_path):
            raise OSError(f"Could not create {folder}")


def is_empty(spark: SparkSession, folder: str) -> bool:
    """Check whether an existing `folder` is empty without listing all of its contents."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return not file_system.listStatusIterator(hadoop_path).hasNext()


def get_content_summary(spark: SparkSession, path: str) -> ContentSummary:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return ContentSummary(summary.getFileCount(), summary.getLength())


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of `folder`, or an empty list if it is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob, or `[pattern]` if it is an existing path or matches nothing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = (
        []
        if file_system.exists(hadoop_path)
        else file_system.globStatus(hadoop_path) or []
    )
    return [entry.getPath().toString() for entry in matches] or [pattern]


def version(spark: SparkSession, path: str) -> tuple:
    """Return a metadata fingerprint for detecting changes to a file or to the files directly in a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = file_system.listStatus(hadoop_path)
    return tuple(
        sorted(
            (e.getPath().getName(), e.getLen(), e.getModificationTime())
            for e in entries
        )
    )


def set_sequential_mtimes(spark: SparkSession, folder: str) -> None:
    """Set increasing modification times on a sorted write's part files, so a file stream reads them in order."""
    names = [name for name in list_children(spark, folder) if name.startswith("part-")]
    names.sort(key=lambda name: (int(name.split("-")[1]), len(name), name))
    for millis, name in enumerate(names, time.time_ns() // 1_000_000):
        file_system, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
        file_system.setTimes(hadoop_path, millis, -1)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under `parent` and delete it on exit."""
    temp_path = qualify_path(spark, f"{parent}/temporary-{uuid.uuid4().hex}")
    make_folders(spark, temp_path)
    try:
        yield temp_path
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
        file_system.delete(hadoop_path, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if `target` already exists."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}")


def write_if_absent(
    spark: SparkSession, target: str, write: Callable[[str], None]
) -> bool:
    """Stage the output of `write` and publish it as `target` unless that exists. Return whether it was written."""
    if exists(spark, current_version(spark, target)):
        return False
    rename(spark, _write_staging(spark, target, write), target)
    return True


def replace(spark: SparkSession, target: str, write: Callable[[str], None]) -> None:
    """Replace `target` with the output of `write`. The output is staged, so `write` may read from `target`.

    If `write` fails, `target` is untouched. The replaced version is kept in `<target>.previous`.
    """
    staging_path = _write_staging(spark, target, write)
    if exists(spark, target):
        rename(spark, target, f"{_backup_path(target)}/{time.time_ns()}")
    rename(spark, staging_path, target)


def current_version(spark: SparkSession, target: str) -> str:
    """Return `target`, or its latest backup if `replace` was interrupted between its two renames."""
    if exists(spark, target):
        return target
    versions = list_children(spark, _backup_path(target))
    return f"{_backup_path(target)}/{versions[-1]}" if versions else target


def _backup_path(target: str) -> str:
    return f"{target.rstrip('/')}.previous"


def _write_staging(
    spark: SparkSession, target: str, write: Callable[[str], None]
) -> str:
    parent = qualify_path(spark, target).rpartition("/")[0]
    staging_path = f"{parent}/_staging/{uuid.uuid4().hex}"
    write(staging_path)
    return staging_path
