"""Versions of a saved result, kept side by side in one folder.

A writer puts each version in a new subfolder and marks it complete at the end,
so readers never see half a version, a failed write leaves the last one in
place. A writer of many versions may remove its own old ones. Works on any store
that Spark can write.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

MARKER = "_COMPLETE"


class Version(NamedTuple):
    number: int
    path: str


def new_version(folder: str, number: int) -> Version:
    """An unused place for version ``number``; nothing is written yet."""
    return Version(number, f"{folder.rstrip('/')}/{number:012d}-{uuid.uuid4().hex[:12]}")


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and ``path`` in its own form."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def mark_complete(spark: SparkSession, version: Version) -> None:
    """Make a fully written version visible to readers."""
    files, place = file_system(spark, f"{version.path}/{MARKER}")
    files.create(place, True).close()


def remove_version(spark: SparkSession, version: Version) -> None:
    """Remove a version that the caller wrote itself, its marker first, so that
    no reader takes what is left for a complete one."""
    files, marker = file_system(spark, f"{version.path}/{MARKER}")
    files.delete(marker, False)
    files.delete(marker.getParent(), True)


def newest_version(spark: SparkSession, folder: str, below: int | None = None) -> Version | None:
    """The complete version with the highest number (``below`` a given one), or
    None. Reads names only, no older version's files."""
    files, root = file_system(spark, folder)
    if not files.exists(root):
        return None
    found = sorted((s.getPath().getName() for s in files.listStatus(root) if s.isDirectory()), reverse=True)
    for name in found:
        version = Version(int(name[:12]) if name[:12].isdigit() else -1, f"{folder.rstrip('/')}/{name}")
        if version.number >= 0 and (below is None or version.number < below):
            if files.exists(file_system(spark, f"{version.path}/{MARKER}")[1]):
                return version
    return None
