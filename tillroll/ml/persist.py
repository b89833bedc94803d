"""Saving and loading fitted models with the tables that belong to them.

Everything that one fit makes is saved together as a new version (see
:mod:`tillroll.sources.versions`), and loading takes the newest complete one. A
new fit thus replaces the last one for later runs, also in other applications,
while runs that still use the old version keep its files.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.ml import PipelineModel
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.versions import Version, mark_complete, new_version, newest_version

M = TypeVar("M")

# Loaded (or just saved) models by (application id, path); a version's files
# never change.
_LOADED: dict[tuple[str, str], object] = {}


def save_version(spark: SparkSession, folder: str, **parts: MLWritable | DataFrame) -> Version:
    """Save models and tables by name as the newest version in ``folder``."""
    last = newest_version(spark, folder)
    version = new_version(folder, last.number + 1 if last else 1)
    for name, part in parts.items():
        path = f"{version.path}/{name}"
        if isinstance(part, DataFrame):
            part.write.parquet(path)
        else:
            part.write().save(path)
            _LOADED[spark.sparkContext.applicationId, path] = part
    mark_complete(spark, version)
    return version


def load_model(
    spark: SparkSession, version: Version, name: str = "model", load: Callable[[str], M] = PipelineModel.load, cached: bool = True
) -> M:
    """A model of a saved version; ``cached=False`` always reads it from storage."""
    path = f"{version.path}/{name}"
    key = (spark.sparkContext.applicationId, path)
    if not cached or key not in _LOADED:
        _LOADED[key] = load(path)
    return _LOADED[key]


def load_table(spark: SparkSession, version: Version, name: str) -> DataFrame:
    return spark.read.parquet(f"{version.path}/{name}")
