"""Spreading small inputs over the cluster's cores, and keeping fit inputs
in memory while a model is fitted."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def too_few_partitions(df: DataFrame, min_partitions: int | None = None) -> int | None:
    """The partition count to spread ``df`` to, or None when it already has
    at least ``min_partitions`` (the default parallelism by default)."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return target if df.rdd.getNumPartitions() < target else None


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` over at least ``min_partitions`` partitions.

    CPU-heavy work (model fits, JSON decoding) on an input with fewer
    partitions than cores (one small file, a highly filtered table) would
    keep most cores idle. Larger inputs are returned as they are, without a
    shuffle.
    """
    target = too_few_partitions(df, min_partitions)
    return df.repartition(target) if target else df


def spread_stream(stream: DataFrame, batch_view: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """A stream spread like :func:`spread`, sized by ``batch_view``: the same
    source read as a batch, whose partition count a micro-batch matches."""
    target = too_few_partitions(batch_view, min_partitions)
    return stream.repartition(target) if target else stream


# Partitions of a small fit input. Forests sample by partition, so a fixed number
# gives the same model on any cluster; larger inputs keep their own.
FIT_PARTITIONS = 16


def spread_for_fit(df: DataFrame) -> DataFrame:
    """``df`` over at least :data:`FIT_PARTITIONS` partitions."""
    return spread(df, FIT_PARTITIONS)


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` kept in memory (spilling to disk) while the block runs.

    Model fits pass over their input several times; without this each pass
    would re-read and re-derive the rows. A lost executor's blocks are
    recomputed from the lineage. Released when the block ends.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()
