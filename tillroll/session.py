"""Session settings and the shared working folder.

The caller owns the ``SparkSession``. :func:`recommended_conf` lists the
settings these jobs are designed for (adaptive execution with skew-join
splitting and partition coalescing, UTC session time zone, ANSI mode on, the
RocksDB state store for streaming aggregations).

Jobs that write (stores, stream checkpoints, saved models, lookup tables) do so
under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``, which
every executor can reach. It is read from the session, never invented on a
cluster.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int = 200) -> dict[str, str]:
    """Settings for large runs; ``shuffle_partitions`` should be sized so one
    partition holds roughly 128-256 MB after the largest shuffle."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        # Bounds what a Python worker gets at once when texts are long.
        "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
        # Streaming state on local disk with incremental checkpoints, so large
        # state does not live on the JVM heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def build_session(master: str | None = None, app_name: str = "tillroll", **conf: str) -> SparkSession:
    """Create or get a session with :func:`recommended_conf` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = recommended_conf()
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Taken from ``spark.checkpoint.dir``, or from the folder set with
    ``SparkContext.setCheckpointDir``. Raises when neither is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            # setCheckpointDir adds a random subfolder; keep the parent.
            root = root.rstrip("/").rsplit("/", 1)[0]
    if not root:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir to a location all executors can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for this application's outputs under the shared root.

    Paths are ``<root>/tillroll/<application id>/<parts...>``.
    """
    app = spark.sparkContext.applicationId
    return "/".join([shared_root(spark), "tillroll", app, *parts])


def kept_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared root that later applications find again."""
    return "/".join([shared_root(spark), "tillroll", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under :func:`work_dir`, for one run of a job."""
    return work_dir(spark, *parts, uuid.uuid4().hex[:12])


def dataset_key(path: str) -> str:
    """A short stable key for an input folder, used to keep saved models of
    different inputs apart."""
    norm = os.path.normpath(path)
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:12]
