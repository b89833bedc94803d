"""Live reports kept up to date on the stream.

Both write through ``foreachBatch``: each batch writes the whole current result
as a new version numbered by the batch (see :mod:`tillroll.sources.versions`).
Readers open the newest version only, and a batch replayed after a failure
writes the same result again. The state they keep is bounded: one running total
per calendar day, and the latest ``n`` feed rows. A running query keeps its
last few versions and removes older ones of its own, so the folder stays small
however many batches pass. Versions of an earlier run are left in place.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.parsing import money_sum, parse_sale_day
from tillroll.schema import FEED_FIELDS
from tillroll.sources.versions import Version, mark_complete, new_version, newest_version, remove_version
from tillroll.streaming.runner import with_trigger

ROWS = "rows"


# Versions that a running query keeps. A reader has until as many further batches
# are written to finish with the one it opened.
KEPT_VERSIONS = 10


def _version_writer(path: str, kept: int) -> Callable[[DataFrame, int], None]:
    """Writes a batch's result as its version, then removes the oldest of those
    that this writer has written, beyond ``kept``."""
    written: deque[Version] = deque()

    def write(rows: DataFrame, batch_id: int) -> None:
        version = new_version(path, batch_id)
        rows.write.parquet(f"{version.path}/{ROWS}")
        mark_complete(rows.sparkSession, version)
        written.append(version)
        while len(written) > kept:
            remove_version(rows.sparkSession, written.popleft())

    return write


def daily_totals(decoded: DataFrame) -> DataFrame:
    """Running sales per sale day of a decoded stream.

    No watermark: a message whose sale day is long past still updates its day,
    and the state is one exact total per calendar day present.
    """
    days = decoded.select(parse_sale_day("Date").alias("Date"), "Total_Amount")
    return days.where(F.col("Date").isNotNull()).groupBy("Date").agg(money_sum("Total_Amount").alias("Total_Amount"))


def write_daily_totals(
    decoded: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, kept: int = KEPT_VERSIONS
) -> StreamingQuery:
    """Keep :func:`daily_totals` in ``path``: each batch writes the whole
    table of days (complete mode; one row per calendar day present, a bounded
    size) as its own version, so a reader needs only the latest one. The last
    ``kept`` versions stay."""
    write_version = _version_writer(path, kept)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.coalesce(1), batch_id)

    writer = (
        daily_totals(decoded)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    return with_trigger(writer, trigger).start()


def _newest(spark: SparkSession, path: str, empty_schema: str | None = None) -> DataFrame:
    version = newest_version(spark, path)
    if version:
        return spark.read.parquet(f"{version.path}/{ROWS}")
    if empty_schema is None:
        raise FileNotFoundError(f"no batch has been written to {path}")
    # No batch has run yet (nothing arrived): an empty result.
    return spark.createDataFrame([], empty_schema)


def read_daily_totals(spark: SparkSession, path: str) -> DataFrame:
    """The current daily totals (the latest batch's table), day ascending;
    empty when no batch has run yet."""
    return _newest(spark, path, "Date date, Total_Amount double").orderBy("Date")


def write_latest(
    decoded: DataFrame,
    path: str,
    checkpoint: str,
    n: int = 20,
    order_by: tuple[str, ...] = ("timestamp", "partition", "offset"),
    cols: tuple[str, ...] = FEED_FIELDS,
    trigger: dict | None = None,
    kept: int = KEPT_VERSIONS,
) -> StreamingQuery:
    """Keep the ``n`` latest-arrived rows of a stream in ``path``.

    Each batch takes its own top ``n`` (a per-task top-k, no full sort), merges
    it with the previous batch's ``n`` rows and writes the merged ``n`` rows
    as its version; the state carried between batches is ``n`` rows. The last
    ``kept`` versions stay.
    """
    write_version = _version_writer(path, kept)
    keep = list(order_by) + list(cols)
    ordering = [F.desc(c) for c in order_by]

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        top = batch.select(*keep).orderBy(*ordering).limit(n)
        before = newest_version(session, path, below=batch_id)
        if before:
            # The feed as of the last batch: at most n rows.
            top = top.unionByName(session.read.parquet(f"{before.path}/{ROWS}").select(*keep))
        write_version(top.orderBy(*ordering).limit(n), batch_id)

    writer = decoded.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return with_trigger(writer, trigger).start()


def read_latest(
    spark: SparkSession,
    path: str,
    n: int = 20,
    order_by: tuple[str, ...] = ("timestamp", "partition", "offset"),
    empty_schema: str | None = None,
) -> DataFrame:
    """The current feed: the rows of the latest batch, newest first. With
    ``empty_schema``, an empty feed of that schema when no batch has run."""
    return _newest(spark, path, empty_schema).orderBy(*[F.desc(c) for c in order_by]).limit(n)
