"""Starting and finishing streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply a trigger given as keyword arguments of ``DataStreamWriter.trigger``
    (``{"availableNow": True}``, ``{"processingTime": "10 seconds"}``); ``None``
    keeps Spark's default (micro-batches back to back)."""
    return writer.trigger(**trigger) if trigger else writer


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait until a query has processed everything available, then stop it.
    An ``availableNow`` query stops by itself."""
    query.processAllAvailable()
    query.stop()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query


def run_all_until_caught_up(queries: list[StreamingQuery]) -> None:
    """:func:`run_until_caught_up` for several queries; if one fails, all stop."""
    try:
        for query in queries:
            run_until_caught_up(query)
    finally:
        for query in queries:
            query.stop()


def append_to_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    format: str = "parquet",
    trigger: dict | None = None,
    partition_by: tuple[str, ...] = (),
    **options: str,
) -> StreamingQuery:
    """Append a stream to a file table, exactly once per row."""
    writer = (
        stream.writeStream.format(format)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .options(**options)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return with_trigger(writer, trigger).start(path)
