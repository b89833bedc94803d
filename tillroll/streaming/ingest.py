"""Continuous ingest: topic messages to the transaction store.

The job is stateless (decode and project), so each micro-batch is a single
map stage with no shuffle; throughput scales with topic partitions and input
files. The store keeps the arrival key ``(partition, offset, timestamp)`` of
every message for ordering, and nothing is dropped or deduplicated: a bad
message is stored as a row of nulls and a replay as another row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.json_codec import decode_value, encode_row
from tillroll.functions.parsing import SALE_MONTH, parse_sale_day, sale_month
from tillroll.operators.cleaning import normalise_record
from tillroll.schema import FIELD_NAMES, wire_schema
from tillroll.streaming.runner import append_to_files, with_trigger

ARRIVAL_KEY: tuple[str, ...] = ("partition", "offset", "timestamp")


def decode_messages(
    messages: DataFrame, keep: tuple[str, ...] = ARRIVAL_KEY, fields: tuple[str, ...] = FIELD_NAMES
) -> DataFrame:
    """Messages (batch or stream) to normalised records, one row per message,
    after the ``keep`` columns. Only ``fields`` are decoded; others are null."""
    schema = T.StructType([f for f in wire_schema().fields if f.name in fields])
    # Exploding a single element keeps later filters above the decoding, which
    # would otherwise run again for each field that a filter tests.
    parsed = messages.select(*keep, F.explode(F.array(decode_value("value", schema))).alias("_m"))
    flat = parsed.select(*keep, *[F.col("_m").getField(f).alias(f) for f in schema.names])
    return normalise_record(flat, keep=keep)


def arrival_id() -> Column:
    """A message's document id: 8 hex digits of its arrival second, then its
    partition (4) and offset (12), so a greater id arrived later."""
    second = F.unix_seconds("timestamp")
    return F.lower(F.concat(*[F.lpad(F.hex(c), n, "0") for c, n in ((second, 8), (F.col("partition"), 4), (F.col("offset"), 12))]))


def stored_rows(messages: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Messages as :func:`ingest` appends them to a store."""
    rows = decode_messages(messages).withColumn("_id", arrival_id())
    if SALE_MONTH in partition_by:
        rows = rows.withColumn(SALE_MONTH, sale_month(parse_sale_day("Date")))
    return rows


def ingest(
    messages: DataFrame,
    store_path: str,
    checkpoint: str,
    format: str = "parquet",
    trigger: dict | None = None,
    partition_by: tuple[str, ...] = (),
    **options: str,
) -> StreamingQuery:
    """Decode a message stream and append it to the store at ``store_path``.

    Each row gets an ``_id`` like the store's other documents, so every report
    reads both alike. Restarting with the same ``checkpoint`` resumes after the last committed
    batch; with the file sink every message lands exactly once.

    ``partition_by`` lays the store out in folders; ``sale_month`` (the sale
    day's ``yyyy-MM``, null when the date is bad) is derived on the fly, and
    lets date-range reports over the store read only the months in range.
    """
    rows = stored_rows(messages, partition_by)
    return append_to_files(rows, store_path, checkpoint, format, trigger, partition_by, **options)


def publish_stream(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    format: str = "json",
    trigger: dict | None = None,
    fields: tuple[str, ...] | None = None,
    **options: str,
) -> StreamingQuery:
    """Write a stream to an output topic as JSON messages (``value`` column).

    ``format="kafka"`` writes to a broker (pass ``topic`` and the connector
    options); a file format writes the values to ``path``. The query has its
    own checkpoint, separate from any other sink of the same stream.
    """
    cols = fields if fields is not None else tuple(stream.columns)
    values = stream.select(encode_row(*cols).alias("value"))
    writer = values.writeStream.format(format).outputMode("append").option("checkpointLocation", checkpoint)
    writer = with_trigger(writer.options(**options), trigger)
    return writer.start() if format == "kafka" else writer.start(path)
