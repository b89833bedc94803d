"""The transaction topic: unkeyed JSON messages.

A topic is read through any streaming source that yields Kafka's columns
(``key, value, topic, partition, offset, timestamp``): ``format="kafka"`` with
the connector on the classpath, or a folder of Parquet files holding those
columns (the offline stand-in used in tests and replays).
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.json_codec import encode_row
from tillroll.schema import FIELD_NAMES
from tillroll.sources.versions import file_system

DEFAULT_TOPIC = "retail_txn"

# A file stream skips files this much older than the newest one it has seen. A
# file can arrive late with an old date, so none is ever too old.
ANY_AGE = "36500d"


def topic_schema() -> T.StructType:
    """Columns of a topic source, as Spark's Kafka source gives them."""
    return T.StructType(
        [
            T.StructField("key", T.BinaryType(), True),
            T.StructField("value", T.BinaryType(), True),
            T.StructField("topic", T.StringType(), True),
            T.StructField("partition", T.IntegerType(), True),
            T.StructField("offset", T.LongType(), True),
            T.StructField("timestamp", T.TimestampType(), True),
        ]
    )


def _is_file(spark: SparkSession, path: str) -> bool:
    files, place = file_system(spark, path)
    return files.isFile(place)


def read_messages(
    spark: SparkSession,
    path: str | None = None,
    format: str = "parquet",
    stream: bool = True,
    **options: str,
) -> DataFrame:
    """Subscribe to a topic from its earliest offsets.

    For ``format="kafka"`` pass the connector options (``kafka.bootstrap.servers``,
    ``subscribe``); ``startingOffsets`` defaults to ``earliest``. For a file
    format, ``path`` is the folder of message files and every file present is
    read from the start (``pathGlobFilter`` selects files within it), or it is
    a single file.
    """
    if format == "kafka":
        opts = {"startingOffsets": "earliest", **options}
        if not stream:
            opts.setdefault("endingOffsets", "latest")
        reader = spark.readStream if stream else spark.read
        return reader.format("kafka").options(**opts).load()
    if stream:
        if path and _is_file(spark, path):
            # A stream follows folders only, so the file is picked out of its own.
            path, options["pathGlobFilter"] = posixpath.dirname(path) or ".", posixpath.basename(path)
        return spark.readStream.format(format).schema(topic_schema()).options(**{"maxFileAge": ANY_AGE, **options}).load(path)
    return spark.read.format(format).schema(topic_schema()).options(**options).load(path)


def to_messages(df: DataFrame, topic: str = DEFAULT_TOPIC, fields: tuple[str, ...] = FIELD_NAMES) -> DataFrame:
    """One unkeyed message per row: ``(key, value, topic)``, the value being the
    row's fields as a UTF-8 JSON object."""
    return df.select(
        F.lit(None).cast("binary").alias("key"),
        encode_row(*fields).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )


def _unused_partition(spark: SparkSession, path: str, format: str) -> int:
    """The first partition number that the topic folder has no messages of."""
    try:
        last = spark.read.format(format).schema(topic_schema()).load(path).agg(F.max("partition")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    return 0 if last is None else last + 1


def publish(
    df: DataFrame,
    path: str | None = None,
    topic: str = DEFAULT_TOPIC,
    format: str = "parquet",
    fields: tuple[str, ...] = FIELD_NAMES,
    **options: str,
) -> None:
    """Publish every row of ``df`` as one message (repeats included).

    With ``format="kafka"`` the broker assigns partitions and offsets. With a
    file format the messages are appended to the ``path`` folder in the topic
    columns: each write task acts as one new partition, numbering its messages
    upwards, and the publish time is the timestamp. One publisher at a time
    writes to a folder.
    """
    messages = to_messages(df, topic, fields)
    if format == "kafka":
        messages.write.format("kafka").options(**options).save()
        return
    first = _unused_partition(df.sparkSession, path, format)
    position = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    (
        messages.select(
            "key",
            "value",
            "topic",
            (F.spark_partition_id() + first).alias("partition"),
            position.alias("offset"),
            F.current_timestamp().alias("timestamp"),
        )
        .write.mode("append")
        .format(format)
        .options(**options)
        .save(path)
    )
