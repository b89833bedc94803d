"""Topic and stream jobs over the transaction topic (``txn_messages``).

The topic is read as a stream from its earliest offsets; in ``tables_dir`` it
is the Parquet table ``txn_messages.parquet``, one file or a folder of files,
with Kafka's columns. Outputs (stores, topics, checkpoints) go to new folders
under the shared folder, and each job returns what its sink holds once the
stream has caught up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.formatting import iso_text
from tillroll.functions.parsing import SALE_MONTH, parse_sale_day, sale_month
from tillroll.operators import reports as ops
from tillroll.operators.joins import attach_predictions, one_per_key
from tillroll.operators.partitioning import spread, spread_stream
from tillroll.plans.reports import STORE_SQL, store_documents
from tillroll.plans.sql import MESSAGES_SQL, MONEY_SUM_SQL, SALE_DAY_SQL
from tillroll.schema import FEED_FIELDS, FIELD_NAMES
from tillroll.session import fresh_dir
from tillroll.sources.store import normalise_store, read_store_parts, seed_store, stream_part
from tillroll.sources.tables import read_table, stored, table_path
from tillroll.sources.topic import read_messages
from tillroll.streaming import live
from tillroll.streaming.ingest import ARRIVAL_KEY, decode_messages as decode, ingest, publish_stream, stored_rows
from tillroll.streaming.runner import append_to_files, run_all_until_caught_up, run_until_caught_up
from tillroll.streaming.scoring import score_stream

MESSAGES = "txn_messages"
CATCH_UP = {"availableNow": True}


def message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction topic as a stream, from the earliest offsets, spread
    over the cores when its files give fewer partitions than that."""
    topic = table_path(tables_dir, MESSAGES)
    return spread_stream(read_messages(spark, topic), read_messages(spark, topic, stream=False))


def read_topic_from_earliest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the topic, once, with its six source columns."""
    out = fresh_dir(spark, "topic_copy")
    q = append_to_files(message_stream(spark, tables_dir), f"{out}/data", f"{out}/checkpoint", trigger=CATCH_UP)
    run_until_caught_up(q)
    return spark.read.parquet(f"{out}/data")


READ_TOPIC_FROM_EARLIEST_SQL = 'SELECT "key", "value", topic, "partition", "offset", "timestamp" FROM txn_messages'


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message decoded into the 30 typed fields, with its position."""
    return decode(spread(read_table(spark, tables_dir, MESSAGES)), keep=("partition", "offset"))


DECODE_MESSAGES_SQL = "SELECT * EXCLUDE (\"timestamp\") FROM (" + MESSAGES_SQL + ")"


def ingest_to_store(spark: SparkSession, messages: DataFrame, store: str) -> DataFrame:
    """Run the ingest stream into ``<store>/data`` until caught up and return
    the stored rows."""
    q = ingest(messages, f"{store}/data", f"{store}/checkpoint", trigger=CATCH_UP)
    run_until_caught_up(q)
    return spark.read.parquet(f"{store}/data")


def ingest_topic_to_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into a new store and return the stored rows."""
    store = fresh_dir(spark, "store")
    return ingest_to_store(spark, message_stream(spark, tables_dir), store).select(*ARRIVAL_KEY, *FIELD_NAMES)


INGEST_TOPIC_TO_STORE_SQL = MESSAGES_SQL


def publish_stream_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the decoded topic back out to an output topic as JSON values."""
    out = fresh_dir(spark, "topic_out")
    decoded = decode(message_stream(spark, tables_dir), keep=())
    q = publish_stream(decoded, f"{out}/data", f"{out}/checkpoint", format="json", trigger=CATCH_UP)
    run_until_caught_up(q)
    return spark.read.schema("value string").json(f"{out}/data")


def combined_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start a store with the stored documents, append the topic to it with the
    ingest stream, and read the whole store."""
    store = fresh_dir(spark, "store")
    seed_store(store_documents(spark, tables_dir), store)
    messages, by_month = message_stream(spark, tables_dir), (SALE_MONTH,)
    run_until_caught_up(ingest(messages, stream_part(store), f"{store}/checkpoint", trigger=CATCH_UP, partition_by=by_month))
    return read_store_parts(spark, store, stored_rows(messages, by_month).schema)


def ingest_then_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the topic into the store, then report daily sales over all of it."""
    return ops.daily_sales(normalise_store(combined_store(spark, tables_dir)))


INGEST_THEN_DAILY_SALES_SQL = (
    "WITH s AS (SELECT sale_day, Total_Amount FROM (" + STORE_SQL + ") UNION ALL\n"
    "SELECT " + SALE_DAY_SQL.format(c='"Date"') + " AS sale_day, Total_Amount FROM (" + MESSAGES_SQL + "))\n"
    'SELECT sale_day AS "Date", ' + MONEY_SUM_SQL.format(c="Total_Amount") + " AS Total_Amount\n"
    "FROM s WHERE sale_day IS NOT NULL GROUP BY sale_day ORDER BY sale_day"
)


def document_second(document_id: str) -> Column:
    """The second since 1970 at which a stored document arrived, which the first
    8 hex digits of its id give; null for other ids."""
    head = F.substring(document_id, 1, 8)
    return F.when(head.rlike(r"^[0-9a-fA-F]{8}\z"), F.conv(head, 16, 10).cast("long"))


def document_arrival(document_id: str) -> Column:
    """When a stored document arrived; null for other ids."""
    return F.timestamp_seconds(document_second(document_id))


def decoded_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message decoded, with its position and send time."""
    return decode(spread(read_table(spark, tables_dir, MESSAGES)))


def ingest_then_latest_transactions(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Ingest the topic into the store, then show its ``n`` latest arrivals.

    Arrivals compare by second; within one, messages come before documents."""
    rows = combined_store(spark, tables_dir)
    message = F.col("timestamp").isNotNull()
    second = F.coalesce(F.unix_seconds("timestamp"), document_second("_id"), F.lit(-1))
    document = F.when(~message, F.col("_id"))
    keyed = rows.select(second.alias("second"), document.alias("document_id"), *ARRIVAL_KEY, *FEED_FIELDS)
    order = [F.desc("second"), F.desc("timestamp"), F.desc("partition"), F.desc("offset"), F.desc("document_id")]
    latest = keyed.orderBy(*order).limit(n)
    return latest.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "document_id", "partition", "offset", *FEED_FIELDS
    )


INGEST_THEN_LATEST_TRANSACTIONS_SQL = (
    "WITH s AS (SELECT CASE WHEN regexp_full_match(left(_id, 8), '[0-9a-fA-F]{8}') THEN ('0x' || left(_id, 8))::BIGINT ELSE -1 END AS second,\n"
    '  _id AS document_id, NULL::TIMESTAMPTZ AS "timestamp", NULL::INTEGER AS "partition", NULL::BIGINT AS "offset", '
    + ", ".join(FEED_FIELDS) + " FROM (" + STORE_SQL + ")\nUNION ALL\n"
    'SELECT CAST(floor(epoch("timestamp")) AS BIGINT), NULL, "timestamp", "partition", "offset", '
    + ", ".join(FEED_FIELDS) + " FROM (" + MESSAGES_SQL + ")),\n"
    'r AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY second DESC, "timestamp" DESC NULLS LAST, "partition" DESC NULLS LAST, '
    '"offset" DESC NULLS LAST, document_id DESC) AS INTEGER) AS position, * FROM s)\n'
    'SELECT * EXCLUDE (second, "timestamp") FROM r WHERE position <= 20'
)


def _lines(report: DataFrame, name: str, item: Column, value: str) -> DataFrame:
    return report.select(F.lit(name).alias("report"), item.alias("item"), F.col(value).cast("double").alias("value"))


def ingest_then_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the topic into the store, then refresh the five dashboard reports
    over all of it: one row per report line."""
    rows = normalise_store(combined_store(spark, tables_dir))
    day, customer = iso_text("Date"), F.concat(F.col("Customer_ID").cast("string"), F.lit(" "), F.col("Name"))
    reports = [
        _lines(ops.daily_sales(rows), "daily_sales", day, "Total_Amount"),
        _lines(ops.avg_order_value(rows), "avg_order_value", day, "Avg_Order_Value"),
        _lines(ops.product_popularity(rows), "product_popularity", F.col("product"), "total_sales"),
        _lines(ops.top_customers(rows, n=10), "top_customers", customer, "Total_Amount"),
        _lines(ops.order_status_distribution(rows), "order_status_distribution", F.col("Order_Status"), "Count"),
    ]
    return reduce(DataFrame.unionByName, reports)


_COMBINED = (
    "WITH s AS (SELECT * EXCLUDE (_id) FROM (" + STORE_SQL + ") UNION ALL BY NAME\n"
    "SELECT * EXCLUDE (\"partition\", \"offset\", \"timestamp\"), " + SALE_DAY_SQL.format(c='"Date"') + " AS sale_day FROM (" + MESSAGES_SQL + "))\n"
)
_TOTAL = MONEY_SUM_SQL.format(c="Total_Amount")

INGEST_THEN_DASHBOARD_SQL = (
    _COMBINED
    + "SELECT 'daily_sales' AS report, strftime(sale_day, '%Y-%m-%d') AS item, " + _TOTAL + " AS value\n"
    "FROM s WHERE sale_day IS NOT NULL GROUP BY sale_day\nUNION ALL\n"
    "SELECT 'avg_order_value', strftime(sale_day, '%Y-%m-%d'), " + _TOTAL + " / NULLIF(COUNT(Total_Amount), 0)\n"
    "FROM s WHERE sale_day IS NOT NULL GROUP BY sale_day\nUNION ALL\n"
    "SELECT 'product_popularity', Product_Type, " + _TOTAL + "\nFROM s WHERE Product_Type IS NOT NULL GROUP BY Product_Type\nUNION ALL\n"
    "(SELECT 'top_customers', Customer_ID || ' ' || Name, " + _TOTAL + " AS total\n"
    "FROM s WHERE Customer_ID IS NOT NULL AND Name IS NOT NULL GROUP BY Customer_ID, Name ORDER BY total DESC, Customer_ID, Name LIMIT 10)\n"
    "UNION ALL\nSELECT 'order_status_distribution', Order_Status, COUNT(*)::DOUBLE FROM s WHERE Order_Status IS NOT NULL GROUP BY Order_Status"
)


def build_clean_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge stored documents and messages into one store without replays.

    Records that agree in all fields are one sale, with its number of ``copies``
    and first arrival. Records without any field are written to a quarantine
    with their place of origin instead. The store is laid out by sale month."""
    documents = store_documents(spark, tables_dir).select(
        *FIELD_NAMES, document_arrival("_id").alias("arrived"), F.col("_id").alias("document_id"), *_nulls("partition int", "offset long")
    )
    messages = decoded_messages(spark, tables_dir).select(
        *FIELD_NAMES, F.col("timestamp").alias("arrived"), *_nulls("document_id string"), "partition", "offset"
    )
    records = documents.unionByName(messages)
    empty = F.coalesce(*[F.col(f).cast("string") for f in FIELD_NAMES]).isNull()
    store = fresh_dir(spark, "clean_store")
    records.where(empty).select("document_id", "partition", "offset", "arrived").write.parquet(f"{store}/quarantine")
    sales = records.where(~empty).groupBy(*FIELD_NAMES).agg(F.min("arrived").alias("first_arrived"), F.count("*").alias("copies"))
    dated = sales.withColumn("sale_day", parse_sale_day("Date")).withColumn(SALE_MONTH, sale_month("sale_day"))
    dated.write.partitionBy(SALE_MONTH).parquet(f"{store}/sales")
    return spark.read.parquet(f"{store}/sales").select(*FIELD_NAMES, "sale_day", "first_arrived", "copies")


def _nulls(*fields: str) -> list[Column]:
    return [F.lit(None).cast(kind).alias(name) for name, kind in map(str.split, fields)]


BUILD_CLEAN_STORE_SQL = (
    "WITH d AS (" + STORE_SQL + "), m AS (" + MESSAGES_SQL + "),\n"
    "s AS (SELECT " + ", ".join(f'"{f}"' for f in FIELD_NAMES) + ",\n"
    "  CASE WHEN regexp_full_match(left(_id, 8), '[0-9a-fA-F]{8}') THEN to_timestamp(('0x' || left(_id, 8))::BIGINT) END AS arrived FROM d\n"
    "UNION ALL SELECT " + ", ".join(f'"{f}"' for f in FIELD_NAMES) + ', "timestamp" FROM m)\n'
    "SELECT " + ", ".join(f'"{f}"' for f in FIELD_NAMES) + ",\n  " + SALE_DAY_SQL.format(c='"Date"') + " AS sale_day,\n"
    "  MIN(arrived) AS first_arrived, COUNT(*) AS copies FROM s\n"
    "WHERE COALESCE(" + ", ".join(f'"{f}"::VARCHAR' for f in FIELD_NAMES) + ") IS NOT NULL\n"
    "GROUP BY " + ", ".join(f'"{f}"' for f in FIELD_NAMES)
)


def attach_to_stream(spark: SparkSession, tables_dir: str, predictions: DataFrame) -> DataFrame:
    """Every arriving message with the prediction of its age, gender and product
    category, delivered to a store sink and a JSON topic sink; returns the
    store sink's rows. ``predictions`` are checked and written once, and each
    batch joins the written table."""
    out = fresh_dir(spark, "scored_by_key")
    table = stored(one_per_key(predictions), "predictions")
    queries = score_stream(
        decode(message_stream(spark, tables_dir), keep=("partition", "offset")),
        lambda rows: attach_predictions(rows, table, checked=True),
        ("partition", "offset", *FIELD_NAMES, "prediction"),
        store=(f"{out}/store", f"{out}/store_checkpoint"),
        topic=(f"{out}/topic", f"{out}/topic_checkpoint"),
        trigger=CATCH_UP,
    )
    run_all_until_caught_up(queries)
    return spark.read.parquet(f"{out}/store")


def stream_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales maintained on the stream itself."""
    out = fresh_dir(spark, "live_daily_sales")
    decoded = decode(message_stream(spark, tables_dir), keep=(), fields=("Date", "Total_Amount"))
    q = live.write_daily_totals(decoded, f"{out}/data", f"{out}/checkpoint", trigger=CATCH_UP)
    run_until_caught_up(q)
    return live.read_daily_totals(spark, f"{out}/data")


STREAM_DAILY_SALES_SQL = (
    "WITH s AS (SELECT " + SALE_DAY_SQL.format(c='"Date"') + " AS sale_day, Total_Amount FROM (" + MESSAGES_SQL + "))\n"
    'SELECT sale_day AS "Date", ' + MONEY_SUM_SQL.format(c="Total_Amount") + " AS Total_Amount\n"
    "FROM s WHERE sale_day IS NOT NULL GROUP BY sale_day ORDER BY sale_day"
)


def live_feed_from_stream(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The twenty latest-arriving messages with the feed columns."""
    out = fresh_dir(spark, "live_feed")
    decoded = decode(message_stream(spark, tables_dir))
    q = live.write_latest(decoded, f"{out}/data", f"{out}/checkpoint", n=n, trigger=CATCH_UP)
    run_until_caught_up(q)
    return live.read_latest(spark, f"{out}/data", n=n).select(*ARRIVAL_KEY, *FEED_FIELDS)


LIVE_FEED_FROM_STREAM_SQL = (
    'SELECT "partition", "offset", "timestamp", ' + ", ".join(FEED_FIELDS) + " FROM (" + MESSAGES_SQL + ")\n"
    'ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC LIMIT 20'
)


# Jobs of this module, by name.
JOBS = (
    "read_topic_from_earliest",
    "decode_messages",
    "ingest_topic_to_store",
    "publish_stream_to_topic",
    "ingest_then_daily_sales",
    "ingest_then_dashboard",
    "ingest_then_latest_transactions",
    "build_clean_store",
    "stream_daily_sales",
    "live_feed_from_stream",
)
