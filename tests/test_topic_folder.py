"""Stream jobs over a topic whose table is a folder of several files."""

import datetime

import pytest
from pyspark.sql import functions as F

from tillroll.plans import ingest as jobs
from tillroll.plans import payment, revenue
from tillroll.schema import wire_schema
from tillroll.sources.topic import publish

NEW_YEAR, NEXT_DAY = datetime.date(2024, 1, 1), datetime.date(2024, 1, 2)


def _tables(spark, folder, messages):
    """One stored sale of 10 on the first day, and sales of 1, 2, 3 ... on the
    next, as the history and as messages in two files. All are made up for the test."""
    number = F.col("id")
    values = {
        "Transaction_ID": number,
        "Total_Amount": number,
        "Date": F.lit("1/2/2024"),
        "Age": number % 2 + 30,
        "Gender": F.lit("Female"),
        "Product_Category": F.lit("Toys"),
        "Payment_Method": F.when(number > 4, "Cash").otherwise("PayPal"),
    }
    fields = [values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in wire_schema().fields]
    sales = spark.range(1, 9).select(*fields)
    sales.write.parquet(f"{folder}/txn_history.parquet")
    stored = sales.limit(1).withColumn("Total_Amount", F.lit("10")).withColumn("Date", F.lit("1/1/2024"))
    stored.withColumn("_id", F.lit("6592008000000000000000aa")).write.parquet(f"{folder}/txn_store.parquet")
    publish(sales.limit(messages).repartition(2), f"{folder}/txn_messages.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return _tables(spark, tmp_path_factory.mktemp("shop"), 8)


@pytest.fixture(scope="module")
def quiet_shop(spark, tmp_path_factory):
    return _tables(spark, tmp_path_factory.mktemp("quiet"), 0)


def test_daily_sales_after_ingest(spark, shop, quiet_shop):
    assert [tuple(r) for r in jobs.ingest_then_daily_sales(spark, shop).collect()] == [(NEW_YEAR, 10.0), (NEXT_DAY, 36.0)]
    assert [tuple(r) for r in jobs.ingest_then_daily_sales(spark, quiet_shop).collect()] == [(NEW_YEAR, 10.0)]


def test_dashboard_after_ingest(spark, shop, quiet_shop):
    def daily(folder):
        return {r.item: r.value for r in jobs.ingest_then_dashboard(spark, folder).where("report = 'daily_sales'").collect()}

    assert daily(shop) == {"2024-01-01": 10.0, "2024-01-02": 36.0}
    assert daily(quiet_shop) == {"2024-01-01": 10.0}


def test_latest_transactions_after_ingest(spark, shop, quiet_shop):
    latest = jobs.ingest_then_latest_transactions(spark, shop).orderBy("position").collect()
    assert sorted(r.Transaction_ID for r in latest[:8]) == list(range(1, 9))
    assert [r.document_id for r in latest[8:]] == ["6592008000000000000000aa"]
    assert [r.document_id for r in jobs.ingest_then_latest_transactions(spark, quiet_shop).collect()] == ["6592008000000000000000aa"]


def test_ingest_stores_every_message(spark, shop):
    stored = jobs.ingest_topic_to_store(spark, shop).collect()
    assert sorted((r.Transaction_ID, r.Total_Amount) for r in stored) == [(n, float(n)) for n in range(1, 9)]


def test_live_feed_shows_the_messages(spark, shop):
    assert sorted(r.Transaction_ID for r in jobs.live_feed_from_stream(spark, shop).collect()) == list(range(1, 9))


def test_topic_is_read_unchanged(spark, shop):
    read, written = jobs.read_topic_from_earliest(spark, shop), spark.read.parquet(f"{shop}/txn_messages.parquet")
    assert read.count() == 8 and read.exceptAll(written).count() == 0


def test_live_results_cover_every_message(spark, shop):
    assert [tuple(r) for r in jobs.stream_daily_sales(spark, shop).collect()] == [(NEXT_DAY, 36.0)]
    assert jobs.publish_stream_to_topic(spark, shop).count() == 8


def test_predictions_are_attached_to_every_message(spark, shop):
    table = spark.createDataFrame([(30.0, "Female", "Toys", 5)], "Age double, Gender string, Product_Category string, prediction long")
    found = jobs.attach_to_stream(spark, shop, table).collect()
    assert sorted((r.Transaction_ID, r.prediction) for r in found) == [(n, None if n % 2 else 5) for n in range(1, 9)]


def test_payment_method_of_every_message(spark, shop):
    found = payment.score_stream_payment_method(spark, shop).collect()
    assert len(found) == 8 and {r.predicted for r in found} <= {"Cash", "PayPal"}


def test_revenue_of_every_message(spark, shop):
    found = revenue.score_stream_revenue(spark, shop).collect()
    assert len(found) == 8 and all(1 <= r.prediction <= 8 for r in found)
