import datetime as dt

import pytest

from tillroll.operators import reports as ops
from tillroll.plans import reports
from tillroll.sources.store import normalise_store

from tests.sqlcheck import assert_same

D = dt.date

# Hand-worked store rows, made up for the test: amounts and dates as text,
# None is a missing cell.
ROWS = [
    ("1", 1.0, "Ann", "1/5/2023", "100.50", "Tea", "Shipped"),
    ("2", 1.0, "Ann", "01/05/2023", "49.50", "Lamp", "Shipped"),
    ("3", 2.0, "Bo", "1/6/2023", "150.00", "Tea", "Pending"),
    ("4", 2.0, "Bob", "1/6/2023", "abc", "Tea", "Pending"),
    ("5", 3.0, None, "1/7/2023", "20.00", "Lamp", None),
    ("6", None, "Cy", "2/30/2023", "70.00", "Desk", "Delivered"),
    ("7", 4.0, "Di", "1/8/2023", None, "Rug", "Shipped"),
    ("8", 4.0, "Di", "1/7/2023", "-5.00", None, "Delivered"),
    ("9", 1.0, "Ann", "1/6/2023", "NaN", "Tea", "Shipped"),
]


@pytest.fixture(scope="module")
def docs(spark):
    raw = spark.createDataFrame(
        ROWS, "_id string, Customer_ID double, Name string, Date string, Total_Amount string, Product_Type string, Order_Status string"
    )
    return normalise_store(raw)


def pairs(df):
    return [tuple(r) for r in df.collect()]


def test_daily_sales(docs):
    assert pairs(ops.daily_sales(docs)) == [(D(2023, 1, 5), 150.0), (D(2023, 1, 6), 150.0), (D(2023, 1, 7), 15.0), (D(2023, 1, 8), 0.0)]
    assert pairs(ops.daily_sales(docs, start="2023-01-06")) == pairs(ops.daily_sales(docs))
    assert pairs(ops.daily_sales(docs, "2023-01-06", "2023-01-07")) == [(D(2023, 1, 6), 150.0), (D(2023, 1, 7), 15.0)]
    assert pairs(ops.daily_sales(docs, product_type="Tea")) == [(D(2023, 1, 5), 100.5), (D(2023, 1, 6), 150.0)]
    assert pairs(ops.daily_sales(docs, product_type="tea")) == []
    assert pairs(ops.daily_sales(docs, "2023-01-06", "2023-13-01")) == []


def test_product_popularity(docs):
    assert pairs(ops.product_popularity(docs)) == [("Tea", 250.5), ("Desk", 70.0), ("Lamp", 69.5), ("Rug", 0.0)]
    assert pairs(ops.product_popularity(docs, "2023-01-01", "2023-12-31")) == [("Tea", 250.5), ("Lamp", 69.5), ("Rug", 0.0)]


def test_top_customers_and_status(docs):
    assert pairs(ops.top_customers(docs)) == [(1, "Ann", 150.0), (2, "Bo", 150.0), (2, "Bob", 0.0), (4, "Di", -5.0)]
    assert pairs(ops.top_customers(docs, n=1)) == [(1, "Ann", 150.0)]
    assert pairs(ops.order_status_distribution(docs)) == [("Shipped", 4), ("Delivered", 2), ("Pending", 2)]


def test_avg_order_value_and_latest(docs):
    assert pairs(ops.avg_order_value(docs)) == [(D(2023, 1, 5), 75.0), (D(2023, 1, 6), 150.0), (D(2023, 1, 7), 7.5), (D(2023, 1, 8), None)]
    assert [r._id for r in ops.latest(docs, n=3).collect()] == ["9", "8", "7"]


def test_empty_store_keeps_schema(docs):
    empty = docs.limit(0)
    out = ops.daily_sales(empty)
    assert out.count() == 0 and out.columns == ["Date", "Total_Amount"]


JOBS = [
    ("read_store_normalised", False),
    ("daily_sales", True),
    ("daily_sales_in_range", True),
    ("daily_sales_for_product_type", True),
    ("daily_sales_for_category", True),
    ("product_popularity", True),
    ("product_popularity_in_range", True),
    ("top_customers", True),
    ("avg_order_value", True),
    ("order_status_distribution", True),
    ("latest_transactions", True),
    ("parse_sale_dates", False),
    ("parse_amounts", False),
    ("filter_date_range", False),
    ("filter_product_type", False),
    ("format_report_values", True),
    ("export_report_json", False),
]


@pytest.mark.parametrize("name,ordered", JOBS)
def test_report_jobs_match_sql(spark, sf001, name, ordered):
    df = getattr(reports, name)(spark, sf001)
    assert_same(df, sf001, getattr(reports, name.upper() + "_SQL"), ordered=ordered)


@pytest.mark.parametrize("name,ordered", JOBS)
def test_report_jobs_on_odd_tables(spark, odd, name, ordered):
    df = getattr(reports, name)(spark, odd)
    assert_same(df, odd, getattr(reports, name.upper() + "_SQL"), ordered=ordered)


def test_encode_round_trips(spark, sf001):
    from pyspark.sql import functions as F

    from tillroll.schema import FIELD_NAMES, normalised_schema

    encoded = reports.encode_rows_as_json(spark, sf001)
    back = encoded.select("_id", F.from_json("value", normalised_schema()).alias("r")).select("_id", "r.*")
    docs = reports.store_documents(spark, sf001).select("_id", *FIELD_NAMES)
    assert back.exceptAll(docs).count() == 0 and docs.exceptAll(back).count() == 0


def test_report_plans_prune_and_aggregate_partially(spark, sf001, capsys):
    reports.daily_sales(spark, sf001).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<Date:string,Total_Amount:string>" in plan
    assert "partial_sum" in plan
