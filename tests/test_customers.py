import datetime

import pytest
from pyspark.sql import functions as F

from tests.sqlcheck import assert_same
from tillroll.ml.recommend import list_hits
from tillroll.operators import customers as ops
from tillroll.operators.refunds import refund_report
from tillroll.plans import customers as jobs
from tillroll.plans import recommend as recommend_jobs
from tillroll.plans.reports import store_documents


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("name", jobs.JOBS)
def test_jobs_match_sql(spark, name, tables, request):
    folder = request.getfixturevalue(tables)
    assert_same(getattr(jobs, name)(spark, folder), folder, getattr(jobs, name.upper() + "_SQL"))


def test_directory_takes_the_last_known_value_of_each_field(spark):
    day = lambda n: datetime.datetime(2024, 1, n)
    rows = [(1, day(2), "B", None), (1, day(1), "A", "x@example.com"), (1, None, "Z", "z@example.com"), (1, day(2), "C", None), (2, None, None, None), (None, day(9), "N", "n")]
    found = ops.customer_directory(spark.createDataFrame(rows, "Customer_ID long, arrived timestamp, Name string, Email string"), fields=("Name", "Email"))
    assert sorted(map(tuple, found.collect())) == [(1, "C", "x@example.com", 4, day(2)), (2, None, None, 1, None)]


def test_gaps_of_few_visits(spark):
    day = lambda n: datetime.date(2024, 1, n)
    rows = [(1, day(1)), (1, day(1)), (2, day(2)), (2, day(5)), (2, day(12)), (2, day(13)), (2, None), (None, day(20))]
    found = {r.Customer_ID: r for r in ops.purchase_gaps(spark.createDataFrame(rows, "Customer_ID long, sale_day date")).collect()}
    assert (found[1].visits, found[1].gaps, found[1].median_gap, found[1].longest_gap, found[1].days_away) == (1, [], None, None, 19)
    assert (found[2].visits, found[2].gaps, found[2].median_gap, found[2].longest_gap, found[2].days_away) == (4, [3, 7, 1], 3.0, 7, 7)
    assert ops.purchase_gaps(spark.createDataFrame([], "Customer_ID long, sale_day date")).count() == 0


def test_refunds_of_one_sale_count_its_total_once(spark):
    at = datetime.datetime(2024, 3, 5)
    sales = [("b", 1, "Tea", 10.0), ("a", 1, "Tea", 12.0), ("c", 1, "Tea", -4.0), ("d", None, "Tea", 5.0)]
    docs = spark.createDataFrame(sales, "_id string, Transaction_ID long, Product_Type string, Total_Amount double").withColumn("sale_day", F.lit(at).cast("date"))
    log = [(1, "Tea", 3.0), (1, "Tea", None), (1, "tea", 1.0), (None, "Tea", 2.0), (2, None, float("nan"))]
    refunds = spark.createDataFrame(log, "Transaction_ID long, Product_Type string, amount double").withColumn("refunded_at", F.lit(at))
    found = {r.Product_Type: tuple(r)[2:] for r in refund_report(docs, refunds).collect()}
    assert found == {"Tea": (4, 9.0, 2, 1, 12.0), "tea": (1, 1.0, 1, 0, 0.0), None: (1, 0.0, 1, 0, 0.0)}


def test_recommender_is_tested_on_stored_sales(spark, sf0001):
    found = {r.method: r for r in recommend_jobs.test_recommender_on_store(spark, sf0001).collect()}
    known = {r.Customer_ID for r in recommend_jobs.customer_index_table(spark, sf0001).collect()}
    bought: dict[int, set] = {}
    for r in store_documents(spark, sf0001).select("Customer_ID", "Product_Type").dropna().collect():
        if r.Customer_ID in known:
            bought.setdefault(r.Customer_ID, set()).add(r.Product_Type)
    best = {r.label for r in recommend_jobs.item_label_table(spark, sf0001).where("index < 5").collect()}
    lists = {c: best for c in bought}
    own: dict[int, set] = {}
    for r in recommend_jobs.recommend_all_customers(spark, sf0001).collect():
        own.setdefault(r.Customer_ID, set()).add(r.Product_Type)
    for method, listed in (("bestsellers", lists), ("recommender", own)):
        hits = {c: len(bought[c] & listed[c]) for c in bought}
        row = found[method]
        assert (row.customers, row.hits) == (len(bought), sum(hits.values()))
        assert row.precision == pytest.approx(row.hits / sum(len(listed[c]) for c in bought))
        assert row.recall == pytest.approx(sum(hits[c] / len(bought[c]) for c in bought) / len(bought))


def test_hits_without_customers(spark):
    none = spark.createDataFrame([], "Customer_ID long, Product_Type string")
    assert [tuple(r) for r in list_hits(none, own=none, same=none.select("Product_Type")).collect()] == [("own", 0, 0, None, None), ("same", 0, 0, None, None)]
