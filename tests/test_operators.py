import datetime as dt

import pytest
from pyspark.errors import PySparkException

from tillroll.operators.cleaning import TRAINING_DEFAULTS, fill_defaults, prepare_training, require
from tillroll.operators.filters import for_product_category, for_product_type, in_date_range
from tillroll.operators.joins import attach_predictions, broadcast_if_small, decode_labels
from tillroll.sources.store import normalise_store


@pytest.fixture(scope="module")
def days(spark):
    rows = [(1, dt.date(2024, 3, 1), "Tea", "Grocery"), (2, dt.date(2024, 3, 31), "tea", "Grocery"),
            (3, None, "Tea ", "grocery"), (4, dt.date(2024, 4, 1), None, None)]
    return spark.createDataFrame(rows, "k int, sale_day date, Product_Type string, Product_Category string")


def keys(df):
    return sorted(r.k for r in df.collect())


def test_date_range_rules(days):
    assert keys(in_date_range(days, "2024-03-01", "2024-03-31")) == [1, 2]
    assert keys(in_date_range(days, "2024-03-01", None)) == [1, 2, 3, 4]
    assert keys(in_date_range(days, None, "2024-03-31")) == [1, 2, 3, 4]
    assert keys(in_date_range(days, "2024-03-01", "2024-02-30")) == []
    assert keys(in_date_range(days, "2024-3-1", "2024-03-31")) == []
    assert keys(in_date_range(days, "2024-04-01", "2024-03-01")) == []


def test_exact_text_filters(days):
    assert keys(for_product_type(days, "Tea")) == [1]
    assert keys(for_product_type(days, "")) == [1, 2, 3, 4]
    assert keys(for_product_category(days, "Grocery")) == [1, 2]


def test_prepare_training_fill_or_drop(spark):
    rows = [(None, 1.0, 2.0, None, "x"), (30.0, 1.0, 2.0, None, None), (40.0, None, None, 5.0, "y")]
    df = spark.createDataFrame(rows, "Age double, Total_Purchases double, Ratings double, Total_Amount double, Gender string")
    filled = prepare_training(df).collect()
    assert [r.Age for r in filled] == [0.0, 30.0, 40.0] and filled[1].Gender == TRAINING_DEFAULTS["Gender"]
    dropped = prepare_training(df, missing="drop").collect()
    assert [(r.Age, r.Total_Amount) for r in dropped] == [(30.0, 0.0)]
    assert require(fill_defaults(df)).count() == 3
    with pytest.raises(ValueError):
        prepare_training(df, missing="keep")


def test_label_decoding_and_prediction_join(spark):
    items = spark.createDataFrame([(0, "Doll"), (1, "Kite")], "index int, label string")
    scored = spark.createDataFrame([(7, 1, 0.5), (7, 0, 0.25), (8, 2, 0.1)], "user int, item int, score double")
    named = sorted((r.user, r.Product_Type) for r in decode_labels(scored, items).collect())
    assert named == [(7, "Doll"), (7, "Kite")]
    rows = spark.createDataFrame([(30.0, "F", "Toys"), (30.0, "F", "Toys"), (None, "F", "Toys")], "Age double, Gender string, Product_Category string")
    preds = spark.createDataFrame([(30.0, "F", "Toys", 2)], "Age double, Gender string, Product_Category string, prediction int")
    out = attach_predictions(rows, preds).collect()
    assert sorted((r.Age is None, r.prediction) for r in out) == [(False, 2), (False, 2), (True, None)]
    with pytest.raises(PySparkException, match="more than one row"):
        attach_predictions(rows, preds.unionByName(preds)).collect()
    big = spark.range(20)
    assert broadcast_if_small(big, max_rows=10) is big


def test_store_filter_guard(spark):
    docs = spark.createDataFrame([("a", '"NaN"'), ("b", "Tea")], "_id string, Product_Type string")
    assert [r._id for r in normalise_store(docs, Product_Type="Tea").collect()] == ["b"]
    with pytest.raises(ValueError):
        normalise_store(docs, Product_Type='"NaN"')
    with pytest.raises(ValueError):
        normalise_store(docs, Age="1")


def test_broadcast_guard_counts_bytes(spark):
    wide = spark.createDataFrame([(i, "x" * 1000) for i in range(50)], "k int, s string")
    assert broadcast_if_small(wide, max_rows=100, max_bytes=10_000) is wide
    narrow = spark.createDataFrame([(i, "x") for i in range(50)], "k int, s string")
    marked = broadcast_if_small(narrow, max_rows=100, max_bytes=10_000)
    assert marked is not narrow and marked.count() == 50
