import datetime as dt
import json
import math
import re

from pyspark.sql import functions as F

from tillroll.functions import (
    decode_value,
    format_money,
    missing_text_to_null,
    nan_to_null,
    parse_amount,
    parse_customer_ref,
    parse_sale_day,
    whole_number,
)
from tillroll.functions.parsing import iso_date


def brute_sale_day(text):
    if text is None or not re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", text):
        return None
    m, d, y = (int(x) for x in text.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def brute_amount(text):
    if text is None or not re.fullmatch(r"[+-]?\d+(\.\d*)?([eE][+-]?\d+)?", text):
        return None
    v = float(text)
    return v if math.isfinite(v) else None


DATES = [
    "3/9/2024", "03/09/2024", "2/29/2024", "2/29/2023", "2/30/2024", "4/31/2024", "31/12/2023",
    "13/1/2024", "2024-03-05", "", " 3/9/2024", "3/9/2024 ", "March 9", "3/9/24", "1/1/20233",
    "12/31/2023", "0/1/2024", "1/0/2024", None,
]

AMOUNTS = [
    "245.7", "-12.5", "1200.0", "1e3", "NaN", "", "n/a", "abc", "12,50", "1.2.3", " 5", "5 ",
    "+3", ".5", "5.", "1e999", "Infinity", "1d", "0x10", "-0", None,
]


def test_sale_day_matches_brute_force(spark):
    df = spark.createDataFrame([(d,) for d in DATES], "d string")
    got = {r.d: r.day for r in df.select("d", parse_sale_day("d").alias("day")).collect()}
    for d in DATES:
        assert got[d] == brute_sale_day(d), d


def test_amount_matches_brute_force(spark):
    df = spark.createDataFrame([(a,) for a in AMOUNTS], "a string")
    got = {r.a: r.v for r in df.select("a", parse_amount("a").alias("v")).collect()}
    for a in AMOUNTS:
        assert got[a] == brute_amount(a), a


def test_missing_markers_and_whole_numbers(spark):
    rows = [(1.0, "x"), (float("nan"), '"NaN"'), (2.5, "NaN"), (None, None), (1e300, ' "NaN"'), (-0.0, "")]
    df = spark.createDataFrame(rows, "d double, s string")
    out = df.select(
        whole_number("d").alias("w"), nan_to_null("d").alias("n"), missing_text_to_null("s").alias("t")
    ).collect()
    assert [r.w for r in out] == [1, None, None, None, None, 0]
    assert out[1].n is None and out[2].n == 2.5
    # Only the quoted marker is missing text; the bare word and padded forms stay.
    assert [r.t for r in out] == ["x", None, "NaN", None, ' "NaN"', ""]


def test_customer_ref(spark):
    refs = ["519076", "519076.0", " 519076 ", "00519076", "abc", "", "-1", "1e3", "519076.5", "5.19076e5", None]
    df = spark.createDataFrame([(r,) for r in refs], "r string")
    got = [r.c for r in df.select(parse_customer_ref("r").alias("c")).collect()]
    assert got == [519076, 519076, 519076, 519076, None, None, -1, 1000, None, 519076, None]


def test_format_money(spark):
    df = spark.createDataFrame([(1234.5,), (-5.0,), (0.125,), (2.675,), (1e7,), (-0.004,)], "v double")
    got = [r.t for r in df.select(format_money("v").alias("t")).collect()]
    assert got == ["1234.50", "-5.00", "0.13", "2.68", "10000000.00", "0.00"]


def test_iso_bounds():
    assert iso_date("2024-02-29") == dt.date(2024, 2, 29)
    assert iso_date("2023-02-29") is None
    assert iso_date("2024-3-1") is None
    assert iso_date("garbage") is None


# Made-up message values for the test, including broken ones.
MESSAGES = [
    '{"Customer_ID": 12.0, "Name": "Ann"}',
    '{"Age": NaN, "Name": NaN}',
    '{"Age": "x", "Name": "Ann"}',
    '{"Age": "1.5", "Name": "Ann"}',
    '{"age": 30.0, "extra": 1, "Name": "Ann"}',
    "{oops",
    "",
    None,
    '{"Name": "Zoë", "Age": 41.0',
    "[1, 2]",
    '{"Customer_ID": 12.5, "Age": 33.0}',
]


def test_decode_matches_python_json(spark):
    from tillroll.operators.cleaning import normalise_record
    from tillroll.schema import FIELD_NAMES, FIELDS, ID_FIELDS

    df = spark.createDataFrame([(i, m) for i, m in enumerate(MESSAGES)], "i int, value string")
    decoded = df.select("i", decode_value("value").alias("m")).select(
        "i", *[F.col("m").getField(f).alias(f) for f in FIELD_NAMES]
    )
    got = {r.i: r for r in normalise_record(decoded, keep=("i",)).collect()}
    kinds = dict(FIELDS)
    for i, text in enumerate(MESSAGES):
        try:
            obj = json.loads(text) if text else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            obj = {}
        for f in FIELD_NAMES:
            v = obj.get(f)
            if kinds[f] == "double":
                v = v if isinstance(v, (int, float)) and not isinstance(v, bool) and not math.isnan(v) else None
                if f in ID_FIELDS and v is not None:
                    v = int(v) if float(v).is_integer() else None
            else:
                v = v if isinstance(v, str) else None
            assert got[i][f] == v, (i, f, got[i][f], v)


def test_format_report(spark):
    from tillroll.functions import format_report

    df = spark.createDataFrame([(dt.date(2024, 3, 9), 1234.5, 3)], "Date date, Total_Amount double, n int")
    assert [tuple(r) for r in format_report(df).collect()] == [("2024-03-09", "1234.50", 3)]


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

DATE_CHARS = "0123456789/ -+.aT:"
AMOUNT_CHARS = "0123456789.eE+- dfxpNaInity,"


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    dates=st.lists(st.text(alphabet=DATE_CHARS, max_size=12), min_size=1, max_size=3000),
    amounts=st.lists(st.text(alphabet=AMOUNT_CHARS, max_size=10), min_size=1, max_size=3000),
)
def test_parsers_agree_with_brute_force_on_random_text(spark, dates, amounts):
    d = spark.createDataFrame([(x,) for x in set(dates)], "s string")
    for r in d.select("s", parse_sale_day("s").alias("v")).collect():
        assert r.v == brute_sale_day(r.s), r.s
    a = spark.createDataFrame([(x,) for x in set(amounts)], "s string")
    for r in a.select("s", parse_amount("s").alias("v")).collect():
        assert r.v == brute_amount(r.s), r.s


def test_odd_json_values_are_not_records(spark):
    # Values made up for the test: only the first and last are one JSON object.
    values = ['{"Age": 3.0}', '{"Age": 3.0} x', '{"Age": 3.0}{"Age": 4.0}', '{"Age": 3.0},{"Age": 4.0}', "{'Age': 3.0}", '[{"Age": 3.0}]', "3", "", None, ' {"Age": 5.0} ']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    found = {r.i: r.age for r in df.select("i", decode_value("v").getField("Age").alias("age")).collect()}
    assert found == {0: 3.0, 9: 5.0, **{i: None for i in range(1, 9)}}


def test_line_breaks_and_infinity_are_not_amounts(spark):
    df = spark.createDataFrame([("5\n",), (".5",), ("+3",), ("1e999",)], "t string")
    assert [r.a for r in df.select(parse_amount("t").alias("a")).collect()] == [None, None, 3.0, None]
    assert [r.a for r in spark.range(1).select(nan_to_null(F.lit(float("inf"))).alias("a")).collect()] == [None]


def test_large_amounts_count(spark):
    from tillroll.functions.formatting import money_sum_text
    from tillroll.functions.parsing import money_sum

    rows = [("a", 1e31), ("a", 10.0), ("b", 5e29), ("b", 5e29), ("b", 5e29), ("b", 5e29), ("c", None), ("d", 5e14), ("d", 0.02)]
    sums = spark.createDataFrame(rows, "k string, x double").groupBy("k").agg(money_sum("x").alias("s"), money_sum_text("x").alias("t"), F.count("x").alias("n"))
    found = {r.k: (r.s, r.t) for r in sums.collect()}
    assert found["a"][0] == 1e31 + 10 and found["b"][0] == 2e30 and found["c"] == (0.0, "0.00")
    assert found["d"][1] == "500000000000000.02" and float(found["b"][1]) == 2e30
