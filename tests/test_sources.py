import os
import tempfile

from pyspark.sql import functions as F

from tillroll.schema import FIELD_NAMES, wire_schema
from tillroll.sources.export import export_records, read_records
from tillroll.sources.topic import publish, read_messages
from tillroll.streaming.ingest import decode_messages


def odd_history(spark):
    # Made-up rows for the test: commas, quotes, line breaks, Unicode forms,
    # padding, empty text and nulls.
    base = {n: None for n in FIELD_NAMES}
    rows = []
    for i, (name, address, product) in enumerate(
        [
            ("Zoë", "1, Main Street", 'A "quoted" name'),
            ("Zoë", "2 Line\nBreak Road", "x" * 5000),
            (" padded ", "", "Tea "),
            (None, None, ""),
        ]
    ):
        r = dict(base)
        r.update(Transaction_ID=float(i), Customer_ID=7777.0 if i else None, Name=name, Address=address,
                 products=product, Total_Amount=-12.5 if i == 2 else 3.25, Date="2/30/2024" if i == 3 else "3/9/2024")
        rows.append(tuple(r[n] for n in FIELD_NAMES))
    return spark.createDataFrame(rows + rows[:1], wire_schema())


def test_publish_then_decode_is_lossless(spark):
    df = odd_history(spark)
    topic = os.path.join(tempfile.mkdtemp(), "topic")
    publish(df, topic)
    msgs = read_messages(spark, topic, stream=False)
    assert msgs.count() == df.count()
    assert msgs.where(F.col("key").isNotNull()).count() == 0
    decoded = decode_messages(msgs, keep=())
    expected = df.select(*[F.col(c).cast("bigint").alias(c) if c in ("Transaction_ID", "Customer_ID", "Phone", "Zipcode", "Year") else F.col(c) for c in FIELD_NAMES])
    assert decoded.exceptAll(expected).count() == 0 and expected.exceptAll(decoded).count() == 0


def test_export_keeps_nulls_and_iso_dates(spark):
    import datetime as dt
    import glob
    import json

    df = spark.createDataFrame([(dt.date(2024, 3, 9), 1.5), (dt.date(2024, 3, 10), None)], "Date date, Avg_Order_Value double")
    path = os.path.join(tempfile.mkdtemp(), "json")
    export_records(df, path)
    lines = [json.loads(line) for f in sorted(glob.glob(path + "/part-*")) for line in open(f)]
    assert sorted(lines, key=lambda x: x["Date"]) == [
        {"Date": "2024-03-09", "Avg_Order_Value": 1.5},
        {"Date": "2024-03-10", "Avg_Order_Value": None},
    ]
    assert read_records(spark, path, "Date string, Avg_Order_Value double").count() == 2


def test_file_topic_offsets_are_unique_and_dense(spark):
    df = odd_history(spark).repartition(3)
    topic = os.path.join(tempfile.mkdtemp(), "topic")
    publish(df, topic)
    msgs = read_messages(spark, topic, stream=False)
    assert msgs.groupBy("partition", "offset").count().where("count > 1").count() == 0
    per = msgs.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"), F.count("*").alias("n")).collect()
    assert all(r.lo == 0 and r.hi == r.n - 1 for r in per)
    assert sum(r.n for r in per) == df.count()


def test_a_second_publish_takes_new_positions(spark):
    df = odd_history(spark).repartition(2)
    topic = os.path.join(tempfile.mkdtemp(), "topic")
    publish(df, topic)
    publish(df, topic)
    msgs = read_messages(spark, topic, stream=False)
    assert msgs.count() == 2 * df.count()
    assert msgs.groupBy("partition", "offset").count().where("count > 1").count() == 0
