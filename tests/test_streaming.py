import os
import tempfile
import time

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tillroll.operators.joins import one_per_key
from tillroll.plans import ingest as jobs
from tillroll.sources.tables import read_table
from tillroll.sources.topic import read_messages
from tillroll.streaming import live
from tillroll.streaming.ingest import decode_messages, ingest
from tillroll.streaming.runner import run_until_caught_up

from tests.sqlcheck import assert_same


@pytest.mark.parametrize(
    "name",
    ["decode_messages", "ingest_topic_to_store", "ingest_then_daily_sales", "stream_daily_sales", "live_feed_from_stream"],
)
def test_stream_jobs_match_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, sf001, getattr(jobs, name.upper() + "_SQL"))


def test_read_topic_keeps_every_message(spark, sf001):
    df = jobs.read_topic_from_earliest(spark, sf001)
    assert_same(df, sf001, jobs.READ_TOPIC_FROM_EARLIEST_SQL)


def test_stream_jobs_on_odd_tables(spark, odd):
    for name in ["decode_messages", "stream_daily_sales", "live_feed_from_stream"]:
        df = getattr(jobs, name)(spark, odd)
        assert_same(df, odd, getattr(jobs, name.upper() + "_SQL"))


def test_restart_lands_every_message_once(spark, sf0001):
    """Three runs on one checkpoint, with new files arriving in between."""
    messages = read_table(spark, sf0001, "txn_messages")
    work = tempfile.mkdtemp(prefix="resume-")
    topic, store, ck = os.path.join(work, "topic"), os.path.join(work, "store"), os.path.join(work, "ck")
    ts = F.col("timestamp")
    sep, nov = (F.lit(t).cast("timestamp") for t in ("2024-09-01T00:00:00Z", "2024-11-01T00:00:00Z"))
    parts = [ts < sep, (ts >= sep) & (ts < nov), ts >= nov]
    for i, cond in enumerate(parts):
        messages.where(cond).write.parquet(os.path.join(topic, f"part{i}"))
        run_until_caught_up(ingest(read_messages(spark, topic, recursiveFileLookup="true"), store, ck))
    stored = spark.read.parquet(store)
    assert stored.select("_id").distinct().count() == messages.count()
    stored, expected = stored.drop("_id"), decode_messages(messages)
    assert stored.count() == messages.count()
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0


def test_publish_stream_round_trips(spark, sf0001):
    from tillroll.schema import normalised_schema

    out = jobs.publish_stream_to_topic(spark, sf0001)
    back = out.select(F.from_json("value", normalised_schema()).alias("r")).select("r.*")
    decoded = jobs.decode_messages(spark, sf0001).drop("partition", "offset")
    assert back.exceptAll(decoded).count() == 0 and decoded.exceptAll(back).count() == 0


def test_live_feed_merges_batches(spark, sf0001):
    """Small batches (one file each) give the same feed as one batch."""
    messages = read_table(spark, sf0001, "txn_messages")
    work = tempfile.mkdtemp(prefix="feed-")
    topic = os.path.join(work, "topic")
    for p in range(4):
        messages.where(F.col("partition") == p).write.parquet(os.path.join(topic, f"p{p}"))
    stream = read_messages(spark, topic, recursiveFileLookup="true", maxFilesPerTrigger="1")
    q = live.write_latest(decode_messages(stream), os.path.join(work, "feed"), os.path.join(work, "ck"))
    run_until_caught_up(q)
    got = [(r.partition, r.offset) for r in live.read_latest(spark, os.path.join(work, "feed")).collect()]
    want = [
        (r.partition, r.offset)
        for r in messages.orderBy(F.desc("timestamp"), F.desc("partition"), F.desc("offset")).limit(20).collect()
    ]
    assert got == want


@pytest.mark.parametrize("report", ["latest", "totals"])
def test_many_batches_keep_a_fixed_number_of_versions(spark, sf0001, report):
    messages = read_table(spark, sf0001, "txn_messages")
    work = tempfile.mkdtemp(prefix="versions-")
    topic, out, checkpoint = (os.path.join(work, part) for part in ("topic", "out", "checkpoint"))
    write = live.write_latest if report == "latest" else live.write_daily_totals
    for first, last in ((0, 7), (7, 9)):
        for i in range(first, last):
            messages.where(f"offset % 9 = {i}").coalesce(1).write.parquet(os.path.join(topic, f"p{i}"))
        stream = read_messages(spark, topic, recursiveFileLookup="true", maxFilesPerTrigger="1")
        run_until_caught_up(write(decode_messages(stream), out, checkpoint, kept=3))
        # The second run leaves the versions of the first one alone.
        assert len(os.listdir(out)) == (3 if first == 0 else 5)
    if report == "latest":
        newest = messages.orderBy(F.desc("timestamp"), F.desc("partition"), F.desc("offset")).limit(20).collect()
        assert [(r.partition, r.offset) for r in live.read_latest(spark, out).collect()] == [(r.partition, r.offset) for r in newest]
    else:
        whole = live.daily_totals(decode_messages(messages)).orderBy("Date").collect()
        assert live.read_daily_totals(spark, out).collect() == whole


def test_predictions_are_checked_once_for_all_batches(spark, sf0001, monkeypatch):
    one = spark.createDataFrame([(30.0, "Male", "Books", 2)], "Age double, Gender string, Product_Category string, prediction int")
    with pytest.raises(PySparkException, match="more than one row"):
        jobs.attach_to_stream(spark, sf0001, one.unionByName(one))
    checks = []
    monkeypatch.setattr(jobs, "one_per_key", lambda table: checks.append(table) or one_per_key(table))
    monkeypatch.setattr("tillroll.operators.joins.one_per_key", None)  # no batch may check again
    assert jobs.attach_to_stream(spark, sf0001, one).count() == read_table(spark, sf0001, "txn_messages").count()
    assert len(checks) == 1


def test_attach_predictions_on_a_stream(spark, sf0001):
    """A stream joined to a static per-key table keeps one row per message."""
    from tillroll.operators.joins import attach_predictions

    keys = ["Age", "Gender", "Product_Category"]
    decoded = decode_messages(read_table(spark, sf0001, "txn_messages"))
    static = decoded.where(" AND ".join(f"{k} IS NOT NULL" for k in keys)).groupBy(*keys).count().withColumnRenamed("count", "prediction")
    work = tempfile.mkdtemp(prefix="attach-")
    stream = decode_messages(jobs.message_stream(spark, sf0001))
    q = (
        attach_predictions(stream, static, keys)
        .writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(work, "ck"))
        .trigger(availableNow=True)
        .start(os.path.join(work, "out"))
    )
    run_until_caught_up(q)
    out = spark.read.parquet(os.path.join(work, "out"))
    batch = attach_predictions(decoded, static, keys)
    assert out.count() == decoded.count()
    assert out.exceptAll(batch).count() == 0 and batch.exceptAll(out).count() == 0


def test_live_daily_sales_survive_restart(spark, sf0001):
    from tillroll.operators import reports as ops
    from tillroll.functions import parse_sale_day

    messages = read_table(spark, sf0001, "txn_messages")
    work = tempfile.mkdtemp(prefix="daily-")
    topic, out, ck = (os.path.join(work, p) for p in ("topic", "out", "ck"))
    cut = F.lit("2024-10-01T00:00:00Z").cast("timestamp")
    for i, part in enumerate([messages.where(F.col("timestamp") < cut), messages.where(F.col("timestamp") >= cut)]):
        part.write.parquet(os.path.join(topic, f"part{i}"))
        stream = decode_messages(read_messages(spark, topic, recursiveFileLookup="true"), keep=())
        run_until_caught_up(live.write_daily_totals(stream, out, ck))
    got = live.read_daily_totals(spark, out)
    decoded = decode_messages(messages, keep=())
    want = ops.daily_sales(decoded.withColumn("sale_day", parse_sale_day("Date")))
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.collect()]


def test_store_by_month_prunes_date_ranges(spark, sf0001, capsys):
    from tillroll.functions import parse_sale_day
    from tillroll.operators import reports as ops

    work = tempfile.mkdtemp(prefix="bymonth-")
    stream = read_messages(spark, sf0001, pathGlobFilter="txn_messages.parquet")
    run_until_caught_up(ingest(stream, os.path.join(work, "store"), os.path.join(work, "ck"), partition_by=("sale_month",)))
    store = spark.read.parquet(os.path.join(work, "store")).withColumn("sale_day", parse_sale_day("Date"))
    flat = decode_messages(read_table(spark, sf0001, "txn_messages")).withColumn("sale_day", parse_sale_day("Date"))
    got = ops.daily_sales(store, "2024-08-10", "2024-09-20")
    want = ops.daily_sales(flat, "2024-08-10", "2024-09-20")
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.collect()] and got.count() > 0
    got.explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(sale_month" in capsys.readouterr().out


def test_live_results_before_any_batch(spark):
    missing = os.path.join(tempfile.mkdtemp(prefix="none-"), "out")
    totals = live.read_daily_totals(spark, missing)
    assert totals.count() == 0 and totals.columns == ["Date", "Total_Amount"]
    feed = live.read_latest(spark, missing, empty_schema="timestamp timestamp, partition int, offset bigint")
    assert feed.count() == 0


def test_a_late_file_with_an_old_date_is_ingested(spark, sf0001):
    messages = read_table(spark, sf0001, "txn_messages").limit(60)
    work = tempfile.mkdtemp(prefix="late-")
    topic, store, ck = (os.path.join(work, p) for p in ("topic", "store", "ck"))
    halves = messages.randomSplit([0.5, 0.5], seed=3)
    for i, part in enumerate(halves):
        folder = os.path.join(topic, f"part{i}")
        part.coalesce(1).write.parquet(folder)
        if i:
            old = time.time() - 30 * 86400
            for name in os.listdir(folder):
                os.utime(os.path.join(folder, name), (old, old))
        run_until_caught_up(ingest(read_messages(spark, topic, recursiveFileLookup="true"), store, ck))
    assert spark.read.parquet(store).count() == 60


def test_live_totals_decode_each_message_once(spark, sf0001, capsys):
    decoded = decode_messages(read_table(spark, sf0001, "txn_messages"), keep=(), fields=("Date", "Total_Amount"))
    live.daily_totals(decoded).explain(mode="simple")
    assert capsys.readouterr().out.lower().count("from_json(") == 1


def test_reports_read_the_ingested_store_by_month(spark, sf0001, capsys):
    from tillroll.operators import reports as ops
    from tillroll.sources.store import normalise_store

    rows = normalise_store(jobs.combined_store(spark, sf0001))
    total = read_table(spark, sf0001, "txn_store").count() + read_table(spark, sf0001, "txn_messages").count()
    assert rows.count() == total and rows.select("_id").distinct().count() == total
    report = ops.daily_sales(rows, "2024-08-10", "2024-09-20")
    assert report.count() > 0
    report.explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(sale_month" in capsys.readouterr().out


@pytest.mark.parametrize("name", ["ingest_then_dashboard", "ingest_then_latest_transactions", "build_clean_store"])
@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_store_jobs_match_sql(spark, name, tables, request):
    folder = request.getfixturevalue(tables)
    assert_same(getattr(jobs, name)(spark, folder), folder, getattr(jobs, name.upper() + "_SQL"))
