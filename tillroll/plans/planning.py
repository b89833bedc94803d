"""Jobs for planning ahead: how late sales are delivered, and what to expect of
the next weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_sale_day, utc_day
from tillroll.operators import planning as ops
from tillroll.plans.ingest import decoded_messages, document_arrival
from tillroll.plans.reports import store_documents
from tillroll.plans.sql import MESSAGES_SQL, SALE_DAY_SQL, STORE_SQL
from tillroll.sources.tables import stored


def late_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days after the sale the store and the topic get it, per month of
    arrival, for setting how long raw files must be kept."""
    documents = store_documents(spark, tables_dir).select(F.lit("store").alias("source"), "sale_day", document_arrival("_id").alias("arrived"))
    messages = decoded_messages(spark, tables_dir).select(F.lit("topic").alias("source"), parse_sale_day("Date").alias("sale_day"), F.col("timestamp").alias("arrived"))
    return ops.delivery_delays(documents.unionByName(messages))


LATE_SALES_REPORT_SQL = (
    "WITH s AS (SELECT 'store' AS source, sale_day,\n"
    "  CASE WHEN regexp_full_match(left(_id, 8), '[0-9a-fA-F]{8}') THEN to_timestamp(('0x' || left(_id, 8))::BIGINT) END::DATE AS arrived\n"
    "FROM (" + STORE_SQL + ")\nUNION ALL SELECT 'topic', " + SALE_DAY_SQL.format(c='"Date"') + ', "timestamp"::DATE FROM (' + MESSAGES_SQL + ")),\n"
    "d AS (SELECT source, date_trunc('month', arrived)::DATE AS \"month\", (arrived - sale_day)::INTEGER AS delay FROM s)\n"
    'SELECT source, "month", COUNT(*) AS deliveries, COUNT(delay) AS dated, quantile_disc(delay, 0.5) AS median_days,\n'
    '  quantile_disc(delay, 0.99) AS days_for_99_percent, MAX(delay) AS longest_days FROM d GROUP BY source, "month"'
)


def sales_forecast(spark: SparkSession, tables_dir: str, weeks: int = 4) -> DataFrame:
    """Daily sales to expect of each product category in the next weeks, by the
    method that was closest in the last weeks of the store. Sales dated after
    their arrival are typing errors and left out."""
    possible = F.coalesce(F.col("sale_day") <= utc_day(document_arrival("_id")), F.lit(True))
    daily = stored(ops.sales_by_category(store_documents(spark, tables_dir).where(possible)), "sales_by_category")
    return ops.sales_forecast(daily, weeks)


# Jobs of this module, by name.
JOBS = ("late_sales_report", "sales_forecast")
