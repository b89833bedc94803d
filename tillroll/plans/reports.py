"""Report jobs over the transaction store (``txn_store``).

Every stored document counts, replayed repeats included: the store is read as
it is and normalised by :func:`tillroll.sources.store.normalise_store`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.formatting import format_report
from tillroll.functions.json_codec import encode_row
from tillroll.functions.parsing import parse_amount, parse_sale_day
from tillroll.operators import reports as ops
from tillroll.operators.filters import for_product_type, in_date_range
from tillroll.plans.sql import MONEY_SUM_SQL, STORE_SQL, SALE_DAY_SQL, AMOUNT_SQL
from tillroll.schema import FEED_FIELDS, FIELD_NAMES
from tillroll.session import fresh_dir
from tillroll.sources.export import export_records, read_records
from tillroll.sources.store import normalise_store
from tillroll.sources.tables import read_table


def store_documents(spark: SparkSession, tables_dir: str, **equals: str) -> DataFrame:
    """The normalised store; ``equals`` filters text fields exactly (see
    :func:`tillroll.sources.store.normalise_store`)."""
    return normalise_store(read_table(spark, tables_dir, "txn_store"), **equals)


def read_store_normalised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store in the typed form shared by all reports."""
    return store_documents(spark, tables_dir)


READ_STORE_NORMALISED_SQL = STORE_SQL


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per day over the whole store (the sales chart without filters)."""
    return ops.daily_sales(store_documents(spark, tables_dir))


_DAILY = (
    "WITH s AS (" + STORE_SQL + ")\n"
    "SELECT sale_day AS \"Date\", " + MONEY_SUM_SQL.format(c="Total_Amount") + " AS Total_Amount\n"
    "FROM s WHERE sale_day IS NOT NULL {where}\nGROUP BY sale_day ORDER BY sale_day"
)

DAILY_SALES_SQL = _DAILY.replace("{where}", "")


def daily_sales_in_range(
    spark: SparkSession, tables_dir: str, start: str = "2024-03-01", end: str = "2024-05-31"
) -> DataFrame:
    """Daily sales within an inclusive ISO date range."""
    return ops.daily_sales(store_documents(spark, tables_dir), start=start, end=end)


DAILY_SALES_IN_RANGE_SQL = _DAILY.replace("{where}", "AND sale_day BETWEEN DATE '2024-03-01' AND DATE '2024-05-31'"
)


def daily_sales_for_product_type(spark: SparkSession, tables_dir: str, product_type: str = "Tea") -> DataFrame:
    """Daily sales of one product type, matched exactly."""
    docs = store_documents(spark, tables_dir, **({"Product_Type": product_type} if product_type else {}))
    return ops.daily_sales(docs, product_type=product_type)


DAILY_SALES_FOR_PRODUCT_TYPE_SQL = _DAILY.replace("{where}", "AND Product_Type = 'Tea'")


def daily_sales_in_range_for_product_type(
    spark: SparkSession, tables_dir: str, start: str = "2024-03-01", end: str = "2024-05-31", product_type: str = "Drone"
) -> DataFrame:
    """Daily sales of one product type within an inclusive ISO date range."""
    docs = store_documents(spark, tables_dir, **({"Product_Type": product_type} if product_type else {}))
    return ops.daily_sales(docs, start=start, end=end, product_type=product_type)


DAILY_SALES_IN_RANGE_FOR_PRODUCT_TYPE_SQL = _DAILY.replace(
    "{where}", "AND Product_Type = 'Drone' AND sale_day BETWEEN DATE '2024-03-01' AND DATE '2024-05-31'"
)


def daily_sales_for_category(
    spark: SparkSession, tables_dir: str, product_category: str = "Grocery"
) -> DataFrame:
    """Daily sales of one product category, matched exactly."""
    docs = store_documents(spark, tables_dir, **({"Product_Category": product_category} if product_category else {}))
    return ops.daily_sales(docs, product_category=product_category)


DAILY_SALES_FOR_CATEGORY_SQL = _DAILY.replace("{where}", "AND Product_Category = 'Grocery'")


def product_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product types ranked by revenue over the whole store."""
    return ops.product_popularity(store_documents(spark, tables_dir))


_POPULARITY = (
    "WITH s AS (" + STORE_SQL + ")\n"
    "SELECT Product_Type AS product, " + MONEY_SUM_SQL.format(c="Total_Amount") + " AS total_sales\n"
    "FROM s WHERE Product_Type IS NOT NULL {where}\nGROUP BY Product_Type ORDER BY total_sales DESC, product"
)

PRODUCT_POPULARITY_SQL = _POPULARITY.replace("{where}", "")


def product_popularity_in_range(
    spark: SparkSession, tables_dir: str, start: str = "2023-11-01", end: str = "2023-12-31"
) -> DataFrame:
    """Product types ranked by revenue within an inclusive ISO date range."""
    return ops.product_popularity(store_documents(spark, tables_dir), start=start, end=end)


PRODUCT_POPULARITY_IN_RANGE_SQL = _POPULARITY.replace("{where}", "AND sale_day BETWEEN DATE '2023-11-01' AND DATE '2023-12-31'"
)


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten biggest spenders by customer id and name."""
    return ops.top_customers(store_documents(spark, tables_dir), n=10)


_TOP = (
    "WITH s AS (" + STORE_SQL + "), t AS (\n"
    "SELECT Customer_ID, Name, " + MONEY_SUM_SQL.format(c="Total_Amount") + " AS Total_Amount,\n"
    "COALESCE(SUM(CAST(Total_Amount AS DECIMAL(38, 8))), 0) AS exact\n"
    "FROM s WHERE Customer_ID IS NOT NULL AND Name IS NOT NULL GROUP BY Customer_ID, Name)\n"
)

TOP_CUSTOMERS_SQL = _TOP + "SELECT * EXCLUDE (exact) FROM t ORDER BY Total_Amount DESC, Customer_ID, Name LIMIT 10"


def avg_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean amount per day over stored rows."""
    return ops.avg_order_value(store_documents(spark, tables_dir))


AVG_ORDER_VALUE_SQL = (
    "WITH s AS (" + STORE_SQL + ")\n"
    'SELECT sale_day AS "Date", CAST(SUM(CAST(Total_Amount AS DECIMAL(38, 8))) AS DOUBLE) / '
    "NULLIF(COUNT(Total_Amount), 0) AS Avg_Order_Value\n"
    "FROM s WHERE sale_day IS NOT NULL GROUP BY sale_day ORDER BY sale_day"
)


def order_status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows per order status, most frequent first."""
    return ops.order_status_distribution(store_documents(spark, tables_dir))


ORDER_STATUS_DISTRIBUTION_SQL = (
    "WITH s AS (" + STORE_SQL + ")\n"
    'SELECT Order_Status, COUNT(*) AS "Count" FROM s WHERE Order_Status IS NOT NULL\n'
    'GROUP BY Order_Status ORDER BY "Count" DESC, Order_Status'
)


def latest_transactions(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The live feed: the latest stored documents by ``_id``, newest first.

    The top ``n`` is taken on the stored documents (a per-task top-k on the
    raw ``_id``) and only those ``n`` rows are normalised."""
    raw = read_table(spark, tables_dir, "txn_store")
    newest = raw.orderBy(F.desc("_id")).limit(n)
    return ops.latest(normalise_store(newest), n=n, order_by=("_id",), cols=FEED_FIELDS)


LATEST_TRANSACTIONS_SQL = (
    "WITH s AS (" + STORE_SQL + ")\n"
    "SELECT _id, " + ", ".join(FEED_FIELDS) + " FROM s ORDER BY _id DESC LIMIT 20"
)


def parse_sale_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct sale-date text of the history with the day it names."""
    dates = read_table(spark, tables_dir, "txn_history").select("Date")
    return dates.where(F.col("Date").isNotNull()).distinct().withColumn("sale_day", parse_sale_day("Date"))


PARSE_SALE_DATES_SQL = (
    'SELECT DISTINCT "Date", ' + SALE_DAY_SQL.format(c='"Date"') + " AS sale_day\n"
    'FROM txn_history WHERE "Date" IS NOT NULL'
)


def parse_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct stored amount text with the number it denotes."""
    amounts = read_table(spark, tables_dir, "txn_store").select("Total_Amount")
    return (
        amounts.where(F.col("Total_Amount").isNotNull())
        .distinct()
        .withColumn("amount", parse_amount("Total_Amount"))
    )


PARSE_AMOUNTS_SQL = (
    "SELECT DISTINCT Total_Amount, " + AMOUNT_SQL.format(c="Total_Amount") + " AS amount\n"
    "FROM txn_store WHERE Total_Amount IS NOT NULL"
)


def filter_date_range(
    spark: SparkSession, tables_dir: str, start: str = "2023-11-20", end: str = "2023-12-24"
) -> DataFrame:
    """Stored documents whose sale day lies in an inclusive ISO range."""
    docs = store_documents(spark, tables_dir)
    return in_date_range(docs, start, end).select("_id", "sale_day")


FILTER_DATE_RANGE_SQL = (
    "WITH s AS (" + STORE_SQL + ")\n"
    "SELECT _id, sale_day FROM s WHERE sale_day BETWEEN DATE '2023-11-20' AND DATE '2023-12-24'"
)


def filter_product_type(spark: SparkSession, tables_dir: str, product_type: str = "Drone") -> DataFrame:
    """Stored documents of one product type, matched exactly."""
    docs = store_documents(spark, tables_dir, **({"Product_Type": product_type} if product_type else {}))
    return for_product_type(docs, product_type).select("_id", "Product_Type")


FILTER_PRODUCT_TYPE_SQL = (
    "WITH s AS (" + STORE_SQL + ")\n"
    "SELECT _id, Product_Type FROM s WHERE Product_Type = 'Drone'"
)


def format_report_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-customer report with spend as two-decimal text."""
    return format_report(ops.top_customers(store_documents(spark, tables_dir), n=10, as_text=True))


FORMAT_REPORT_VALUES_SQL = (
    _TOP
    + "SELECT Customer_ID, Name, CAST(ROUND(exact, 2) AS DECIMAL(38, 2))::VARCHAR AS Total_Amount\n"
    "FROM t ORDER BY t.Total_Amount DESC, Customer_ID, Name LIMIT 10"
)


def export_report_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the average-order-value report as JSON lines (ISO dates, explicit
    nulls) to a new folder and return the lines read back."""
    report = ops.avg_order_value(store_documents(spark, tables_dir))
    path = fresh_dir(spark, "exports", "avg_order_value")
    export_records(report, path)
    return read_records(spark, path, "Date string, Avg_Order_Value double")


EXPORT_REPORT_JSON_SQL = (
    "WITH s AS (" + STORE_SQL + ")\n"
    "SELECT strftime(sale_day, '%Y-%m-%d') AS \"Date\", CAST(SUM(CAST(Total_Amount AS DECIMAL(38, 8))) AS DOUBLE) / "
    "NULLIF(COUNT(Total_Amount), 0) AS Avg_Order_Value\n"
    "FROM s WHERE sale_day IS NOT NULL GROUP BY sale_day"
)


def encode_rows_as_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored document as one JSON text value, the message form."""
    docs = store_documents(spark, tables_dir)
    return docs.select("_id", encode_row(*FIELD_NAMES).alias("value"))


# Jobs of this module, by name.
JOBS = (
    "read_store_normalised",
    "daily_sales",
    "daily_sales_in_range",
    "daily_sales_for_product_type",
    "daily_sales_for_category",
    "daily_sales_in_range_for_product_type",
    "product_popularity",
    "product_popularity_in_range",
    "top_customers",
    "avg_order_value",
    "order_status_distribution",
    "latest_transactions",
    "parse_sale_dates",
    "parse_amounts",
    "filter_date_range",
    "filter_product_type",
    "format_report_values",
    "export_report_json",
    "encode_rows_as_json",
)
