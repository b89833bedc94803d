"""Jobs about customers and their purchases: a directory, gaps between visits,
products bought together, and refunds beside the sales they undo."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import customers as ops
from tillroll.operators import refunds
from tillroll.plans.ingest import decoded_messages, document_arrival
from tillroll.plans.reports import store_documents
from tillroll.plans.sql import MESSAGES_SQL, MONEY_SUM_SQL, STORE_SQL
from tillroll.sources.tables import read_table, stored


def build_customer_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per customer from all stored and newly arrived sales, with the
    last known contact details and profile, written as a table."""
    documents = store_documents(spark, tables_dir).select("Customer_ID", *ops.PROFILE, document_arrival("_id").alias("arrived"))
    messages = decoded_messages(spark, tables_dir).select("Customer_ID", *ops.PROFILE, F.col("timestamp").alias("arrived"))
    directory = ops.customer_directory(documents.unionByName(messages))
    return stored(directory, "customer_directory")


def _last_known_sql(field: str) -> str:
    return f'(MAX(struct_pack(a := known, v := "{field}")) FILTER (WHERE "{field}" IS NOT NULL)).v AS "{field}"'


_PROFILE = ", ".join(f'"{f}"' for f in ops.PROFILE)

BUILD_CUSTOMER_DIRECTORY_SQL = (
    "WITH s AS (SELECT Customer_ID, " + _PROFILE + ",\n"
    "  CASE WHEN regexp_full_match(left(_id, 8), '[0-9a-fA-F]{8}') THEN to_timestamp(('0x' || left(_id, 8))::BIGINT) END AS arrived\n"
    "FROM (" + STORE_SQL + ")\nUNION ALL SELECT Customer_ID, " + _PROFILE + ', "timestamp" FROM (' + MESSAGES_SQL + ")),\n"
    "k AS (SELECT *, COALESCE(arrived, TIMESTAMPTZ '0001-01-01 00:00:00+00') AS known FROM s WHERE Customer_ID IS NOT NULL)\n"
    "SELECT Customer_ID, " + ",\n  ".join(map(_last_known_sql, ops.PROFILE)) + ",\n"
    "  COUNT(*) AS records, MAX(arrived) AS last_arrived FROM k GROUP BY Customer_ID"
)


def customer_purchase_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between each customer's visits and since the last one, for spotting
    customers who stay away."""
    return ops.purchase_gaps(store_documents(spark, tables_dir))


CUSTOMER_PURCHASE_GAPS_SQL = (
    "WITH s AS (" + STORE_SQL + "),\n"
    "v AS (SELECT DISTINCT Customer_ID, sale_day FROM s WHERE Customer_ID IS NOT NULL AND sale_day IS NOT NULL),\n"
    "g AS (SELECT *, (sale_day - LAG(sale_day) OVER (PARTITION BY Customer_ID ORDER BY sale_day))::INTEGER AS gap FROM v)\n"
    "SELECT Customer_ID, COUNT(*) AS visits, MIN(sale_day) AS first_visit, MAX(sale_day) AS last_visit,\n"
    "  COALESCE(LIST(gap ORDER BY sale_day) FILTER (WHERE gap IS NOT NULL), []) AS gaps, MEDIAN(gap) AS median_gap, MAX(gap) AS longest_gap,\n"
    "  ((SELECT MAX(sale_day) FROM s) - MAX(sale_day))::INTEGER AS days_away FROM g GROUP BY Customer_ID"
)


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every product type, the others that its buyers also buy, and how much
    more often than other customers."""
    return ops.bought_together(store_documents(spark, tables_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = (
    "WITH b AS (SELECT DISTINCT Customer_ID, Product_Type AS p FROM (" + STORE_SQL + ")\n"
    "  WHERE Customer_ID IS NOT NULL AND Product_Type IS NOT NULL),\n"
    "n AS (SELECT p, COUNT(*) AS buyers FROM b GROUP BY p),\n"
    "c AS (SELECT x.p AS product, y.p AS also_bought, COUNT(*) AS common_buyers FROM b x JOIN b y USING (Customer_ID) WHERE x.p <> y.p GROUP BY ALL)\n"
    "SELECT product, also_bought, n.buyers, common_buyers, common_buyers / n.buyers AS confidence,\n"
    "  common_buyers * (SELECT COUNT(DISTINCT Customer_ID) FROM b) / (n.buyers * o.buyers) AS lift\n"
    "FROM c JOIN n ON n.p = product JOIN n o ON o.p = also_bought"
)


def refund_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds per product type and month, beside the sales they undo."""
    return refunds.refund_report(store_documents(spark, tables_dir), read_table(spark, tables_dir, "txn_refunds"))


REFUND_REPORT_SQL = (
    "WITH s AS (" + STORE_SQL + "),\n"
    "l AS (SELECT Transaction_ID, Product_Type, MIN(_id) AS sale, ARG_MIN(Total_Amount, _id) AS total FROM s\n"
    "  WHERE Total_Amount > 0 GROUP BY Transaction_ID, Product_Type),\n"
    "r AS (SELECT t.Product_Type, date_trunc('month', t.refunded_at)::DATE AS \"month\", t.amount, l.sale, l.total\n"
    "  FROM txn_refunds t LEFT JOIN l ON t.Transaction_ID = l.Transaction_ID AND t.Product_Type = l.Product_Type\n"
    "  UNION ALL SELECT Product_Type, date_trunc('month', sale_day)::DATE, -Total_Amount, NULL, NULL FROM s WHERE Total_Amount < 0),\n"
    "o AS (SELECT Product_Type, \"month\", sale, ANY_VALUE(total) AS total, COUNT(*) AS refunds,\n"
    "  SUM(CASE WHEN NOT isnan(amount) THEN amount::DECIMAL(38, 8) END) AS paid FROM r GROUP BY Product_Type, \"month\", sale)\n"
    "SELECT Product_Type, \"month\", SUM(refunds)::BIGINT AS refunds, COALESCE(SUM(paid)::DOUBLE, 0.0) AS refunded,\n"
    "  COALESCE(SUM(refunds) FILTER (WHERE sale IS NULL), 0)::BIGINT AS unmatched, COUNT(sale) AS sales,\n"
    "  " + MONEY_SUM_SQL.format(c="total") + " AS sales_amount FROM o GROUP BY Product_Type, \"month\""
)


# Jobs of this module, by name.
JOBS = (
    "build_customer_directory",
    "customer_purchase_gaps",
    "products_bought_together",
    "refund_report",
)
