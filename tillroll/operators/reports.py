"""The shop's reports over normalised transactions.

Each report is one grouped aggregation: Spark runs a partial aggregate in every
map task before the shuffle, so a hot key (the walk-in account, a best-selling
product) costs one row per task in the shuffle, not one per sale. Money is
summed exactly (see :func:`tillroll.functions.money_sum`). Group keys that are
null are left out; empty inputs give empty results with the same schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.formatting import money_sum_text
from tillroll.functions.parsing import money_sum
from tillroll.operators.filters import for_product_category, for_product_type, in_date_range
from tillroll.schema import FEED_FIELDS


def daily_sales(
    df: DataFrame,
    start: str | None = None,
    end: str | None = None,
    product_type: str | None = None,
    product_category: str | None = None,
) -> DataFrame:
    """Total sales per day present, day ascending: ``(Date, Total_Amount)``.

    Optional filters: an inclusive ISO date range (both bounds or none), an
    exact product type and an exact product category.
    """
    rows = in_date_range(df, start, end)
    rows = for_product_type(rows, product_type)
    rows = for_product_category(rows, product_category)
    return (
        rows.where(F.col("sale_day").isNotNull())
        .groupBy(F.col("sale_day").alias("Date"))
        .agg(money_sum("Total_Amount").alias("Total_Amount"))
        .orderBy("Date")
    )


def product_popularity(df: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Product types by revenue (not units), highest first, ties by name:
    ``(product, total_sales)``. Without a range every row counts, also rows
    without a valid day."""
    rows = in_date_range(df, start, end)
    return (
        rows.where(F.col("Product_Type").isNotNull())
        .groupBy(F.col("Product_Type").alias("product"))
        .agg(money_sum("Total_Amount").alias("total_sales"))
        .orderBy(F.desc("total_sales"), F.asc("product"))
    )


def top_customers(df: DataFrame, n: int = 10, as_text: bool = False) -> DataFrame:
    """The ``n`` biggest spenders by (customer id, name) pair:
    ``(Customer_ID, Name, Total_Amount)``. Ties by id, then name. With
    ``as_text``, the spend is text with two decimals, rounded from the exact sum."""
    shown = money_sum_text("Total_Amount") if as_text else money_sum("Total_Amount")
    return (
        df.where(F.col("Customer_ID").isNotNull() & F.col("Name").isNotNull())
        .groupBy("Customer_ID", "Name")
        .agg(shown.alias("shown"), money_sum("Total_Amount").alias("spent"))
        .orderBy(F.desc("spent"), F.asc("Customer_ID"), F.asc("Name"))
        .limit(n)
        .select("Customer_ID", "Name", F.col("shown").alias("Total_Amount"))
    )


def avg_order_value(df: DataFrame) -> DataFrame:
    """Mean amount per day over rows (sale lines, not orders), day ascending:
    ``(Date, Avg_Order_Value)``; null for a day whose amounts are all missing."""
    n = F.count("Total_Amount")
    total = money_sum("Total_Amount")
    return (
        df.where(F.col("sale_day").isNotNull())
        .groupBy(F.col("sale_day").alias("Date"))
        .agg(F.when(n > 0, total / n).alias("Avg_Order_Value"))
        .orderBy("Date")
    )


def order_status_distribution(df: DataFrame) -> DataFrame:
    """Rows per order status, most frequent first, ties by status:
    ``(Order_Status, Count)``."""
    return (
        df.where(F.col("Order_Status").isNotNull())
        .groupBy("Order_Status")
        .agg(F.count(F.lit(1)).alias("Count"))
        .orderBy(F.desc("Count"), F.asc("Order_Status"))
    )


def latest(df: DataFrame, n: int = 20, order_by: tuple[str, ...] = ("_id",), cols: tuple[str, ...] | None = None) -> DataFrame:
    """The ``n`` latest-arrived rows, newest first, by the arrival key
    ``order_by`` (compared descending, column by column).

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its own
    ``n`` best rows, so no full sort or shuffle of the input happens.
    """
    keep = list(order_by) + list(cols if cols is not None else FEED_FIELDS)
    return df.orderBy(*[F.desc(c) for c in order_by]).limit(n).select(*keep)
