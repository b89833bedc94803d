"""Refunds beside the sales that they undo."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import exact_sum, large_sum, money_sum, utc_day

SALE_KEY = ("Transaction_ID", "Product_Type")


def _month(day: Column) -> Column:
    return F.trunc(day, "month").alias("month")


def refund_report(sales: DataFrame, refunds: DataFrame) -> DataFrame:
    """Refunds per product type and month, with the sales undone.

    A logged refund undoes the sale line with its transaction and exactly its
    product type; of several lines, the one with the smallest ``_id``. Stored sales
    with a negative amount are refunds that name no sale. Missing product types
    and months form groups of their own. A sale that several refunds undo counts
    once in each line of the report. Months are those of UTC.
    """
    lines = sales.where("Total_Amount > 0").dropna(subset=SALE_KEY)
    undone = lines.groupBy(*SALE_KEY).agg(F.min(F.struct(F.col("_id").alias("id"), F.col("Total_Amount").alias("total"))).alias("sale"))
    logged = refunds.select(*SALE_KEY, _month(utc_day("refunded_at")), "amount")
    # Refunds that cannot name a sale are kept out of the join, where they would all meet in one task.
    complete = F.col(SALE_KEY[0]).isNotNull() & F.col(SALE_KEY[1]).isNotNull()
    columns = ("Product_Type", "month", "amount", "sale")
    nothing = F.lit(None).cast(undone.schema["sale"].dataType).alias("sale")
    negative = sales.where("Total_Amount < 0").select("Product_Type", _month(F.col("sale_day")), (-F.col("Total_Amount")).alias("amount"), nothing)
    found = (
        logged.where(complete).join(undone, list(SALE_KEY), "left").select(*columns)
        .unionByName(logged.where(~complete).withColumn("sale", nothing).select(*columns))
        .unionByName(negative)
    )
    # One row for each sale in each line first, so that its total counts once.
    paid_back = F.nanvl("amount", F.lit(None))
    by_sale = found.groupBy("Product_Type", "month", "sale").agg(
        F.count("*").alias("refunds"), exact_sum(paid_back).alias("exact"), large_sum(paid_back).alias("large")
    )
    return by_sale.groupBy("Product_Type", "month").agg(
        F.sum("refunds").alias("refunds"),
        (F.coalesce(F.sum("exact").cast("double"), F.lit(0.0)) + F.coalesce(F.sum("large"), F.lit(0.0))).alias("refunded"),
        F.sum(F.when(F.col("sale").isNull(), F.col("refunds")).otherwise(0)).alias("unmatched"),
        F.count("sale").alias("sales"),
        money_sum("sale.total").alias("sales_amount"),
    )
