"""What the sales tell about customers: who they are, when they come, and what
they buy together."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import broadcast_if_small

PROFILE = ("Name", "Email", "Phone", "Address", "City", "State", "Zipcode", "Country", "Age", "Gender", "Income", "Customer_Segment")


def customer_directory(records: DataFrame, arrived: str = "arrived", fields: Iterable[str] = PROFILE) -> DataFrame:
    """One row per ``Customer_ID`` with the last known value of each field.

    Each field on its own takes the last-arrived value that is not null, so a
    late record with gaps hides nothing. An unknown arrival counts as the oldest,
    and of different values that arrived together the greatest wins, so the order
    of reading doesn't matter. Records without a customer are left out. A
    customer's records are combined where they lie first, however many there are.
    """

    def last_known(field: str) -> Column:
        known = F.when(F.col(field).isNotNull(), F.struct(F.col(arrived).alias("at"), F.col(field).alias("value")))
        return F.max(known)["value"].alias(field)

    return records.where("Customer_ID IS NOT NULL").groupBy("Customer_ID").agg(
        *map(last_known, fields), F.count("*").alias("records"), F.max(arrived).alias("last_arrived")
    )


def purchase_gaps(sales: DataFrame) -> DataFrame:
    """The days between each customer's visits and since the last one.

    A visit is a day with at least one sale. A customer's visits are at most the
    calendar's days, which bounds each list. ``days_away`` counts up to the latest
    sale day of all sales, also of those without a customer. A customer with one
    visit has no gaps.
    """
    latest = sales.agg(F.max("sale_day")).first()[0]
    days = F.array_sort(F.collect_set("sale_day"))
    visits = sales.where("Customer_ID IS NOT NULL AND sale_day IS NOT NULL").groupBy("Customer_ID").agg(days.alias("days"))
    gaps = F.transform(F.slice("days", 2, F.size("days")), lambda day, i: F.date_diff(day, F.get("days", i)))
    found = visits.withColumn("gaps", gaps).withColumn("ordered", F.array_sort("gaps"))
    count = F.size("gaps")
    middle = (F.get("ordered", F.floor((count - 1) / 2).cast("int")) + F.get("ordered", F.floor(count / 2).cast("int"))) / 2
    return found.select(
        "Customer_ID",
        F.size("days").cast("long").alias("visits"),
        F.array_min("days").alias("first_visit"),
        F.array_max("days").alias("last_visit"),
        "gaps",
        F.when(count > 0, middle).alias("median_gap"),
        F.array_max("gaps").alias("longest_gap"),
        F.date_diff(F.lit(latest).cast("date"), F.array_max("days")).alias("days_away"),
    )


def bought_together(sales: DataFrame) -> DataFrame:
    """For every product type, those that its buyers also buy.

    ``confidence`` is the share of the product's buyers who buy the other one
    too, and ``lift`` how much more often that is than among all customers. A
    customer's products are at most the catalogue, which bounds what one customer
    adds, and counts are combined before they are shuffled.
    """
    bought = sales.where("Customer_ID IS NOT NULL AND Product_Type IS NOT NULL")
    baskets = bought.groupBy("Customer_ID").agg(F.collect_set("Product_Type").alias("basket"))
    both = baskets.select("basket", F.explode("basket").alias("product")).select("product", F.explode("basket").alias("also_bought"))
    common = both.groupBy("product", "also_bought").agg(F.count("*").alias("common_buyers"))
    buyers = common.where("product = also_bought").select(F.col("product").alias("type"), F.col("common_buyers").alias("buyers"))
    buyers, customers = broadcast_if_small(buyers), F.broadcast(baskets.agg(F.count("*").alias("customers")))
    pairs = (
        common.where("product <> also_bought")
        .join(buyers.withColumnRenamed("type", "product"), "product")
        .join(buyers.toDF("also_bought", "other_buyers"), "also_bought")
        .join(customers)
    )
    return pairs.select(
        "product",
        "also_bought",
        "buyers",
        "common_buyers",
        (F.col("common_buyers") / F.col("buyers")).alias("confidence"),
        # Written so that both directions of a pair give the same number.
        (F.col("common_buyers") * F.col("customers") / (F.col("buyers") * F.col("other_buyers"))).alias("lift"),
    )
