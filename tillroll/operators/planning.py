"""What to expect: how late sales are delivered, and the sales of the next weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import money_sum, utc_day

# A year of whole weeks, so that weekdays meet the same weekdays.
YEAR = 364
# The weeks that tell the present level of sales.
RECENT_WEEKS = 8
RECENT, YEAR_BEFORE = "recent weeks", "year before"


def delivery_delays(deliveries: DataFrame) -> DataFrame:
    """Days from sale to arrival, by source and month of arrival.

    ``deliveries`` has ``source``, ``sale_day`` and ``arrived``. Each delivery
    counts, also of a sale that came before. ``dated`` of them have both days, and
    only those have a delay, which is below zero for a sale dated after its
    arrival. Deliveries with an unknown arrival form a group without a month. A
    group's delays are held as counts by day, however many sales it has.
    """
    day = utc_day("arrived")
    rows = deliveries.select("source", F.trunc(day, "month").alias("month"), F.date_diff(day, "sale_day").alias("delay"))
    return rows.groupBy("source", "month").agg(
        F.count("*").alias("deliveries"),
        F.count("delay").alias("dated"),
        F.expr("CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY delay) AS INT)").alias("median_days"),
        F.expr("CAST(percentile_disc(0.99) WITHIN GROUP (ORDER BY delay) AS INT)").alias("days_for_99_percent"),
        F.max("delay").alias("longest_days"),
    )


def sales_by_category(sales: DataFrame) -> DataFrame:
    """``(Product_Category, day, total)``: one row for each category and day with
    sales. Sales without a category or a day are left out."""
    dated = sales.dropna(subset=["Product_Category", "sale_day"])
    return dated.groupBy("Product_Category", F.col("sale_day").alias("day")).agg(money_sum("Total_Amount").alias("total"))


def _expected(daily: DataFrame, last: Column, days: int) -> DataFrame:
    """What each method expects of the ``days`` after ``last``, from the days up to it."""
    known = daily.where(F.col("day") <= last).withColumn("ago", F.date_diff(last, "day"))
    recent, span = F.col("ago") < RECENT_WEEKS * 7, F.col("ago") - YEAR
    levels = known.groupBy("Product_Category").agg(
        F.coalesce(F.sum(F.when(recent, F.col("total"))), F.lit(0.0)).alias("level"),
        F.sum(F.when(span.between(0, RECENT_WEEKS * 7 - 1), F.col("total"))).alias("level_before"),
    )
    weekdays = known.where(recent).groupBy("Product_Category", F.weekday("day").alias("weekday")).agg((F.sum("total") / RECENT_WEEKS).alias("usual"))
    before = known.select("Product_Category", F.date_add("day", YEAR).alias("day"), F.col("total").alias("then"))
    ahead = levels.withColumn("day", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, days)))).withColumn("weekday", F.weekday("day"))
    grown = F.when(F.col("level_before") > 0, F.coalesce("then", F.lit(0.0)) * F.col("level") / F.col("level_before"))
    methods = F.create_map(F.lit(RECENT), F.coalesce("usual", F.lit(0.0)), F.lit(YEAR_BEFORE), grown)
    joined = ahead.join(weekdays, ["Product_Category", "weekday"], "left").join(before, ["Product_Category", "day"], "left")
    return joined.select("Product_Category", "day", F.explode(methods).alias("method", "expected"))


def sales_forecast(daily: DataFrame, weeks: int = 4) -> DataFrame:
    """Expected sales of each category for the ``weeks`` after the last day.

    ``daily`` has one row per category and day (see :func:`sales_by_category`); a
    day without one had no sales. Two methods are tried: the mean of the same
    weekday in the last eight weeks, and the same weekday a year before, scaled by
    how much sales have grown since. Both first forecast the last ``weeks`` that
    are known, from what came before. The one that was closer is used, and its
    mean error a day is given as ``typical_error``. A category that is new in
    those weeks has no error and goes by its recent weeks. ``daily`` is read
    several times, so pass a stored table. An empty one gives an empty result.
    """
    days = weeks * 7
    if not 0 < days <= YEAR:
        raise ValueError(f"cannot forecast {weeks} weeks: at least 1 and at most {YEAR // 7}")
    last = F.lit(daily.agg(F.max("day")).first()[0]).cast("date")
    tried = _expected(daily, F.date_sub(last, days), days).join(daily, ["Product_Category", "day"], "left")
    error = F.avg(F.abs(F.col("expected") - F.coalesce("total", F.lit(0.0))))
    errors = tried.where("expected IS NOT NULL").groupBy("Product_Category", "method").agg(F.round(error, 2).alias("error"))
    best = errors.groupBy("Product_Category").agg(F.min(F.struct("error", "method")).alias("best"))
    chosen = F.coalesce("best.method", F.lit(RECENT))
    return (
        _expected(daily, last, days)
        .join(best, "Product_Category", "left")
        .where(F.col("method") == chosen)
        .select("Product_Category", "day", F.round("expected", 2).alias("expected"), "method", F.col("best.error").alias("typical_error"))
    )
