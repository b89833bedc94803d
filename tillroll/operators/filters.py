"""Row filters of the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import SALE_MONTH, iso_date


def in_date_range(
    df: DataFrame, start: str | None = None, end: str | None = None, day_col: str = "sale_day"
) -> DataFrame:
    """Keep rows whose day lies in ``[start, end]`` (ISO ``yyyy-MM-dd`` text).

    The range applies only when both bounds are given; a lone bound is
    ignored. If a given bound is not a real ISO day nothing matches. Rows
    without a day never match a range.
    """
    if not (start and end):
        return df
    lo, hi = iso_date(start), iso_date(end)
    if lo is None or hi is None:
        return df.where(F.lit(False))
    rows = df.where(F.col(day_col).between(F.lit(lo), F.lit(hi)))
    if SALE_MONTH in df.columns:
        # A store laid out by month: the same range on the folder column
        # lets the reader skip the other months.
        rows = rows.where(F.col(SALE_MONTH).between(lo.strftime("%Y-%m"), hi.strftime("%Y-%m")))
    return rows


def for_value(df: DataFrame, col: str, value: str | None) -> DataFrame:
    """Keep rows whose ``col`` text equals ``value`` exactly (case, spaces and
    Unicode form matter; null never matches). An empty value keeps all rows."""
    if not value:
        return df
    return df.where(F.col(col) == F.lit(value))


def for_product_type(df: DataFrame, product_type: str | None) -> DataFrame:
    return for_value(df, "Product_Type", product_type)


def for_product_category(df: DataFrame, product_category: str | None) -> DataFrame:
    return for_value(df, "Product_Category", product_category)
