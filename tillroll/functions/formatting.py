"""Display formatting of report values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.parsing import exact_sum, large_sum, money_sum


def format_money(c: Column | str) -> Column:
    """A number as text with exactly two decimals, rounded half away from zero,
    without thousands separators (``1234.5`` gives ``1234.50``)."""
    c = F.col(c) if isinstance(c, str) else c
    exact = F.coalesce(F.round(c.try_cast("decimal(38,10)"), 2), F.round(c.try_cast("decimal(38,2)"), 2))
    return F.coalesce(exact.try_cast("decimal(38,2)").cast("string"), F.format_string("%.2f", F.when(c.isNotNull(), c.cast("double"))))


def iso_text(c: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "yyyy-MM-dd")


def money_sum_text(c: Column | str) -> Column:
    """The sum of the non-null amounts as :func:`format_money` writes it, rounded
    from the exact sum, not from its double."""
    exact = F.coalesce(exact_sum(c), F.lit(0).cast("decimal(38,8)"))
    return F.when(large_sum(c).isNull(), F.round(exact, 2).cast("decimal(38,2)").cast("string")).otherwise(format_money(money_sum(c)))


def format_report(
    df: DataFrame, money: tuple[str, ...] = ("Total_Amount", "total_sales", "Avg_Order_Value")
) -> DataFrame:
    """A report ready for display: every date column as ``yyyy-MM-dd`` text
    and the ``money`` columns present as two-decimal text; other columns and
    the row order are unchanged, also money that is text already."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DateType):
            cols.append(iso_text(f.name).alias(f.name))
        elif f.name in money and not isinstance(f.dataType, T.StringType):
            cols.append(format_money(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
