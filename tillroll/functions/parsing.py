"""Lenient parsing and missing-value rules, as JVM-side column expressions.

Bad input never stops a job: every parser here yields null instead of raising,
also with ANSI mode on.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import MISSING_TEXT

# Sale dates: month/day/four-digit year, one or two digits for month and day.
SALE_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
SALE_DATE_FORMAT = "M/d/yyyy"

# A plain decimal number: optional sign, digits, optional fraction, optional
# exponent. Rejects NaN, Infinity, commas, blanks, line breaks and type suffixes.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"

# Money is summed exactly as a decimal and rounded to double once, so a total
# does not depend on the order rows arrive in (partitions, retries, engines).
# Amounts of this size or more do not fit: they are summed as doubles and added.
LARGE_AMOUNT = 1e18
MONEY = T.DecimalType(28, 8)

_ISO_BOUND = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """A double with NaN and infinity turned into null."""
    c = _col(c)
    return F.when(F.abs(c) < F.lit(float("inf")), c)


def missing_text_to_null(c: Column | str) -> Column:
    """Text with the quoted ``"NaN"`` marker turned into null; other text is kept exactly."""
    c = _col(c)
    return F.when(c != F.lit(MISSING_TEXT), c)


def whole_number(c: Column | str) -> Column:
    """A double as ``bigint`` when it is a whole number in range, else null."""
    c = _col(c)
    return F.when(~F.isnan(c) & (c == F.round(c, 0)), c.try_cast("bigint"))


def parse_sale_day(c: Column | str) -> Column:
    """Month/day/four-digit-year text to a date; anything else (impossible
    days, day-first, ISO text, blanks, padding) gives null."""
    c = _col(c)
    return F.when(c.rlike(SALE_DATE_PATTERN), F.try_to_date(c, SALE_DATE_FORMAT))


# Month of the sale day, used to lay out stores by month.
SALE_MONTH = "sale_month"


def sale_month(day: Column | str) -> Column:
    """The ``yyyy-MM`` month of a date (null for a null date)."""
    return F.date_format(_col(day), "yyyy-MM")


def parse_amount(c: Column | str) -> Column:
    """Amount text (or a double) to a finite double; anything else gives null."""
    c = _col(c)
    as_double = c.try_cast("double")
    finite = F.when(~F.isnan(as_double) & (F.abs(as_double) < F.lit(float("inf"))), as_double)
    return F.when(c.cast("string").rlike(DECIMAL_PATTERN), finite)


def parse_customer_ref(c: Column | str) -> Column:
    """A typed customer reference to a customer id (``bigint``).

    Surrounding spaces are ignored; the text must be a plain decimal number
    equal to a whole number (``519076``, ``00519076``, ``519076.0``, ``5.19076e5``).
    """
    t = F.trim(_col(c))
    exact = t.try_cast(T.DecimalType(38, 10))
    whole = F.when(exact == F.floor(exact), exact.try_cast("bigint"))
    return F.when(t.rlike(DECIMAL_PATTERN), whole)


def exact_sum(c: Column | str) -> Column:
    """Exact decimal sum of the amounts below ``LARGE_AMOUNT``; null if none."""
    c = _col(c)
    return F.sum(F.when(F.abs(c) < LARGE_AMOUNT, c.try_cast(MONEY)))


def large_sum(c: Column | str) -> Column:
    """Sum of the amounts from ``LARGE_AMOUNT`` on, as a double; null if none."""
    c = _col(c)
    return F.sum(F.when(F.abs(c) >= LARGE_AMOUNT, c))


def money_sum(c: Column | str) -> Column:
    """Sum of the non-null amounts, as a double; 0 when all are null."""
    return F.coalesce(exact_sum(c).cast("double"), F.lit(0.0)) + F.coalesce(large_sum(c), F.lit(0.0))


def utc_day(time: Column | str) -> Column:
    """The day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def iso_date(text: str | None) -> _dt.date | None:
    """A ``yyyy-MM-dd`` bound as a date, or None when it is not a real day."""
    if text is None or not _ISO_BOUND.match(text):
        return None
    try:
        return _dt.date.fromisoformat(text)
    except ValueError:
        return None
