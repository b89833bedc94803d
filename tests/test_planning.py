import datetime

import pytest

from tests.sqlcheck import assert_same
from tillroll.operators import planning as ops
from tillroll.plans import planning as jobs
from tillroll.plans.reports import store_documents

LAST = datetime.date(2024, 12, 31)
DAILY = "Product_Category string, day date, total double"


def ago(n):
    return LAST - datetime.timedelta(n)


def plain_forecast(totals, last, days):
    """Both methods for one category, from its totals by day."""
    span = ops.RECENT_WEEKS * 7
    back = lambda n: totals.get(last - datetime.timedelta(n), 0.0)
    level, before = sum(map(back, range(span))), sum(back(n + ops.YEAR) for n in range(span))
    found = {}
    for n in range(1, days + 1):
        same = [back(k) for k in range(span) if (n + k) % 7 == 0]
        found[last + datetime.timedelta(n)] = {
            ops.RECENT: sum(same) / ops.RECENT_WEEKS,
            ops.YEAR_BEFORE: back(ops.YEAR - n) * level / before if before > 0 else None,
        }
    return found


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_late_sales_match_sql(spark, tables, request):
    folder = request.getfixturevalue(tables)
    assert_same(jobs.late_sales_report(spark, folder), folder, jobs.LATE_SALES_REPORT_SQL)


def test_delays_of_odd_deliveries(spark):
    at = lambda d: datetime.datetime(2024, 3, d, 12)
    rows = [("a", at(1).date(), at(4)), ("a", at(5).date(), at(4)), ("a", None, at(4)), ("a", at(1).date(), None)]
    found = ops.delivery_delays(spark.createDataFrame(rows, "source string, sale_day date, arrived timestamp"))
    assert {tuple(r) for r in found.collect()} == {("a", at(1).date(), 3, 2, -1, 3, 3), ("a", None, 1, 0, None, None, None)}


def test_forecast_equals_a_plain_one(spark, sf001):
    totals: dict[str, dict] = {}
    for r in ops.sales_by_category(store_documents(spark, sf001)).collect():
        totals.setdefault(r.Product_Category, {})[r.day] = r.total
    last, days = max(max(t) for t in totals.values()), 14
    found = jobs.sales_forecast(spark, sf001, weeks=2).collect()
    assert len(found) == days * len(totals)
    for category, known in totals.items():
        start = last - datetime.timedelta(days)
        tried = plain_forecast({d: t for d, t in known.items() if d <= start}, start, days)
        errors = {m: sum(abs(e[m] - known.get(d, 0.0)) for d, e in tried.items()) / days for m in (ops.RECENT, ops.YEAR_BEFORE)}
        expected = plain_forecast(known, last, days)
        for r in found:
            if r.Product_Category == category:
                assert r.method == min(errors, key=errors.get)
                assert r.typical_error == pytest.approx(errors[r.method], abs=0.01)
                assert r.expected == pytest.approx(expected[r.day][r.method], abs=0.01)


def test_each_category_uses_the_method_that_fits(spark):
    weekly = [("weekly", ago(n), 100.0 if n % 7 == 0 else 10.0) for n in range(200)]
    # Each month has a level of its own, which returns a year later.
    yearly = [("yearly", ago(n), 10.0 * (1 + n % ops.YEAR // 28 % 5)) for n in range(800)]
    found = ops.sales_forecast(spark.createDataFrame([*weekly, *yearly, ("new", ago(3), 8.0)], DAILY)).collect()
    rows = {(r.Product_Category, (r.day - LAST).days): r for r in found}
    assert len(rows) == 3 * 28
    assert {(r.Product_Category, r.method) for r in found} == {("weekly", ops.RECENT), ("yearly", ops.YEAR_BEFORE), ("new", ops.RECENT)}
    assert (rows["weekly", 7].expected, rows["weekly", 8].expected, rows["weekly", 7].typical_error) == (100.0, 10.0, 0.0)
    assert (rows["new", 4].expected, rows["new", 5].expected, rows["new", 4].typical_error) == (1.0, 0.0, None)


def test_forecast_without_sales_or_too_far_ahead(spark):
    nothing = spark.createDataFrame([], DAILY)
    assert ops.sales_forecast(nothing).collect() == []
    with pytest.raises(ValueError, match="53 weeks"):
        ops.sales_forecast(nothing, weeks=53)
