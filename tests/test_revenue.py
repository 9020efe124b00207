"""Revenue and menu-sales reports against reference SQL, plus hand-made edge rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.oracle import assert_matches, schema_of
from trencher.operators import revenue, sales
from trencher.plans import jobs
from trencher.sources import schemas

CASES = [
    (jobs.revenue_by_day, revenue.PAID_REVENUE_BY_DAY_SQL),
    (jobs.revenue_by_month, revenue.PAID_REVENUE_BY_MONTH_SQL),
    (jobs.revenue_by_year, revenue.PAID_REVENUE_BY_YEAR_SQL),
    (jobs.revenue_overview, revenue.REVENUE_OVERVIEW_SQL),
    (jobs.payment_status_breakdown, revenue.PAYMENT_STATUS_BREAKDOWN_SQL),
    (jobs.daily_revenue_detail, revenue.DAILY_REVENUE_DETAIL_SQL),
    (jobs.monthly_revenue_detail, revenue.MONTHLY_REVENUE_DETAIL_SQL),
    (jobs.invoice_stats, revenue.INVOICE_STATS_SQL),
    (jobs.top_revenue_days, revenue.TOP_REVENUE_DAYS_SQL),
    (jobs.dense_daily_revenue, revenue.DENSE_DAILY_REVENUE_SQL),
    (jobs.dense_yearly_revenue, revenue.DENSE_YEARLY_REVENUE_SQL),
    (jobs.revenue_by_dish, sales.DISH_REVENUE_SQL),
    (jobs.category_sales, sales.CATEGORY_SALES_SQL),
    (jobs.popular_dishes, sales.POPULAR_DISHES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_matches(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), sql, odd)


def _invoice(invoice_id, gross, discount, surcharge, status, issued_at, order_id=None):
    return (invoice_id, order_id or invoice_id, Decimal(gross), discount and Decimal(discount),
            surcharge and Decimal(surcharge), status, issued_at, "cash", None, None)


def test_net_may_be_negative_and_days_include_last_evening(spark):
    rows = [
        _invoice(1, "100", None, None, "paid", dt.datetime(2025, 3, 1, 12)),
        _invoice(2, "100", "30", "5", "paid", dt.datetime(2025, 3, 1, 23, 59)),
        _invoice(3, "100", "150", None, "paid", dt.datetime(2025, 3, 2, 9)),
        _invoice(4, "999", None, None, "unpaid", dt.datetime(2025, 3, 2, 9)),
        _invoice(5, "999", None, None, "Paid", dt.datetime(2025, 3, 2, 9)),  # not exactly 'paid'
        _invoice(6, "7", None, None, "paid", dt.datetime(2025, 3, 3, 0, 0)),  # outside the range
    ]
    invoices = spark.createDataFrame(rows, schemas.INVOICES)
    out = {r.day: (r.invoice_count, r.revenue) for r in revenue.revenue_by_day(invoices, "2025-03-01", "2025-03-02").collect()}
    assert out == {dt.date(2025, 3, 1): (2, Decimal("175.00")), dt.date(2025, 3, 2): (1, Decimal("-50.00"))}


def test_empty_period_overview_counts_are_null(spark):
    invoices = spark.createDataFrame([], schemas.INVOICES)
    row = revenue.revenue_overview(invoices, "2025-01-01", "2025-01-31").collect()[0]
    assert row.total_invoices == 0
    assert row.paid_count is None and row.paid_revenue is None and row.avg_paid is None
    stats = revenue.invoice_stats(invoices).collect()[0]
    assert stats.total_invoices == 0 and stats.total_amount is None


def test_dense_calendar_labels_and_reverse_range(spark):
    invoices = spark.createDataFrame([_invoice(1, "10", None, None, "paid", dt.datetime(2025, 1, 2, 8))], schemas.INVOICES)
    short = revenue.dense_daily_revenue(invoices, "2025-01-01", "2025-01-31").orderBy("day").collect()
    assert len(short) == 31 and short[0].label == "01/01" and short[1].revenue == Decimal("10.00")
    assert short[0].invoice_count == 0 and short[0].revenue == Decimal("0.00")
    long = revenue.dense_daily_revenue(invoices, "2025-01-01", "2025-02-01").orderBy("day").collect()
    assert len(long) == 32 and long[0].label == "01/01/25"
    assert revenue.dense_daily_revenue(invoices, "2025-02-01", "2025-01-01").count() == 0


def test_mean_price_rounds_half_away_from_zero(spark):
    invoices = spark.createDataFrame([_invoice(1, "109", None, None, "paid", dt.datetime(2025, 5, 5, 12))], schemas.INVOICES)
    lines = spark.createDataFrame(
        [(10, 1, 5, None, 1, Decimal("10"), Decimal("10"))]
        + [(11 + i, 1, 5, None, 1, Decimal("11"), Decimal("11")) for i in range(9)]
        + [(30, 1, None, 1001, 1, Decimal("500"), Decimal("500")), (31, 1, 6, None, 1, Decimal("1"), None)],
        schemas.ORDER_LINES,
    )
    dishes = spark.createDataFrame(
        [(5, "Pho", 1, Decimal("12"), "available", False, None, None),
         (6, "Tea", None, Decimal("1"), "available", True, None, None)],
        schemas.DISHES,
    )
    cats = spark.createDataFrame([(1, "Soup", None)], schemas.DISH_CATEGORIES)
    rows = sales.revenue_by_dish(invoices, lines, dishes, cats, "2025-01-01", "2025-12-31").collect()
    assert len(rows) == 1  # the uncategorised dish and the set line drop out
    r = rows[0]
    assert (r.total_quantity, r.total_revenue, r.order_count, r.avg_price, r.rank) == (10, Decimal("109.00"), 1, Decimal("11"), 1)


def test_revenue_by_dish_schema(spark, sf001):
    assert schema_of(jobs.revenue_by_dish(spark, sf001)) == [
        ("dish_id", "bigint"), ("dish_name", "string"), ("category_name", "string"), ("total_quantity", "bigint"),
        ("total_revenue", "decimal(28,2)"), ("order_count", "bigint"), ("avg_price", "decimal(18,0)"), ("rank", "int"),
    ]


def test_daily_revenue_sums_to_monthly_and_yearly(spark, sf01):
    from pyspark.sql import functions as F

    from trencher.sources.tables import load_table

    invoices = load_table(spark, sf01, "invoices")
    days = revenue.revenue_by_day(invoices, "2025-01-01", "2025-12-31").agg(F.sum("invoice_count"), F.sum("revenue")).first()
    months = revenue.revenue_by_month(invoices, 2025).agg(F.sum("invoice_count"), F.sum("revenue")).first()
    year = revenue.revenue_by_year(invoices, 2025, 2025).first()
    assert tuple(days) == tuple(months) == (year.invoice_count, year.revenue)


def test_shifted_day_labels(spark):
    invoices = spark.createDataFrame([_invoice(1, "10", None, None, "paid", dt.datetime(2025, 3, 1, 12))], schemas.INVOICES)
    true_day = revenue.revenue_by_day(invoices, "2025-03-01", "2025-03-01").first().day
    shifted = revenue.revenue_by_day(invoices, "2025-03-01", "2025-03-01", label_shift_days=1).first().day
    assert (true_day, shifted) == (dt.date(2025, 3, 1), dt.date(2025, 3, 2))


def test_span_stops_at_midnight_of_the_end_date(spark):
    from trencher.functions import expressions as X

    df = spark.createDataFrame([(dt.datetime(2025, 12, 31, 0, 0),), (dt.datetime(2025, 12, 31, 23, 59),)], "t timestamp_ntz")
    assert X.filter_span(df, "t", "2025-10-01 00:00", "2025-12-31 00:00").count() == 1
    assert X.filter_days(df, "t", "2025-10-01", "2025-12-31").count() == 2


def test_sets_without_category_are_kept(spark):
    invoices = spark.createDataFrame([_invoice(1, "500", None, None, "paid", dt.datetime(2025, 5, 5, 12))], schemas.INVOICES)
    lines = spark.createDataFrame([(1, 1, None, 1001, 2, Decimal("250"), Decimal("500"))], schemas.ORDER_LINES)
    sets = spark.createDataFrame([(1001, "Dinner", Decimal("250"), "17:00", "21:00", None, "active", None, None)],
                                 schemas.BUFFET_SETS)
    r = sales.revenue_by_set(invoices, lines, sets, "2025-01-01", "2025-12-31").first()
    assert (r.set_id, r.category_id, r.total_quantity, r.total_revenue, r.avg_price) == (
        1001, None, 2, Decimal("500.00"), Decimal("250"))
