"""Retention, dishes ordered together, the sales fact table and revenue forecasts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.oracle import assert_matches, duck_rows
from trencher.operators import baskets, cohorts, facts, forecasts
from trencher.plans import jobs, maintenance
from trencher.sources.tables import load_table


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_reports_match_reference_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_matches(jobs.customer_retention(spark, root), cohorts.CUSTOMER_RETENTION_SQL, root)
    assert_matches(jobs.dishes_ordered_together(spark, root), baskets.DISHES_ORDERED_TOGETHER_SQL, root)
    assert_matches(maintenance.sales_facts(spark, root), facts.SALES_FACTS_SQL, root)


def test_lines_share_the_net_amount_exactly(spark):
    invoices = spark.createDataFrame(
        [(1, 1, "paid", "100.00", None), (2, 1, "paid", "10.00", "10.05"), (3, 2, "paid", "0.01", None), (4, 3, "paid", "7.00", None)],
        "invoice_id long, order_id long, payment_status string, gross string, discount string",
    ).withColumns({"gross": F.col("gross").cast("decimal(18,2)"), "discount": F.col("discount").cast("decimal(18,2)"),
                   "surcharge": F.lit(None).cast("decimal(18,2)"), "issued_at": F.lit("2026-06-01 12:00:00").cast("timestamp_ntz")})
    lines = spark.createDataFrame(
        [(1, 1, 5.0), (2, 1, 5.0), (3, 1, 5.0), (4, 1, -9.0), (5, 2, None), (6, 2, 0.0)], "line_id long, order_id long, amount double"
    ).withColumns({"amount": F.col("amount").cast("decimal(18,2)"), "dish_id": F.lit(1), "set_id": F.lit(None).cast("long"), "quantity": F.lit(1)})
    orders = spark.createDataFrame([(1, 1), (2, 9), (3, None)], "order_id long, table_id long")
    tables = spark.createDataFrame([(1, 7)], "table_id long, area_id long")
    got = {(r.invoice_id, r.line_id): (str(r.net_amount), r.area_id) for r in facts.sales_facts(invoices, orders, lines, tables).collect()}
    assert got == {
        (1, 1): ("33.33", 7), (1, 2): ("33.34", 7), (1, 3): ("33.33", 7), (1, 4): ("0.00", 7),
        (2, 1): ("-0.02", 7), (2, 2): ("-0.01", 7), (2, 3): ("-0.02", 7), (2, 4): ("0.00", 7),
        (3, 5): ("0.01", None), (3, 6): ("0.00", None), (4, None): ("7.00", None),
    }


#: What the forecast must beat: the area's mean on the same weekday in the four weeks before.
SIMPLE_FORECAST_SQL = """
WITH revenue AS (
  SELECT t.area_id, CAST(i.issued_at AS DATE) AS day, sum(coalesce(gross, 0) - coalesce(discount, 0) + coalesce(surcharge, 0)) AS revenue
  FROM invoices i JOIN sales_orders o USING (order_id) JOIN dining_tables t ON t.table_id = o.table_id
  WHERE payment_status = 'paid' GROUP BY 1, 2),
days AS (SELECT area_id, CAST(unnest(generate_series(DATE '2026-06-03', DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS day FROM areas)
SELECT d.area_id, d.day, coalesce((SELECT sum(r.revenue) FROM revenue r WHERE r.area_id = d.area_id AND dayofweek(r.day) = dayofweek(d.day)
                            AND r.day >= DATE '2026-05-06' AND r.day < DATE '2026-06-03'), 0) / 4 AS simple, coalesce(a.revenue, 0) AS actual
FROM days d LEFT JOIN revenue a ON a.area_id = d.area_id AND a.day = d.day
"""


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_the_mean_of_the_last_weeks(spark, folder):
    root = os.path.join(data_root(), folder)
    got = maintenance.forecast_revenue(spark, root).collect()
    areas = load_table(spark, root, "areas").count()
    assert len(got) == len({(r.area_id, r.day) for r in got}) == areas * 56
    assert {r.day for r in got} == {dt.date(2026, 6, 3) + dt.timedelta(days=n) for n in range(56)}
    assert all(r.forecast >= 0 and (r.actual is None) == (r.day >= dt.date(2026, 7, 1)) for r in got)
    simple = {(area, day): (float(guess), actual) for area, day, guess, actual in duck_rows(SIMPLE_FORECAST_SQL, root)[1]}
    tried = [r for r in got if r.actual is not None]
    assert all(simple[r.area_id, r.day][1] == r.actual for r in tried)
    ours = sum((r.forecast - float(r.actual)) ** 2 for r in tried)
    assert ours < sum((guess - float(actual)) ** 2 for guess, actual in simple.values())


def test_forecast_reads_earlier_days_only_and_survives_empty_history(spark):
    areas = spark.createDataFrame([(1,), (2,)], "area_id long")
    schema = "area_id long, day date, revenue decimal(38,2)"
    first = dt.date(2026, 7, 1)
    past = [(1, first - dt.timedelta(days=n), Decimal(70)) for n in range(29, 129)]
    plain, changed = (
        {(r.area_id, r.day): r.forecast for r in forecasts.forecast_revenue(areas, spark.createDataFrame(past + later, schema), first).collect() if r.actual is not None}
        for later in ([], [(1, dt.date(2026, 6, 3), Decimal(9999)), (2, dt.date(2026, 6, 30), Decimal(-5))])
    )
    assert plain == changed
    assert all(abs(value - 70) < 7 if area == 1 else value == 0 for (area, _), value in plain.items())
    nothing = forecasts.forecast_revenue(areas, spark.createDataFrame([], schema), first).collect()
    assert len(nothing) == 112 and all(r.forecast == 0 for r in nothing)
