"""Documents, set sales and audits against reference SQL, plus edge rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.oracle import assert_matches
from trencher.operators import documents, quality, sales
from trencher.plans import jobs
from trencher.sources import schemas

CASES = [
    (jobs.invoice_lines, documents.INVOICE_LINES_SQL),
    (jobs.invoice_statements, documents.INVOICE_STATEMENTS_SQL),
    (jobs.kitchen_tickets, documents.KITCHEN_TICKETS_SQL),
    (jobs.booking_items, documents.BOOKING_ITEMS_SQL),
    (jobs.revenue_by_set, sales.SET_REVENUE_SQL),
    (jobs.orphan_references, quality.ORPHAN_REFERENCES_SQL),
    (jobs.serving_hours_audit, quality.SERVING_HOURS_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_matches(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), sql, odd)


def test_dataset_audit_counts_every_table(spark, sf01):
    rows = {r.table_name: r for r in jobs.dataset_audit(spark, sf01).collect()}
    assert set(rows) == set(schemas.TABLES)
    assert all(r.present and r.missing_columns == [] and r.retyped_columns == [] for r in rows.values())
    assert rows["bookings"].row_count == spark.read.parquet(f"{sf01}/bookings.parquet").count()


def test_statement_repairs_missing_values(spark):
    inv = spark.createDataFrame([(1, 10, Decimal("0"), Decimal("5"), None, "paid", dt.datetime(2025, 1, 1), None, None, None)],
                                schemas.INVOICES)
    orders = spark.createDataFrame([(10, None, "n", dt.datetime(2025, 1, 1), None, None)], schemas.SALES_ORDERS)
    lines = spark.createDataFrame(
        [(1, 10, 1, None, 0, Decimal("100"), None), (2, 10, 9, None, 2, Decimal("10"), Decimal("20"))], schemas.ORDER_LINES)
    dishes = spark.createDataFrame([(1, "Pho", 1, Decimal("100"), "available", False, None, None)], schemas.DISHES)
    sets = spark.createDataFrame([], schemas.BUFFET_SETS)
    r = documents.invoice_statements(inv, orders, lines, dishes, sets).first()
    assert [(x.line_no, x.name, x.quantity, x.amount) for x in r.lines] == [
        (1, "Pho", 1, Decimal("100.00")), (2, "Món ăn", 2, Decimal("20.00"))]
    assert (r.subtotal, r.total, r.document_number) == (Decimal("120.00"), Decimal("115.00"), "HD1")


def test_serving_hours_wrap_past_midnight(spark):
    sets = spark.createDataFrame([(1001, "Late", Decimal("1"), "18:00", "2:00", None, "active", None, None)],
                                 schemas.BUFFET_SETS)
    orders = spark.createDataFrame(
        [(i, None, None, dt.datetime(2025, 1, 1, h, m), None, None) for i, (h, m) in enumerate([(1, 0), (2, 0), (2, 1), (12, 0), (18, 0)])],
        schemas.SALES_ORDERS)
    lines = spark.createDataFrame([(i, i, None, 1001, 1, Decimal("1"), Decimal("1")) for i in range(5)], schemas.ORDER_LINES)
    outside = {r.order_id for r in quality.serving_hours_audit(lines, orders, sets).collect()}
    assert outside == {2, 3}
    strict = {r.order_id for r in quality.serving_hours_audit(lines, orders, sets, wrap=False).collect()}
    assert strict == {0, 1, 2, 3, 4}
