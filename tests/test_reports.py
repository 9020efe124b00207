"""Booking, venue and customer reports against reference SQL, plus edge rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from trencher.operators import bookings, customers
from trencher.sources import schemas


def _booking(booking_id, status, starts_at, table_id=1, customer_id=None, channel="online", party=2):
    row = dict.fromkeys(schemas.BOOKINGS.fieldNames())
    row.update(booking_id=booking_id, status=status, starts_at=starts_at, table_id=table_id,
               customer_id=customer_id, channel=channel, party_size=party, created_at=starts_at,
               updated_at=starts_at, token=f"t{booking_id}")
    return tuple(row[f] for f in schemas.BOOKINGS.fieldNames())


def test_empty_booking_report_has_zero_counts_and_null_mean(spark):
    empty = spark.createDataFrame([], schemas.BOOKINGS)
    r = bookings.booking_report(empty, "2025-12-01", "2025-12-31").collect()[0]
    assert (r.total, r.pending, r.cancelled, r.cancel_rate, r.online) == (0, 0, 0, Decimal("0.00"), 0)
    assert r.avg_party_size is None


def test_linked_invoices_count_twice(spark):
    b = spark.createDataFrame([_booking(1, "completed", dt.datetime(2025, 12, 20, 18))], schemas.BOOKINGS)
    inv = spark.createDataFrame(
        [(10, 1, Decimal("5"), None, None, "paid", dt.datetime(2025, 12, 20, 20), None, 1, Decimal("5")),
         (11, 2, Decimal("7"), None, None, "paid", dt.datetime(2025, 12, 20, 20), None, 1, Decimal("7"))],
        schemas.INVOICES)
    r = bookings.booking_day_stats(b, inv, "2025-12-20").collect()[0]
    assert (r.waiting, r.completed, r.paid_amount) == (0, 2, Decimal("12.00"))


def test_top_customers_by_count_and_recency(spark, sf01):
    from trencher.sources.tables import load_table

    tables = [load_table(spark, sf01, n) for n in ("customers", "tiers", "bookings", "invoices")]
    by_count = customers.top_customers(*tables, "2025-10-01 00:00", "2025-12-31 00:00", k=5, by="bookings").collect()
    assert [r.bookings for r in by_count] == sorted((r.bookings for r in by_count), reverse=True)
    recent = customers.top_customers(*tables, "2025-10-01 00:00", "2025-12-31 00:00", k=5, by="recency").collect()
    assert [r.last_created for r in recent] == sorted((r.last_created for r in recent), reverse=True)
    with pytest.raises(ValueError):
        customers.top_customers(*tables, "2025-10-01 00:00", "2025-12-31 00:00", by="name")
