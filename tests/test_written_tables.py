"""Tables that change jobs write, read back and compared with rows worked out by hand.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.test_changes import at, booking
from trencher.functions import expressions as X
from trencher.plans import maintenance
from trencher.sources import schemas
from trencher.sources.tables import load_table, write_table


@pytest.fixture()
def store(spark, scratch_dir):
    """Writes tables of a small data set: rows are given by the fields that matter, the rest is null."""

    def write(**tables):
        for name, rows in tables.items():
            schema = schemas.TABLES[name]
            full = [row if isinstance(row, tuple) else tuple((dict.fromkeys(schema.fieldNames()) | row).values()) for row in rows]
            write_table(spark.createDataFrame(full, schema), scratch_dir, name)
        return scratch_dir, f"{scratch_dir}/out"

    return write


def read(spark, out, name, key, *columns):
    return {row[key]: tuple(row[c] for c in columns) for row in load_table(spark, out, name).collect()}


def dining_table(table_id, status="free"):
    return dict(table_id=table_id, area_id=1, table_name=f"T{table_id}", seats=4, status=status, version=1)


def test_confirmations(spark, store):
    root, out = store(
        bookings=[booking(1, at(19), table_id=1), booking(2, at(19), status="cancelled", table_id=2)],
        dining_tables=[dining_table(1), dining_table(2)],
        booking_history=[dict(history_id=10, booking_id=1, occurred_at=at(8), action="created")],
    )
    commands = spark.createDataFrame([(1, at(18), "confirm", 1, None, 5, None), (2, at(18), "confirm", 2, None, 5, None)], schemas.BOOKING_COMMANDS)
    maintenance.apply_confirmations(spark, root, commands, out)
    assert read(spark, out, "bookings", "booking_id", "status", "updated_at") == {1: ("confirmed", at(18)), 2: ("cancelled", at(19))}
    assert read(spark, out, "dining_tables", "table_id", "status") == {1: ("occupied",), 2: ("free",)}
    assert read(spark, out, "booking_history", "history_id", "booking_id", "occurred_at", "action", "employee_id") == {
        10: (1, at(8), "created", None), 11: (1, at(18), "confirmed", 5)}


def test_cancellations(spark, store):
    held = [dining_table(1, "reserved"), dining_table(2, "reserved"), dining_table(3, "reserved")]
    root, out = store(
        # Booking 3 still holds table 2 when booking 2 is cancelled; booking 4 is past its deadline.
        bookings=[booking(1, at(19), table_id=1), booking(2, at(19), table_id=2), booking(3, at(18, 30), table_id=2),
                  booking(4, at(19), table_id=3, token="d", deadline=at(18))],
        dining_tables=held,
        booking_history=[],
    )
    commands = [(1, at(18, 45), "cancel", 1, None, None, "ill"), (2, at(18, 45), "cancel", 2, None, None, None), (3, at(18, 45), "cancel", None, "d", None, None)]
    maintenance.apply_cancellations(spark, root, spark.createDataFrame(commands, schemas.BOOKING_COMMANDS), out)
    gone = at(18, 45), at(19, 15)
    assert read(spark, out, "bookings", "booking_id", "status", "note", "cancelled_at", "purge_at") == {
        1: ("cancelled", "ill", *gone), 2: ("cancelled", X.CANCEL_NOTE, *gone), 3: ("pending", None, None, None), 4: ("pending", None, None, None)}
    assert read(spark, out, "dining_tables", "table_id", "status") == {1: ("free",), 2: ("reserved",), 3: ("reserved",)}
    assert sorted(row.booking_id for row in load_table(spark, out, "booking_history").collect()) == [1, 2]


def test_invoice_edits(spark, store):
    invoice = dict(gross=Decimal(100), discount=Decimal(10), payment_status="unpaid", payment_method="bank", issued_at=at(20))
    root, out = store(invoices=[dict(invoice_id=i, order_id=i) | invoice for i in (1, 2, 3)])
    edits = spark.createDataFrame(
        [(1, 1, True, None, None, "paid", None), (2, 1, False, Decimal(5), None, "paid", "bank"), (2, 2, False, Decimal(0), Decimal(20), None, None)],
        "invoice_id long, seq long, status_only boolean, discount decimal(18,2), surcharge decimal(18,2), payment_status string, payment_method string",
    )
    report = maintenance.apply_invoice_changes(spark, root, edits, out)
    assert {row.invoice_id: row.net for row in report.collect()} == {1: 90, 2: 120}
    assert read(spark, out, "invoices", "invoice_id", "discount", "surcharge", "payment_status", "payment_method") == {
        1: (10, None, "paid", "bank"), 2: (None, 20, "unpaid", "cash"), 3: (10, None, "unpaid", "bank")}


def test_deleted_orders(spark, store):
    root, out = store(
        sales_orders=[dict(order_id=i, created_at=at(12)) for i in (1, 2, 3)],
        order_lines=[dict(line_id=i, order_id=i % 3 + 1, quantity=1, unit_price=Decimal(1)) for i in range(6)],
        invoices=[dict(invoice_id=1, order_id=2, gross=Decimal(2), payment_status="paid", issued_at=at(13))],
    )
    report = maintenance.delete_orders(spark, root, spark.createDataFrame([(1,), (2,), (9,)], "order_id long"), out)
    assert {tuple(row) for row in report.collect()} == {(1, True, None, 2), (2, False, "has_invoice", 0)}
    assert set(read(spark, out, "sales_orders", "order_id")) == {2, 3}
    assert read(spark, out, "order_lines", "line_id", "order_id") == {1: (2,), 2: (3,), 4: (2,), 5: (3,)}


def test_soft_deleted_customers(spark, store):
    root, out = store(
        customers=[dict(customer_id=i, full_name=f"C{i}", created_at=at(1), is_deleted=False) for i in (1, 2, 3)],
        bookings=[dict(zip(schemas.TABLES["bookings"].fieldNames(), booking(1, at(19)))) | dict(customer_id=2)],
    )
    maintenance.soft_delete_customers(spark, root, spark.createDataFrame([(1,), (2,)], "customer_id long"), at=dt.datetime(2026, 7, 2), out=out)
    assert read(spark, out, "customers", "customer_id", "is_deleted", "updated_at") == {
        1: (True, dt.datetime(2026, 7, 2)), 2: (False, None), 3: (False, None)}
