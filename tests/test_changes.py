"""Change jobs: sweeps, invoicing, documents and the nightly close against reference
SQL; boundary cases for admission, cancellation, expiry, versions and discounts;
idempotency of reruns."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from trencher.operators import billing, changes, lifecycle, table_commands
from trencher.plans import maintenance, printed
from trencher.operators import changes as change_ops
from trencher.sources import schemas
from trencher.sources.tables import load_table

DAY = dt.datetime(2026, 7, 1)


def at(hh, mm=0, ss=0):
    return DAY.replace(hour=hh, minute=mm, second=ss)


def booking(booking_id, starts_at, status="pending", table_id=1, token=None, deadline=None, created_by=None):
    row = dict.fromkeys(schemas.BOOKINGS.fieldNames())
    row.update(booking_id=booking_id, table_id=table_id, starts_at=starts_at, status=status, party_size=2,
               channel="online", created_at=starts_at - dt.timedelta(days=1), updated_at=starts_at,
               token=token or f"tok-{booking_id}", cancel_deadline=deadline, created_by=created_by)
    return tuple(row[f] for f in schemas.BOOKINGS.fieldNames())


CASES = [
    (maintenance.expire_no_shows, maintenance.EXPIRE_NO_SHOWS_SQL),
    (maintenance.purge_cancelled_bookings, maintenance.PURGE_CANCELLED_BOOKINGS_SQL),
    (maintenance.issue_invoices, maintenance.ISSUE_INVOICES_SQL),
    (maintenance.clean_booking_history, change_ops.CLEAN_BOOKING_HISTORY_SQL),
    (maintenance.monthly_revenue_document, printed.MONTHLY_REVENUE_DOCUMENT_SQL),
    (maintenance.dish_report_with_totals, printed.DISH_REPORT_WITH_TOTALS_SQL),
    (maintenance.table_report_with_totals, printed.TABLE_REPORT_WITH_TOTALS_SQL),
    (maintenance.daily_report_with_totals, printed.DAILY_REPORT_WITH_TOTALS_SQL),
    (maintenance.set_report_with_totals, printed.SET_REPORT_WITH_TOTALS_SQL),
    (maintenance.end_of_day_close, maintenance.END_OF_DAY_CLOSE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_matches(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), sql, odd)


def test_issue_invoices_is_idempotent(spark, sf001, scratch_dir):
    first = maintenance.issue_invoices(spark, sf001, out=scratch_dir)
    assert first.count() > 0
    snap = load_table(spark, scratch_dir, "invoices")
    orders, lines = load_table(spark, sf001, "sales_orders"), load_table(spark, sf001, "order_lines")
    again = billing.issue_invoices(orders, lines, snap, DAY, changes.max_key(snap, "invoice_id"))
    assert again.count() == 0
    assert snap.count() == snap.select("invoice_id").distinct().count()


def test_expiry_boundaries(spark):
    b = spark.createDataFrame([booking(1, at(18))], schemas.BOOKINGS)
    for as_of, sweep, on_read in [(at(18), False, False), (at(18, 10), False, True), (at(18, 11), True, True)]:
        assert lifecycle.expire_no_shows(b, as_of, "sweep").first().expired == sweep
        assert lifecycle.expire_no_shows(b, as_of, "on_read").first().expired == on_read
    swept = lifecycle.expire_no_shows(b, at(18, 11))
    assert lifecycle.expire_no_shows(swept.drop("expired"), at(18, 11)).first().expired is False


def _requests(spark, rows):
    data = [(seq, DAY - dt.timedelta(days=1), None, 1, None, None, None, table, party, start, None)
            for seq, table, party, start in rows]
    return spark.createDataFrame(data, schemas.BOOKING_REQUESTS)


def test_admission_chain_and_capacity(spark):
    tables = spark.createDataFrame([(1, 1, "T01", 4, None, "locked", 1, None)], schemas.DINING_TABLES)
    empty = spark.createDataFrame([], schemas.BOOKINGS)
    chain = _requests(spark, [(1, 1, 2, at(18)), (2, 1, 2, at(19)), (3, 1, 2, at(20)), (4, 1, 5, at(22)),
                              (5, 9, 2, at(12)), (6, 1, 4, at(22))])
    res = lifecycle.admit_bookings(chain, empty, tables)
    got = {r.seq: (r.accepted, r.reason) for r in res.decisions.collect()}
    assert got == {1: (True, None), 2: (False, "conflict"), 3: (True, None), 4: (False, "too_many_guests"),
                   5: (False, "unknown_table"), 6: (True, None)}
    assert {r.status for r in res.dining_tables.collect()} == {"reserved"}
    flipped = _requests(spark, [(1, 1, 2, at(19)), (2, 1, 2, at(18)), (3, 1, 2, at(20))])
    got = {r.seq: r.accepted for r in lifecycle.admit_bookings(flipped, empty, tables).decisions.collect()}
    assert got == {1: True, 2: False, 3: False}


def test_cancel_deadline_by_token_only(spark):
    deadline = at(17)
    b = spark.createDataFrame([booking(1, at(18), "confirmed", token="a", deadline=deadline),
                               booking(2, at(18), "confirmed", table_id=2, token="b", deadline=deadline)],
                              schemas.BOOKINGS)
    cmds = spark.createDataFrame(
        [(1, at(17), "cancel", None, "a", None, None), (2, at(17, 0, 1), "cancel", None, "b", None, None)],
        schemas.BOOKING_COMMANDS)
    rep = {r.booking_id: (r.applied, r.reason) for r in lifecycle.cancel_bookings(b, cmds).report.collect()}
    assert rep == {1: (True, None), 2: (False, "past_deadline")}
    by_id = spark.createDataFrame([(1, at(17, 0, 1), "cancel", 2, None, None, None)], schemas.BOOKING_COMMANDS)
    assert lifecycle.cancel_bookings(b, by_id).report.first().applied is True


def test_version_checks(spark):
    tables = spark.createDataFrame([(1, 1, "T01", 4, None, "locked", 3, None),
                                    (2, 1, "T02", 4, None, "locked", 3, None),
                                    (3, 1, "T03", 4, None, "locked", 3, None)], schemas.DINING_TABLES)
    cmds = spark.createDataFrame([(1, at(19), 1, "free", 2, None), (2, at(19), 2, "free", 3, None),
                                  (3, at(19), 3, "free", None, None)], schemas.TABLE_COMMANDS)
    empty = spark.createDataFrame([], schemas.BOOKINGS)
    rep = {r.table_id: (r.accepted, r.reason, r.new_version)
           for r in table_commands.set_table_status(tables, empty, cmds).report.collect()}
    assert rep == {1: (False, "stale_version", 3), 2: (True, None, 4), 3: (True, None, 4)}


def test_discounts(spark):
    promos = spark.createDataFrame(
        [(1, "percentage", Decimal("10"), None, True), (2, "percentage", Decimal("10"), Decimal("15"), True),
         (3, "fixed", Decimal("500"), None, True), (4, "buyxgety", Decimal("1"), None, True),
         (5, "percentage", Decimal("10"), None, False)],
        "promotion_id bigint, kind string, value decimal(18,2), cap decimal(18,2), is_active boolean")
    pairs = spark.createDataFrame([(1, Decimal("200"), p) for p in range(1, 6)],
                                  "invoice_id bigint, total decimal(18,2), promotion_id bigint")
    got = {r.promotion_id: r.discount for r in billing.promotion_discounts(pairs, promos).collect()}
    assert got == {1: Decimal("20"), 2: Decimal("15"), 3: Decimal("200"), 4: Decimal("0"), 5: Decimal("0")}


def test_insert_missing_and_merge_are_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    rows = spark.createDataFrame([(2, "B"), (3, "c"), (3, "c")], "k bigint, v string")
    grown = changes.append_missing(target, rows, "k")
    assert sorted(grown.collect()) == [(1, "a"), (2, "b"), (3, "c")]
    assert changes.insert_missing(grown, rows, "k").count() == 0
    snap = spark.createDataFrame([(1, "x", 5)], "k bigint, s string, u int")
    feed = spark.createDataFrame([(1, "y", 5), (1, "z", 4), (2, "n", 1)], "k bigint, s string, u int")
    merged = changes.merge_latest(snap, feed, "k", "u")
    assert sorted((r.k, r.s, r.is_new) for r in merged.collect()) == [(1, "y", False), (2, "n", True)]
    again = changes.merge_latest(merged.drop("is_new"), feed, "k", "u")
    assert sorted((r.k, r.s) for r in again.collect()) == [(1, "y"), (2, "n")]


def test_patch_overwrites_listed_fields_even_with_null(spark):
    snap = spark.createDataFrame([(1, "p", "e", 1), (2, "q", "f", 2)], "id bigint, phone string, email string, tier bigint")
    ch = spark.createDataFrame([(1, 1, ["phone"], None, None, None), (1, 2, ["tier"], None, None, 9)],
                               "id bigint, seq bigint, set_fields array<string>, phone string, email string, tier bigint")
    out = {r.id: (r.phone, r.email, r.tier) for r in changes.patch_rows(snap, ch, "id", ["phone", "email", "tier"]).collect()}
    assert out == {1: (None, "e", 9), 2: ("q", "f", 2)}


def test_empty_report_total_row_is_zero(spark):
    inv = spark.createDataFrame([], schemas.INVOICES)
    lines = spark.createDataFrame([], schemas.ORDER_LINES)
    dishes = spark.createDataFrame([], schemas.DISHES)
    cats = spark.createDataFrame([], schemas.DISH_CATEGORIES)
    rows = printed.dish_report_with_totals(inv, lines, dishes, cats, "2025-01-01", "2025-12-31").collect()
    assert len(rows) == 1 and rows[0].is_total and rows[0].total_quantity == 0 and rows[0].order_count == 0
    assert rows[0].total_revenue == Decimal("0.00")


def test_close_reruns_give_the_same_row(spark, sf001, scratch_dir):
    a = maintenance.end_of_day_close(spark, sf001, out=os.path.join(scratch_dir, "a")).collect()
    b = maintenance.end_of_day_close(spark, sf001, out=os.path.join(scratch_dir, "b")).collect()
    assert a == b and len(a) == 1


def test_replace_children(spark):
    children = spark.createDataFrame([(1, 10, 1), (1, 11, 1), (2, 20, 1), (3, 30, 1)], "set_id bigint, dish_id bigint, quantity int")
    parents = spark.createDataFrame(
        [(1, [(12, None)]), (2, []), (3, None)],
        "set_id bigint, items array<struct<dish_id:bigint,quantity:int>>")
    out = changes.replace_children(children, parents, "set_id", "items", {"quantity": F.lit(1)})
    assert sorted(tuple(r) for r in out.collect()) == [(1, 12, 1), (3, 30, 1)]
    cleared = changes.replace_children(children, parents, "set_id", "items", absent_clears=True)
    assert sorted(tuple(r) for r in cleared.collect()) == [(1, 12, None)]


def test_invoice_change_checks(spark):
    ch = spark.createDataFrame([(1, Decimal("-1"), None, "card", "paid"), (2, None, None, None, "later")],
                               "invoice_id bigint, discount decimal(18,2), surcharge decimal(18,2), payment_method string, payment_status string")
    got = {r.invoice_id: list(r.errors) for r in billing.invoice_change_checks(ch).collect()}
    assert got == {1: ["discount_negative", "method_unknown"], 2: ["status_unknown"]}


def test_admitted_bookings_never_overlap(spark, sf01):
    from trencher.operators import intervals
    from trencher.operators.paging import number_rows

    bookings = load_table(spark, sf01, "bookings")
    tables = load_table(spark, sf01, "dining_tables")
    numbered = number_rows(bookings, [F.col("created_at"), F.col("booking_id")], "seq")
    requests = numbered.select("seq", F.col("created_at").alias("at"), "booking_id", "customer_id", "guest_name",
                               "guest_phone", "guest_email", "table_id", "party_size", "starts_at", "note")
    empty = spark.createDataFrame([], schemas.BOOKINGS)
    result = lifecycle.admit_bookings(requests, empty, tables)
    accepted = result.bookings
    assert accepted.count() == result.decisions.filter("accepted").count() > 0
    assert intervals.booking_overlaps(accepted).count() == 0


def test_pricing_example_and_unknown_item(spark):
    dishes = spark.createDataFrame([(5, "Lau", 1, Decimal("150000"), "available", False, None, None)], schemas.DISHES)
    sets = spark.createDataFrame([(1001, "Set", Decimal("199000"), None, None, None, "active", None, None)], schemas.BUFFET_SETS)
    tables = spark.createDataFrame([(1, 1, "T01", 4, None, "free", 1, None)], schemas.DINING_TABLES)
    requests = spark.createDataFrame(
        [(1, 1, [("dish", 5, 2), ("set", 1001, 1), ("dish", 999, 3)]), (2, 77, [("dish", 5, 1)])],
        "order_id bigint, table_id bigint, items array<struct<item_type:string,item_id:bigint,quantity:int>>")
    rows = billing.price_orders(requests, dishes, sets, tables).collect()
    first = [r for r in rows if r.order_id == 1]
    assert {r.order_total for r in first} == {Decimal("499000.00")}
    assert [(r.line_no, r.unit_price, r.price_missing) for r in sorted(first, key=lambda r: r.line_no)] == [
        (1, Decimal("150000.00"), False), (2, Decimal("199000.00"), False), (3, Decimal("0.00"), True)]
    assert {(r.accepted, r.reason) for r in rows if r.order_id == 2} == {(False, "unknown_table")}


def test_two_admissions_share_no_token(spark, sf01, scratch_dir):
    request = dict(seq=1, at=at(9), customer_id=None, guest_name="A", guest_phone=None, guest_email=None, table_id=1, party_size=1, starts_at=at(19), note=None)
    names = "seq long, at timestamp_ntz, customer_id long, guest_name string, guest_phone string, guest_email string, table_id long, party_size int, starts_at timestamp_ntz, note string"
    requests = spark.createDataFrame([tuple(request.values())], names)
    from trencher.operators import lifecycle

    bookings, tables = (load_table(spark, sf01, name) for name in ("bookings", "dining_tables"))
    tokens = [lifecycle.decide_admission(requests, bookings.limit(0), tables).first().token for _ in range(2)]
    assert len(set(tokens)) == 2 and all(len(token) == 36 for token in tokens)
