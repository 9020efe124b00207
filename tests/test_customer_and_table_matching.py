"""Merged customers, resolved double bookings and orders matched to bookings."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from trencher.operators import identities, reconciliation, reseating
from trencher.plans import maintenance
from trencher.sources.tables import load_table

SINCE = dt.datetime(2026, 7, 1)
SLOT = dt.timedelta(hours=2)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_merge_matches_reference_sql_and_a_second_run_merges_nothing(spark, request, scratch_dir, folder):
    root = request.getfixturevalue(folder)
    first, second = f"{scratch_dir}/first", f"{scratch_dir}/second"
    report = maintenance.merge_customers(spark, root, first)
    assert_matches(report, identities.MERGE_CUSTOMERS_SQL, root)
    assert load_table(spark, first, "bookings").count() == load_table(spark, root, "bookings").count()
    moved = report.filter("customer_id <> kept_id").select("customer_id")
    assert moved.count() > 0
    assert load_table(spark, first, "bookings").join(moved, "customer_id").isEmpty()
    assert load_table(spark, first, "customers").filter("NOT is_deleted").join(moved, "customer_id").isEmpty()
    again = maintenance.merge_customers(spark, first, second)
    assert again.filter("group_size > 1 OR bookings_moved > 0").isEmpty()


def test_long_chains_and_crowded_contacts_form_one_group(spark):
    ids = list(range(300))
    random.Random(5).shuffle(ids)
    chain = list(zip(ids, ids[1:]))
    star = [(1000, n) for n in range(1001, 1400)]
    got = {r.node: r.root for r in identities.connected_groups(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert got == {n: 0 for n in ids} | {n: 1000 for n in range(1000, 1400)}
    assert identities.connected_groups(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_contacts_are_read_tolerantly(spark):
    # Addresses made up for the test.
    given = {" An@Example.org\n": "an@example.org", "a@b.c.": "a@b.c.", "a@.b": None, "a@b.": None, "a b@c.d": None, "a@b@c.d": None,
             "@b.c": None, "a@bc": None, " a@b.c ": "a@b.c", "": None}
    table = spark.createDataFrame([(e,) for e in given], "email string")
    assert {r.email: r.box for r in table.select("email", identities.mailbox("email").alias("box")).collect()} == given


def serial_model(bookings, tables):
    """Both rounds, one booking at a time: booking id -> (new table, result)."""
    order = sorted(bookings, key=lambda b: (b["created_at"], b["booking_id"]))
    held, out, left = [], {}, []

    def clashes(table, start):
        return any(t == table and abs(s - start) < SLOT for t, s in held)

    for b in order:
        if clashes(b["table_id"], b["starts_at"]):
            left.append(b)
        else:
            held.append((b["table_id"], b["starts_at"]))
            out[b["booking_id"]] = (b["table_id"], "kept")
    area = {t["table_id"]: t["area_id"] for t in tables}
    for b in left:
        free = [(t["seats"], t["table_id"]) for t in tables
                if t["area_id"] == area.get(b["table_id"]) and t["seats"] >= b["party_size"]
                and t["status"] not in ("locked", "maintenance") and not clashes(t["table_id"], b["starts_at"])]
        if free:
            held.append((min(free)[1], b["starts_at"]))
        out[b["booking_id"]] = (min(free)[1], "moved") if free else (None, "unplaced")
    return out


def resolve(spark, bookings, tables):
    result = reseating.resolve_double_bookings(bookings, tables, SINCE).collect()
    return {r.booking_id: (r.new_table_id, r.result) for r in result}


@pytest.mark.parametrize("seed", [1, 2])
def test_crowded_evenings_are_settled_as_one_by_one(spark, seed):
    rng = random.Random(seed)
    tables = [dict(table_id=t, area_id=t % 2, seats=rng.choice([2, 4, 4, 8]), status=rng.choice(["free", "free", "occupied", "locked"])) for t in range(10)]
    bookings = [
        dict(booking_id=n, table_id=rng.choice([0, 0, 0, 1, 2, 3, 4, 99]), party_size=rng.choice([2, 2, 4, 6]),
             starts_at=SINCE + dt.timedelta(days=rng.randrange(2), minutes=15 * rng.randrange(40, 80)),
             created_at=SINCE - dt.timedelta(days=rng.randrange(20)), status=rng.choice(["pending", "confirmed"]))
        for n in range(400)
    ]
    want = serial_model(bookings, tables)
    got = resolve(spark, spark.createDataFrame(bookings, "booking_id long, table_id long, party_size int, starts_at timestamp_ntz, created_at timestamp_ntz, status string"),
                  spark.createDataFrame(tables, "table_id long, area_id long, seats int, status string"))
    assert got == want
    assert {result for _, result in got.values()} == {"kept", "moved", "unplaced"}


def test_double_bookings_of_the_extract(spark, sf01, scratch_dir):
    report = maintenance.resolve_double_bookings(spark, sf01, out=scratch_dir)
    bookings, tables = load_table(spark, sf01, "bookings"), load_table(spark, sf01, "dining_tables")
    coming = bookings.filter(F.col("status").isin("pending", "confirmed") & (F.col("starts_at") >= F.lit(SINCE).cast("timestamp_ntz")))
    want = serial_model([r.asDict() for r in coming.collect()], [r.asDict() for r in tables.collect()])
    assert {r.booking_id: (r.new_table_id, r.result) for r in report.collect()} == want
    written = {r.booking_id: r.table_id for r in load_table(spark, scratch_dir, "bookings").collect()}
    stored = {r.booking_id: r.table_id for r in bookings.collect()}
    assert written == stored | {b: table for b, (table, _) in want.items() if table is not None}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_orders_find_their_bookings(spark, request, scratch_dir, folder):
    root = request.getfixturevalue(folder)
    matched = maintenance.match_orders_to_bookings(spark, root, scratch_dir)
    assert_matches(matched, reconciliation.MATCH_ORDERS_TO_BOOKINGS_SQL, root)
    orders, invoices = load_table(spark, scratch_dir, "sales_orders"), load_table(spark, scratch_dir, "invoices")
    assert invoices.count() == load_table(spark, root, "invoices").count()
    both = invoices.join(orders.select("order_id", F.col("booking_id").alias("of_order")), "order_id")
    assert both.filter("NOT booking_id <=> of_order").isEmpty()
    again = reconciliation.match_orders_to_bookings(orders, load_table(spark, root, "bookings"))
    changed = again.join(matched.select("order_id", F.col("booking_id").alias("before")), "order_id").filter("NOT booking_id <=> before")
    assert changed.isEmpty()
