"""Listings, searches and menu documents against reference SQL, plus paging checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from trencher.operators import listings, menu, orders
from trencher.operators.paging import paginate
from trencher.plans import jobs

CASES = [
    (jobs.booking_list, listings.BOOKING_LIST_SQL),
    (jobs.bookings_with_history, listings.BOOKINGS_WITH_HISTORY_SQL),
    (jobs.table_profiles, listings.TABLE_PROFILES_SQL),
    (jobs.order_overview, listings.ORDER_OVERVIEW_SQL),
    (jobs.invoice_list, listings.INVOICE_LIST_SQL),
    (jobs.search_bookings, listings.SEARCH_BOOKINGS_SQL),
    (jobs.search_customers, listings.SEARCH_CUSTOMERS_SQL),
    (jobs.dish_list, menu.DISH_LIST_SQL),
    (jobs.dish_category_counts, menu.DISH_CATEGORY_COUNTS_SQL),
    (jobs.menu_by_category, menu.MENU_BY_CATEGORY_SQL),
    (jobs.flatten_menu, menu.FLATTEN_MENU_SQL),
    (jobs.orders_with_lines, orders.ORDERS_WITH_LINES_SQL),
    (jobs.order_item_summary, orders.ORDER_ITEM_SUMMARY_SQL),
    (jobs.orderable_items, menu.ORDERABLE_ITEMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_matches(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), sql, odd)


def test_paging_21_rows_size_10(spark):
    df = spark.range(21).repartition(5)
    page3 = paginate(df, [F.col("id")], 10, page=3).collect()
    assert len(page3) == 1
    r = page3[0]
    assert (r.id, r.position, r.total_pages, r.has_prev, r.has_next, r.total_rows) == (20, 21, 3, True, False, 21)


def test_positions_do_not_depend_on_partitioning(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("k"))
    a = {r.k: r.position for r in paginate(df.repartition(1), [F.col("k")], 10).collect()}
    b = {r.k: r.position for r in paginate(df.repartition(13), [F.col("k")], 10).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 1001))


def test_search_term_rules(spark):
    # Made-up names for the test.
    rows = [(1, "Nguyễn Văn A", None), (2, "NGUYỄN B", None), (3, "Nguyen C", None), (4, None, "0901_23"), (5, "50% off", None)]
    df = spark.createDataFrame(rows, "id bigint, name string, phone string")

    def hit(term):
        return sorted(r.id for r in listings.search_literal(df, ["name", "phone"], term).collect())

    assert hit("nguyễn") == [1, 2]
    assert hit("%") == [5] and hit("_") == [4]
    assert hit("") == [1, 2, 3, 4, 5]

    def pat(term):
        return sorted(r.id for r in listings.search_pattern(df, ["name", "phone"], term).collect())

    assert pat("ngu_ễn") == [1, 2] and pat("0901_2") == [4]


def test_orders_with_lines_keeps_every_order_and_line(spark, sf01):
    from trencher.sources.tables import load_table

    docs = jobs.orders_with_lines(spark, sf01)
    n_orders = load_table(spark, sf01, "sales_orders").count()
    n_lines = load_table(spark, sf01, "order_lines").count()
    assert docs.count() == n_orders
    assert docs.select(F.sum(F.size("lines"))).first()[0] == n_lines
    first = docs.orderBy("position").first()
    assert first.position == 1 and all(a.line_id < b.line_id for a, b in zip(first.lines, first.lines[1:]))


def test_item_summary_is_cut_after_100_characters(spark):
    from decimal import Decimal

    from trencher.operators import orders
    from trencher.sources import schemas

    dishes = spark.createDataFrame(
        [(1, "a" * 95, 1, Decimal("1"), "available", False, None, None),
         (2, "b" * 96, 1, Decimal("1"), "available", False, None, None)], schemas.DISHES)
    sets = spark.createDataFrame([], schemas.BUFFET_SETS)
    lines = spark.createDataFrame(
        [(1, 10, 1, None, 2, Decimal("1"), Decimal("2")), (2, 20, 2, None, 3, Decimal("1"), Decimal("3")),
         (3, 20, None, None, 1, Decimal("1"), Decimal("1"))], schemas.ORDER_LINES)
    out = {r.order_id: r.summary for r in orders.order_item_summary(lines, dishes, sets).collect()}
    assert out[10] == "a" * 95 + " (x2)" and len(out[10]) == 100
    assert out[20] == ("b" * 96 + " (x3)")[:100] + "..." and len(out[20]) == 103


def test_listing_filters(spark, sf01):
    from trencher.operators import customers as cust_ops
    from trencher.sources.tables import load_table

    b, t, a, c = (load_table(spark, sf01, n) for n in ("bookings", "dining_tables", "areas", "customers"))
    pending = listings.booking_list(b, t, a, c, status="pending")
    assert pending.count() > 0 and {r.status for r in pending.select("status").distinct().collect()} == {"pending"}
    assert pending.agg(F.max("position")).first()[0] == pending.count() == pending.first().total_rows
    tiers = load_table(spark, sf01, "tiers")
    one_tier = cust_ops.customer_directory(c, tiers, b, tier_id=1)
    assert one_tier.count() == c.filter("tier_id = 1 AND NOT is_deleted").count()
    dishes, cats = load_table(spark, sf01, "dishes"), load_table(spark, sf01, "dish_categories")
    sold_out = menu.dish_list(dishes, cats, status="sold_out")
    assert {r.status for r in sold_out.collect()} <= {"sold_out"}


def test_orders_by_id_matches_the_full_documents(spark, sf01):
    from trencher.sources.tables import load_table

    so, ol, d, bs = (load_table(spark, sf01, n) for n in ("sales_orders", "order_lines", "dishes", "buffet_sets"))
    ids = so.filter(F.col("order_id") % 97 == 0).select("order_id")
    short = {r.order_id: [x.line_id for x in r.lines] for r in orders.orders_by_id(so, ol, d, bs, ids).collect()}
    full = jobs.orders_with_lines(spark, sf01).join(ids, "order_id", "left_semi")
    assert short == {r.order_id: [x.line_id for x in r.lines] for r in full.collect()} and short
