"""Set menus, promotions, staff, occupancy and reconciliation: reference SQL and small hand-made cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.oracle import assert_matches
from trencher.operators import occupancy, promotions, reconciliation, set_menus, staff
from trencher.plans import jobs, maintenance
from trencher.sources import schemas

CASES = [
    (jobs.sets_with_dishes, set_menus.SETS_WITH_DISHES_SQL),
    (jobs.set_category_counts, set_menus.SET_CATEGORY_COUNTS_SQL),
    (jobs.public_menu, set_menus.PUBLIC_MENU_SQL),
    (jobs.search_menu, set_menus.SEARCH_MENU_SQL),
    (jobs.dish_demand, set_menus.DISH_DEMAND_SQL),
    (jobs.promotions_with_scopes, promotions.PROMOTIONS_WITH_SCOPES_SQL),
    (jobs.promotion_impact, promotions.PROMOTION_IMPACT_SQL),
    (jobs.employee_directory, staff.EMPLOYEE_DIRECTORY_SQL),
    (jobs.employee_permissions, staff.EMPLOYEE_PERMISSIONS_SQL),
    (jobs.role_headcounts, staff.ROLE_HEADCOUNTS_SQL),
    (jobs.access_audit, staff.ACCESS_AUDIT_SQL),
    (jobs.peak_occupancy, occupancy.PEAK_OCCUPANCY_SQL),
    (jobs.reconcile_sales, reconciliation.RECONCILE_SALES_SQL),
    (jobs.link_guest_bookings, reconciliation.LINK_GUEST_BOOKINGS_SQL),
    (maintenance.expire_on_read, maintenance.EXPIRE_ON_READ_SQL),
    (maintenance.backfill_payment_method, maintenance.BACKFILL_PAYMENT_METHOD_SQL),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_matches(job(spark, root), sql, root)


def test_a_second_run_of_the_change_jobs_changes_nothing(spark, sf001, scratch_dir):
    maintenance.expire_on_read(spark, sf001, out=scratch_dir)
    maintenance.backfill_payment_method(spark, sf001, out=scratch_dir)
    maintenance.expand_grants(spark, sf001, out=scratch_dir)
    assert maintenance.expire_on_read(spark, scratch_dir).filter("expired").count() == 0
    assert maintenance.backfill_payment_method(spark, scratch_dir).filter("filled").count() == 0
    assert {r.change for r in maintenance.expand_grants(spark, scratch_dir).collect()} == {"kept"}


def test_peak_counts_each_table_once_and_carries_over_midnight(spark):
    tables = spark.createDataFrame([(i, 1, f"T{i}", 4, None, "free", 1, None) for i in (1, 2, 3)], schemas.DINING_TABLES)
    starts = [
        (1, "2025-01-01 12:00"), (1, "2025-01-01 13:00"), (2, "2025-01-01 14:00"), (3, "2025-01-01 16:00"),
        (1, "2025-01-01 23:00"), (2, "2025-01-01 22:00"), (9, "2025-01-01 12:00"),
    ]
    bookings = spark.createDataFrame([(t, dt.datetime.fromisoformat(s), "pending") for t, s in starts], "table_id bigint, starts_at timestamp_ntz, status string")
    got = {r.day.day: (r.peak_tables, r.peak_at, r.table_count) for r in occupancy.peak_occupancy(bookings, tables).collect()}
    assert got == {1: (2, dt.datetime(2025, 1, 1, 14), 3), 2: (1, dt.datetime(2025, 1, 2), 3)}


def test_promotions_running_on_a_day(spark):
    day = dt.date
    rows = [
        (1, "a", "percentage", Decimal(10), day(2024, 1, 1), day(2024, 1, 31), None, True, [("all", 0), ("set", 1001), ("all", 0)]),
        (2, "b", "fixed", Decimal(5), None, None, None, True, None),
        (3, "c", "fixed", Decimal(5), None, day(2024, 1, 10), None, True, []),
        (4, "d", "fixed", Decimal(5), None, None, None, False, [("all", 0)]),
    ]
    offers = spark.createDataFrame(rows, schemas.PROMOTIONS)
    assert [r.promotion_id for r in promotions.active_promotions(offers, "2024-01-15").collect()] == [1, 2]
    scopes = {r.promotion_id: [tuple(s) for s in r.scopes] for r in promotions.promotions_with_scopes(offers).collect()}
    assert scopes == {1: [("all", None), ("set", 1001)], 2: [], 3: [], 4: [("all", None)]}


def test_phone_forms_reach_the_same_customer(spark):
    guests = spark.createDataFrame(
        [(1, None, "+84 901 234 567"), (2, None, "0901.234.567\n"), (3, None, "12"), (4, None, None), (5, None, "0999999999"), (6, 7, "0901234567")],
        "booking_id bigint, customer_id bigint, guest_phone string",
    )
    people = spark.createDataFrame([(7, "0901234567", False), (8, "0901234567", True)], "customer_id bigint, phone string, is_deleted boolean")
    got = {r.booking_id: (r.result, r.matched_customer_id) for r in reconciliation.link_guest_bookings(guests, people).collect()}
    assert got == {1: ("linked", 7), 2: ("linked", 7), 3: ("no_phone", None), 4: ("no_phone", None), 5: ("no_match", None)}
