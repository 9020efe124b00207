"""Data-quality checks: every rule has a failing row, and the checks match reference SQL."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from tests.oracle import assert_matches
from trencher.operators import quality
from trencher.plans import jobs
from trencher.sources import schemas

CASES = [
    (jobs.customer_record_checks, quality.CUSTOMER_CHECKS_SQL),
    (jobs.booking_record_checks, quality.BOOKING_CHECKS_SQL),
    (jobs.dining_table_record_checks, quality.DINING_TABLE_CHECKS_SQL),
    (jobs.dish_record_checks, quality.DISH_CHECKS_SQL),
    (jobs.order_checks, quality.ORDER_CHECKS_SQL),
    (jobs.duplicate_customer_phones, quality.DUPLICATE_CUSTOMER_PHONES_SQL),
    (jobs.duplicate_table_names, quality.DUPLICATE_TABLE_NAMES_SQL),
    (jobs.set_record_checks, quality.SET_CHECKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_matches(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), sql, odd)


def _customer(cid, name="An Nguyen", phone="0901234567", gender="male", email="a@b.vn", tier=1):
    return (cid, name, gender, phone, email, None, tier, dt.datetime(2025, 1, 1), None, False)


def test_each_customer_rule_has_a_failing_row(spark):
    # Made-up customers for the test; one row per broken rule.
    rows = [
        _customer(1),
        _customer(2, name=""),
        _customer(3, name="A"),
        _customer(4, phone=None),
        _customer(5, phone="0901234567\n"),
        _customer(6, phone="+84901234567"),
        _customer(7, gender="M"),
        _customer(8, email="a@b"),
        _customer(9, email=""),
        _customer(10, tier=0),
        _customer(11, phone="090123456"),
        _customer(12, phone="09012345678"),
    ]
    df = spark.createDataFrame(rows, schemas.CUSTOMERS)
    got = {r.customer_id: list(r.errors) for r in quality.record_checks(df, "customers").collect()}
    assert got == {
        1: [], 2: ["name_required"], 3: ["name_length"], 4: ["phone_required"], 5: ["phone_format"],
        6: ["phone_format"], 7: ["gender_unknown"], 8: ["email_format"], 9: ["email_format"],
        10: ["tier_not_positive"], 11: ["phone_format"], 12: [],
    }


def test_split_writes_valid_and_rejected(spark, scratch_dir):
    df = spark.createDataFrame([_customer(1), _customer(2, name="")], schemas.CUSTOMERS)
    labels = quality.split_valid(df, "customers", scratch_dir)
    assert sorted((r.customer_id, r.valid) for r in labels.collect()) == [(1, True), (2, False)]
    valid = spark.read.parquet(os.path.join(scratch_dir, "customers_valid.parquet"))
    rejected = spark.read.parquet(os.path.join(scratch_dir, "customers_rejected.parquet"))
    assert [r.customer_id for r in valid.collect()] == [1]
    assert [(r.customer_id, list(r.errors)) for r in rejected.collect()] == [(2, ["name_required"])]


def test_order_rules(spark):
    orders = spark.createDataFrame([(i, None, None, dt.datetime(2025, 1, 1), None, None) for i in (1, 2, 3)],
                                   schemas.SALES_ORDERS)
    lines = spark.createDataFrame(
        [(10, 1, 5, None, 2, Decimal("1"), Decimal("2")), (11, 2, None, None, 1, Decimal("1"), Decimal("1")),
         (12, 2, 5, 1001, 0, Decimal("1"), Decimal("0"))],
        schemas.ORDER_LINES,
    )
    got = {r.order_id: (list(r.errors), r.bad_lines, r.valid) for r in quality.order_checks(orders, lines).collect()}
    assert got == {
        1: ([], 0, True),
        2: (["item_without_id", "item_with_two_ids", "quantity_not_positive"], 2, False),
        3: (["no_items"], 0, False),
    }


def test_set_rules(spark):
    sets = spark.createDataFrame(
        [(1001, "Lunch", Decimal("299000"), "11:00", "14:00", None, "active", None, 1),
         (1002, "Late", Decimal("0"), "18:00", "2:00", None, "hidden", None, None),
         (1003, "", Decimal("-1"), "25:00", None, None, None, None, 2)],
        schemas.BUFFET_SETS)
    got = {r.set_id: list(r.errors) for r in quality.record_checks(sets, "buffet_sets").collect()}
    assert got == {1001: [], 1002: ["status_unknown", "category_missing", "price_zero", "serve_order"],
                   1003: ["name_required", "price_negative", "serve_from_format"]}
