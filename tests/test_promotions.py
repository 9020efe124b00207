"""Stored promotion conditions, the best promotion per invoice, and edits of stored lists."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.oracle import assert_matches
from trencher.operators import promotions
from trencher.plans import maintenance
from trencher.sources import schemas
from trencher.sources.tables import load_table, write_table

#: Conditions as staff might type them, made up for the test: text -> (readable, least total, weekdays).
CONDITIONS = {
    None: (True, None, None),
    " \n": (True, None, None),
    "{}": (True, None, None),
    '{"min_total": 500000}': (True, Decimal(500000), None),
    '{"min_total": 5.5,\n "weekdays": [1, 7]}': (True, Decimal("5.5"), [1, 7]),
    '{"weekdays": []}': (True, None, []),
    '{"weekdays": [0]}': (False, None, [0]),
    '{"weekdays": [1, 2.5]}': (False, None, [1, 2]),
    '{"weekdays": [1, null]}': (False, None, [1, None]),
    '{"min_total": "5"}': (False, Decimal(5), None),
    '{"min_total": 5, "guests": 3}': (False, Decimal(5), None),
    '{"min_total": 5': (False, None, None),
    "[5]": (False, None, None),
    "from 3 guests": (False, None, None),
}


def test_conditions_are_read_tolerantly(spark):
    table = spark.createDataFrame([(text,) for text in CONDITIONS], "conditions string")
    got = {r.conditions: (r.readable, r.min_total, r.weekdays) for r in promotions.with_conditions(table).collect()}
    assert got == CONDITIONS


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_best_promotions_match_reference_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_matches(maintenance.best_promotions(spark, root), promotions.BEST_PROMOTIONS_SQL, root)


def promotion(promotion_id, kind="percentage", value="10", conditions=None, scopes=(("all", 0),), active=True):
    row = dict.fromkeys(schemas.TABLES["promotions"].fieldNames())
    row |= dict(promotion_id=promotion_id, promotion_name=f"P{promotion_id}", kind=kind, value=Decimal(value),
                conditions=conditions, scopes=list(scopes), is_active=active)
    return tuple(row.values())


def test_conditions_decide_which_promotion_wins(spark, scratch_dir):
    offers = [
        promotion(1, value="5"), promotion(2, value="50", conditions='{"min_total": 300}'), promotion(3, "fixed", "60", '{"weekdays": [3]}'),
        promotion(4, value="90", conditions="weekends only"), promotion(5, "fixed", "5"), promotion(6, value="80", scopes=[("set", 1001)]),
        promotion(7, value="99", active=False), promotion(8, "buyxgety", "99"),
    ]
    write_table(spark.createDataFrame(offers, schemas.TABLES["promotions"]), scratch_dir, "promotions")
    # 1 July 2026 is a Wednesday.
    given = [(1, 100, 1), (2, 100, 2), (3, 300, 2), (4, 100, 2), (5, 0, 1)]
    fields = schemas.TABLES["invoices"].fieldNames()
    invoices = [dict.fromkeys(fields) | dict(invoice_id=i, order_id=i, gross=Decimal(g), payment_status="unpaid", issued_at=dt.datetime(2026, 7, d)) for i, g, d in given]
    write_table(spark.createDataFrame([tuple(i.values()) for i in invoices], schemas.TABLES["invoices"]), scratch_dir, "invoices")
    line = dict.fromkeys(schemas.TABLES["order_lines"].fieldNames()) | dict(line_id=1, order_id=4, set_id=1001, quantity=1, unit_price=Decimal(100))
    write_table(spark.createDataFrame([tuple(line.values())], schemas.TABLES["order_lines"]), scratch_dir, "order_lines")
    out = f"{scratch_dir}/out"
    got = {r.invoice_id: (r.promotion_id, r.discount) for r in maintenance.best_promotions(spark, scratch_dir, out).collect()}
    assert got == {1: (3, 60), 2: (1, 5), 3: (2, 150), 4: (6, 80), 5: (None, 0)}
    assert [r.promotion_id for r in spark.read.parquet(f"{out}/unreadable_conditions.parquet").collect()] == [4]


def test_lists_are_kept_cleared_replaced_or_refused(spark, scratch_dir):
    menu = schemas.TABLES["set_menu"]
    children = menu["items"].dataType.simpleString()
    stored = [(3, 1)]
    rows = [dict.fromkeys(menu.fieldNames()) | dict(entry_id=i, entry_type="set", entry_name=f"S{i}", items=stored) for i in range(1, 7)]
    rows.append(dict.fromkeys(menu.fieldNames()) | dict(entry_id=9, entry_type="category", entry_name="C"))
    write_table(spark.createDataFrame([tuple(r.values()) for r in rows], menu), scratch_dir, "set_menu")
    write_table(spark.createDataFrame([promotion(1), promotion(2)], schemas.TABLES["promotions"]), scratch_dir, "promotions")
    dish = [dict.fromkeys(schemas.TABLES["dishes"].fieldNames()) | dict(dish_id=i, dish_name=f"D{i}", unit_price=Decimal(1), status="available", is_addon=False) for i in (3, 4)]
    write_table(spark.createDataFrame([tuple(d.values()) for d in dish], schemas.TABLES["dishes"]), scratch_dir, "dishes")
    edits = spark.createDataFrame([(2, None), (3, []), (4, [(4, None), (3, 2)]), (5, [(4, 1), (4, 2)]), (6, [(5, 1)])], f"entry_id long, items {children}")
    scopes = spark.createDataFrame([(2, [("set", 1001), ("all", None)])], "promotion_id long, scopes array<struct<object_type:string,object_id:bigint>>")
    out = f"{scratch_dir}/out"
    report = maintenance.replace_menu_lists(spark, scratch_dir, edits, scopes, out).collect()
    got = {(r.parent_type, r.parent_id): (r.result, [tuple(c) for c in r.children]) for r in report}
    kept = [("dish", 3, 1)]
    assert got == {
        ("set", 1): ("kept", kept), ("set", 2): ("kept", kept), ("set", 3): ("cleared", []),
        ("set", 4): ("replaced", [("dish", 3, 2), ("dish", 4, 1)]), ("set", 5): ("refused", kept), ("set", 6): ("refused", kept),
        ("promotion", 1): ("kept", [("all", 0, None)]), ("promotion", 2): ("replaced", [("all", 0, None), ("set", 1001, None)]),
    }
    written = {r.entry_id: r["items"] and [tuple(c) for c in r["items"]] for r in load_table(spark, out, "set_menu").collect()}
    assert written == {1: stored, 2: stored, 3: [], 4: [(4, 1), (3, 2)], 5: stored, 6: stored, 9: None}
    assert load_table(spark, out, "promotions").filter("promotion_id = 2").first().scopes[1].object_id == 0
