"""Cart consolidation against a plain sequential model, on random action lists."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trencher.operators import cart
from trencher.sources import schemas


def model(actions):
    state = {}
    for order_id, seq, kind, item, op, qty in sorted(actions, key=lambda a: a[1]):
        key = (order_id, kind, item)
        if op == "add":
            state[key] = state.get(key, 0) + 1
        elif op == "remove" or (op == "set" and qty <= 0):
            state.pop(key, None)
        elif op == "set" and key in state:
            state[key] = qty
    return state


ACTION = st.tuples(
    st.integers(1, 2), st.sampled_from(["dish", "set"]), st.integers(1, 2),
    st.sampled_from(["add", "add", "set", "remove"]), st.integers(-1, 4),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ACTION, max_size=30), st.integers(1, 2000))
def test_matches_sequential_model(spark, raw, spread):
    # seq values are spread out so that folds cross bucket boundaries.
    actions = [(o, i * spread, k, it, op, q) for i, (o, k, it, op, q) in enumerate(raw)]
    df = spark.createDataFrame(actions, "order_id bigint, seq bigint, item_type string, item_id bigint, op string, quantity int")
    dishes = spark.createDataFrame([(1, "A", 1, Decimal("10"), "available", False, None, None)], schemas.DISHES)
    sets = spark.createDataFrame([(2, "S", Decimal("100"), None, None, None, "active", None, None)], schemas.BUFFET_SETS)
    got = {(r.order_id, r.item_type, r.item_id): r.quantity for r in cart.consolidate_cart(df, dishes, sets).collect()}
    assert got == model(actions)


def test_totals(spark):
    actions = [(1, 1, "dish", 1, "add", None), (1, 2, "dish", 1, "add", None), (1, 3, "set", 2, "add", None),
               (1, 4, "set", 2, "set", 3), (1, 5, "dish", 9, "add", None)]
    df = spark.createDataFrame(actions, "order_id bigint, seq bigint, item_type string, item_id bigint, op string, quantity int")
    dishes = spark.createDataFrame([(1, "A", 1, Decimal("10"), "available", False, None, None)], schemas.DISHES)
    sets = spark.createDataFrame([(2, "S", Decimal("100"), None, None, None, "active", None, None)], schemas.BUFFET_SETS)
    rows = cart.consolidate_cart(df, dishes, sets).collect()
    assert {r.order_total for r in rows} == {Decimal("320.00")}
    assert {(r.item_type, r.item_id): (r.quantity, r.amount) for r in rows} == {
        ("dish", 1): (2, Decimal("20.00")), ("set", 2): (3, Decimal("300.00")), ("dish", 9): (1, Decimal("0.00"))}
