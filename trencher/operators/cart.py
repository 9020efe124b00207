"""Consolidate cart actions into order items.

Per order and item, actions apply in ``seq`` order to a state that is either
absent or present with a quantity:

* ``add``: absent becomes quantity 1; present gains 1.
* ``set`` with n > 0: present becomes n; absent stays absent.
* ``set`` with n <= 0, and ``remove``: the item becomes absent.

Each action is a function on that state, and every composition of such
functions has the same small shape:

* applied to *absent*: absent, or present with a fixed quantity;
* applied to *present(q)*: absent, a constant quantity, or ``q + k``.

Composition is associative, so the fold needs no single pass over an item's
whole history: actions are folded per (order, item, seq bucket), and the
bucket results are folded per (order, item).  Both levels use built-in
higher-order functions and stay inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ABSENT, CONSTANT, SHIFT = 0, 1, 2
BUCKET = 1024


def _fn(on_absent_present: Column, on_absent_qty: Column, on_present_kind: Column, on_present_value: Column) -> Column:
    return F.struct(
        on_absent_present.alias("ap"), on_absent_qty.cast("bigint").alias("aq"),
        on_present_kind.cast("int").alias("pk"), on_present_value.cast("bigint").alias("pv"),
    )


def _identity() -> Column:
    return _fn(F.lit(False), F.lit(0), F.lit(SHIFT), F.lit(0))


def action_function(op: Column, quantity: Column) -> Column:
    """The state function of one action."""
    add = _fn(F.lit(True), F.lit(1), F.lit(SHIFT), F.lit(1))
    clear = _fn(F.lit(False), F.lit(0), F.lit(ABSENT), F.lit(0))
    overwrite = _fn(F.lit(False), F.lit(0), F.lit(CONSTANT), quantity)
    return (
        F.when(op == "add", add)
        .when((op == "remove") | ((op == "set") & (F.coalesce(quantity, F.lit(0)) <= 0)), clear)
        .when(op == "set", overwrite)
        .otherwise(_identity())
    )


def _apply_to_present(g: Column, q: Column) -> tuple[Column, Column]:
    """g applied to present(q): (present?, quantity)."""
    present = g["pk"] != F.lit(ABSENT)
    qty = F.when(g["pk"] == F.lit(CONSTANT), g["pv"]).otherwise(q + g["pv"])
    return present, qty


def compose(f: Column, g: Column) -> Column:
    """The function "apply f, then g"."""
    # On absent: f gives absent -> g's absent branch; f gives present(a) -> g on present(a).
    g_on_fa_present, g_on_fa_qty = _apply_to_present(g, f["aq"])
    ap = F.when(f["ap"], g_on_fa_present).otherwise(g["ap"])
    aq = F.when(f["ap"], g_on_fa_qty).otherwise(g["aq"])
    # On present(q): f absent -> g's absent branch, as a constant or absent.
    from_absent_kind = F.when(g["ap"], F.lit(CONSTANT)).otherwise(F.lit(ABSENT))
    # f constant c -> g on present(c), again a constant or absent.
    g_on_c_present, g_on_c_qty = _apply_to_present(g, f["pv"])
    from_const_kind = F.when(g_on_c_present, F.lit(CONSTANT)).otherwise(F.lit(ABSENT))
    # f shift k -> g absent stays absent, g constant stays constant, g shift adds up.
    pk = (
        F.when(f["pk"] == ABSENT, from_absent_kind)
        .when(f["pk"] == CONSTANT, from_const_kind)
        .otherwise(g["pk"])
    )
    pv = (
        F.when(f["pk"] == ABSENT, g["aq"])
        .when(f["pk"] == CONSTANT, g_on_c_qty)
        .otherwise(F.when(g["pk"] == SHIFT, f["pv"] + g["pv"]).otherwise(g["pv"]))
    )
    return _fn(ap, aq, pk, pv)


def _fold(items: Column) -> Column:
    """Compose an array of (order key, function) structs sorted by the key."""
    return F.aggregate(F.array_sort(items), _identity(), lambda acc, x: compose(acc, x["f"]))


def consolidate_cart(actions: DataFrame, dishes: DataFrame, buffet_sets: DataFrame) -> DataFrame:
    """Final cart lines and order totals from (order_id, seq, item_type, item_id, op, quantity).

    One row per order and item still present, with its quantity, today's
    list price, the line amount and the order's total (sum of price times
    quantity).  Unknown items are priced 0.
    """
    keys = ["order_id", "item_type", "item_id"]
    level1 = (
        actions.withColumn("_bucket", F.floor(F.col("seq") / F.lit(BUCKET)))
        .groupBy(*keys, "_bucket")
        .agg(F.collect_list(F.struct(F.col("seq"), action_function(F.col("op"), F.col("quantity")).alias("f"))).alias("_fs"))
        .select(*keys, "_bucket", _fold(F.col("_fs")).alias("f"))
    )
    level2 = level1.groupBy(*keys).agg(
        F.collect_list(F.struct(F.col("_bucket"), F.col("f"))).alias("_fs")
    ).select(*keys, _fold(F.col("_fs")).alias("f"))
    lines = level2.filter(F.col("f.ap")).select(*keys, F.col("f.aq").alias("quantity"))
    prices = dishes.select(
        F.lit("dish").alias("item_type"), F.col("dish_id").alias("item_id"), F.col("unit_price").alias("_p")
    ).unionByName(
        buffet_sets.select(F.lit("set").alias("item_type"), F.col("set_id").alias("item_id"), F.col("unit_price").alias("_p"))
    )
    priced = lines.join(prices, ["item_type", "item_id"], "left").select(
        "order_id", "item_type", "item_id", "quantity",
        F.coalesce("_p", F.lit(0)).cast("decimal(18,2)").alias("unit_price"),
    ).withColumn("amount", (F.col("unit_price") * F.col("quantity")).cast("decimal(28,2)"))
    totals = priced.groupBy("order_id").agg(F.sum("amount").cast("decimal(38,2)").alias("order_total"))
    return priced.join(totals, "order_id", "inner")
