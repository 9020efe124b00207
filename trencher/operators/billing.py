"""Invoicing: issue invoices for open orders, apply invoice edits, and price
promotion discounts.  All return new rows or new snapshots as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trencher.functions import expressions as X
from trencher.operators.paging import ids_above
from trencher.operators.spreading import spread_by_key


def open_orders(sales_orders: DataFrame, order_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Orders without an invoice, with their ``total`` and the sum of their line amounts in ``_lines``.

    Orders, lines and invoices are put below each other and grouped once, so
    no task has to hold sorted parts of all three tables for a join.
    """
    money = F.lit(None).cast("decimal(18,2)")
    named = F.col("order_id").isNotNull()
    order = sales_orders.select("order_id", "total", money.alias("amount"), F.lit("order").alias("_kind"))
    line = order_lines.filter(named).select("order_id", money.alias("total"), "amount", F.lit("line").alias("_kind"))
    invoice = invoices.filter(named).select("order_id", money.alias("total"), money.alias("amount"), F.lit("invoice").alias("_kind"))
    grouped = spread_by_key(order.unionByName(line).unionByName(invoice), "order_id").groupBy("order_id").agg(
        F.min("total").alias("total"),
        F.sum("amount").alias("_lines"),
        F.bool_or(F.col("_kind") == "order").alias("_ordered"),
        F.bool_or(F.col("_kind") == "invoice").alias("_invoiced"),
    )
    return grouped.filter(F.col("_ordered") & ~F.col("_invoiced")).drop("_ordered", "_invoiced")


def issue_invoices(sales_orders: DataFrame, order_lines: DataFrame, invoices: DataFrame, as_of, next_invoice_id: int) -> DataFrame:
    """One unpaid invoice for every order that has none.

    Gross is the sum of the order's line amounts when that sum exists and is
    not 0, else the order total when set and not 0, else 0.  New ids count up
    from ``next_invoice_id + 1`` in order-id order, so a rerun on the same
    input issues the same ids, and a rerun on the output issues nothing.
    """
    rows = open_orders(sales_orders, order_lines, invoices)
    gross = F.coalesce(
        F.nullif(F.col("_lines"), F.lit(0)), F.nullif(F.col("total"), F.lit(0)), F.lit(0)
    ).cast("decimal(28,2)")
    numbered = ids_above(rows.select("order_id", gross.alias("gross")), "order_id", next_invoice_id, "invoice_id")
    return numbered.select(
        "invoice_id",
        "order_id",
        "gross",
        F.lit(None).cast("decimal(18,2)").alias("discount"),
        F.lit(None).cast("decimal(18,2)").alias("surcharge"),
        F.lit(X.UNPAID).alias("payment_status"),
        X.ts(X.as_datetime(as_of)).alias("issued_at"),
        F.lit("cash").alias("payment_method"),
        F.lit(None).cast("bigint").alias("booking_id"),
        F.lit(None).cast("decimal(18,2)").alias("amount_paid"),
    )


def adjust_invoices(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """New invoices snapshot after edits, with ``net`` recomputed.

    A status-only change sets the payment status alone.  A full edit sets
    discount and surcharge, storing 0 or NULL as NULL, the status (unpaid
    when NULL) and the method (cash when NULL).  When an invoice has several
    changes, the one with the highest ``seq`` applies.
    """
    last = changes.groupBy("invoice_id").agg(
        F.max_by(F.struct("status_only", "discount", "surcharge", "payment_status", "payment_method"), "seq").alias("_c")
    )
    rows = invoices.join(last, "invoice_id", "left")
    has = F.col("_c").isNotNull()
    status_only = has & F.coalesce(F.col("_c.status_only"), F.lit(False))
    full = has & ~F.coalesce(F.col("_c.status_only"), F.lit(False))
    out = rows.withColumns(
        {
            "discount": F.when(full, F.nullif(F.col("_c.discount"), F.lit(0)).cast("decimal(18,2)")).otherwise(F.col("discount")),
            "surcharge": F.when(full, F.nullif(F.col("_c.surcharge"), F.lit(0)).cast("decimal(18,2)")).otherwise(F.col("surcharge")),
            "payment_status": F.when(status_only, F.col("_c.payment_status"))
            .when(full, F.coalesce(F.col("_c.payment_status"), F.lit(X.UNPAID)))
            .otherwise(F.col("payment_status")),
            "payment_method": F.when(full, F.coalesce(F.col("_c.payment_method"), F.lit("cash"))).otherwise(
                F.col("payment_method")
            ),
            "changed": has,
        }
    )
    return out.drop("_c").withColumn("net", X.net().cast("decimal(20,2)"))


def catalogue_prices(dishes: DataFrame, buffet_sets: DataFrame) -> DataFrame:
    """Current price of every orderable item, keyed by (item_type, item_id)."""
    d = dishes.select(F.lit("dish").alias("item_type"), F.col("dish_id").alias("item_id"), F.col("unit_price").alias("_price"))
    s = buffet_sets.select(F.lit("set").alias("item_type"), F.col("set_id").alias("item_id"), F.col("unit_price").alias("_price"))
    return d.unionByName(s)


def price_orders(
    requests: DataFrame, dishes: DataFrame, buffet_sets: DataFrame, dining_tables: DataFrame
) -> DataFrame:
    """Price order requests line by line from the current catalogue.

    ``requests`` has ``order_id``, ``table_id`` and ``items``, an array of
    (item_type, item_id, quantity).  Each item is priced at today's list
    price; an unknown item is priced 0 and flagged ``price_missing``.  An
    order naming a table that does not exist is rejected; an order with no
    table (takeaway) is fine.  One row per item with the order's total.
    """
    items = requests.select("order_id", "table_id", F.posexplode("items").alias("_pos", "_item")).select(
        "order_id", "table_id", (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.col("_item.item_type").alias("item_type"), F.col("_item.item_id").alias("item_id"),
        F.col("_item.quantity").alias("quantity"),
    )
    priced = items.join(catalogue_prices(dishes, buffet_sets), ["item_type", "item_id"], "left")
    price = F.coalesce("_price", F.lit(0)).cast("decimal(18,2)")
    priced = priced.select(
        "order_id", "table_id", "line_no", "item_type", "item_id", "quantity", price.alias("unit_price"),
        (price * F.col("quantity")).cast("decimal(28,2)").alias("amount"), F.col("_price").isNull().alias("price_missing"),
    )
    known = dining_tables.select("table_id").distinct().withColumn("_known", F.lit(True))
    totals = (
        requests.select("order_id", "table_id")
        .join(known, "table_id", "left")
        .select(
            "order_id",
            (F.col("table_id").isNull() | F.col("_known").isNotNull()).alias("accepted"),
        )
        .join(priced.groupBy("order_id").agg(F.sum("amount").cast("decimal(38,2)").alias("order_total")), "order_id", "left")
    )
    return priced.join(totals, "order_id", "inner").select(
        "order_id", "line_no", "item_type", "item_id", "quantity", "unit_price", "amount", "price_missing",
        F.coalesce("order_total", F.lit(0)).cast("decimal(38,2)").alias("order_total"),
        "accepted",
        F.when(~F.col("accepted"), F.lit("unknown_table")).alias("reason"),
    )


def promotion_discounts(pairs: DataFrame, promotions: DataFrame) -> DataFrame:
    """Discount per (invoice, promotion) pair on the pair's ``total``.

    Inactive promotions give 0.  Percentage: ``min(total * value / 100, cap)``
    where a NULL or 0 cap means the total.  Fixed: ``min(value, total)``.
    Other kinds give 0.  Exact decimal arithmetic, no rounding.  The
    promotion list is a catalogue, joined by key.
    """
    rows = pairs.join(promotions, "promotion_id", "inner")
    total = F.col("total").cast("decimal(20,2)")
    value = F.col("value").cast("decimal(20,4)")
    cap = F.coalesce(F.nullif(F.col("cap").cast("decimal(20,2)"), F.lit(0)), total)
    pct = F.least(total * value / F.lit(100), cap)
    discount = (
        F.when(~F.coalesce(F.col("is_active"), F.lit(False)), F.lit(0))
        .when(F.col("kind") == "percentage", pct)
        .when(F.col("kind") == "fixed", F.least(value, total))
        .otherwise(F.lit(0))
    )
    return rows.select("invoice_id", F.col("promotion_id").cast("int"), discount.cast("decimal(38,6)").alias("discount"))


def invoice_change_checks(changes: DataFrame) -> DataFrame:
    """Broken entry rules of invoice edits: negative discount or surcharge, unknown method or status."""
    rules = X.broken_rules(
        X.rule(F.col("discount") < 0, "discount_negative"),
        X.rule(F.col("surcharge") < 0, "surcharge_negative"),
        X.rule(F.col("payment_method").isNotNull() & ~F.col("payment_method").isin("cash", "bank"), "method_unknown"),
        X.rule(
            F.col("payment_status").isNotNull() & ~F.col("payment_status").isin(X.PAID, X.UNPAID, X.CANCELLED_INVOICE),
            "status_unknown",
        ),
    )
    return changes.withColumn("errors", rules).withColumn("valid", F.size("errors") == 0)


def status_change_checks(changes: DataFrame, allowed: tuple[str, ...]) -> DataFrame:
    """Status changes whose target is one of ``allowed``."""
    errors = X.broken_rules(X.rule(~F.coalesce(F.col("status").isin(*allowed), F.lit(False)), "status_unknown"))
    return changes.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)
