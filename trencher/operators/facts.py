"""The sales fact table: invoiced money by order line."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def _share(net: Column, part: Column, whole: Column) -> Column:
    """``net * part / whole`` in whole cents, halves away from zero; integers only, so nothing is rounded twice."""
    wide = [column.cast("decimal(19,0)") for column in (F.abs(net), part, whole)]
    return F.signum(net).cast("bigint") * F.call_function("div", wide[0] * wide[1] * 2 + wide[2], wide[2] * 2)


def sales_facts(invoices: DataFrame, sales_orders: DataFrame, order_lines: DataFrame, dining_tables: DataFrame) -> DataFrame:
    """Every invoice with each line of its order and that line's part of the net amount.

    Lines share the net amount by their own amounts, or equally if none is above 0.  A
    line gets what the running total, rounded to cents, grows by, so that an
    invoice's rows add up to its net amount.  An invoice without lines is one row.
    """
    order = Window.partitionBy("order_id")
    so_far = order.orderBy("line_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    charged = F.greatest(F.coalesce(_cents(F.col("amount")), F.lit(0)), F.lit(0))
    lines = (
        order_lines.select("order_id", "line_id", "dish_id", "set_id", "quantity", charged.alias("_charged"))
        .withColumn("_weight", F.when(F.max("_charged").over(order) > 0, F.col("_charged")).otherwise(1))
        .withColumns({"_all": F.sum("_weight").over(order), "_upto": F.sum("_weight").over(so_far)})
    )
    zero = F.lit(0)
    net = F.coalesce("gross", zero) - F.coalesce("discount", zero) + F.coalesce("surcharge", zero)
    issued = invoices.select("invoice_id", "order_id", F.to_date("issued_at").alias("issued_on"), "payment_status", _cents(net).alias("_net"))
    places = sales_orders.select("order_id", "table_id").join(dining_tables.select("table_id", "area_id"), "table_id", "left")
    before = F.col("_upto") - F.col("_weight")
    part = _share(F.col("_net"), F.col("_upto"), F.col("_all")) - _share(F.col("_net"), before, F.col("_all"))
    cents = F.when(F.col("_all").isNull(), F.col("_net")).otherwise(part)
    return issued.join(lines, "order_id", "left").join(places, "order_id", "left").select(
        "invoice_id", "line_id", "order_id", "issued_on", "payment_status", "area_id", "table_id", "dish_id", "set_id", "quantity",
        (cents.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(38,2)").alias("net_amount"),
    )


# Reference SQL (DuckDB, tables registered as views).
SALES_FACTS_SQL = """
WITH charged AS (SELECT *, greatest(CAST(coalesce(amount, 0) * 100 AS HUGEINT), 0) AS c FROM order_lines),
weighed AS (SELECT *, CASE WHEN max(c) OVER (PARTITION BY order_id) > 0 THEN c ELSE 1 END AS w FROM charged),
summed AS (
  SELECT *, CAST(sum(w) OVER (PARTITION BY order_id) AS HUGEINT) AS whole,
         CAST(sum(w) OVER (PARTITION BY order_id ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS HUGEINT) AS upto
  FROM weighed),
issued AS (SELECT *, CAST((coalesce(gross, 0) - coalesce(discount, 0) + coalesce(surcharge, 0)) * 100 AS HUGEINT) AS net FROM invoices)
SELECT i.invoice_id, l.line_id, i.order_id, CAST(i.issued_at AS DATE) AS issued_on, i.payment_status, t.area_id, o.table_id,
       l.dish_id, l.set_id, l.quantity,
       CAST(CASE WHEN whole IS NULL THEN net ELSE sign(net) * (
              (2 * abs(net) * upto + whole) // (2 * whole) - (2 * abs(net) * (upto - w) + whole) // (2 * whole)) END AS DECIMAL(36,0))
         * CAST(0.01 AS DECIMAL(2,2)) AS net_amount
FROM issued i LEFT JOIN summed l ON l.order_id = i.order_id
LEFT JOIN sales_orders o ON o.order_id = i.order_id LEFT JOIN dining_tables t ON t.table_id = o.table_id
"""
