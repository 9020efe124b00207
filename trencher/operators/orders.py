"""Orders as documents: each order with its table, area, invoice and lines.

Lines are aggregated per order first (an order holds a handful of lines),
then left-joined to the orders, so an order without lines carries an empty
list.  Catalogue names come from dishes and sets by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trencher.functions import expressions as X
from trencher.operators.paging import number_rows

SUMMARY_LIMIT = 100


def named_lines(order_lines: DataFrame, dishes: DataFrame, buffet_sets: DataFrame) -> DataFrame:
    """Order lines with item type (dish or set), item id and catalogue name."""
    return (
        order_lines.join(dishes.select("dish_id", "dish_name"), "dish_id", "left")
        .join(buffet_sets.select("set_id", "set_name"), "set_id", "left")
        .select(
            "line_id",
            "order_id",
            F.when(F.col("dish_id").isNotNull(), F.lit("dish"))
            .when(F.col("set_id").isNotNull(), F.lit("set"))
            .alias("item_type"),
            F.coalesce("dish_id", "set_id").alias("item_id"),
            F.when(F.col("dish_id").isNotNull(), F.col("dish_name")).otherwise(F.col("set_name")).alias("name"),
            "quantity",
            "unit_price",
            "amount",
        )
    )


def orders_with_lines(
    sales_orders: DataFrame,
    order_lines: DataFrame,
    dishes: DataFrame,
    buffet_sets: DataFrame,
    dining_tables: DataFrame,
    areas: DataFrame,
    invoices: DataFrame,
) -> DataFrame:
    """Every order, newest first, with table, area, invoice id, confirmation flag and lines."""
    item = F.struct("line_id", "item_type", "item_id", "name", "quantity", "unit_price", "amount")
    lines = named_lines(order_lines, dishes, buffet_sets).groupBy("order_id").agg(
        X.ordered_collect([F.col("line_id")], item).alias("lines")
    )
    invoice_ids = invoices.groupBy("order_id").agg(F.min("invoice_id").alias("invoice_id"))
    headers = (
        sales_orders.select("order_id", "created_at", "total", "note", "table_id")
        .join(dining_tables.select("table_id", "table_name", "area_id"), "table_id", "left")
        .join(areas.select("area_id", "area_name"), "area_id", "left")
        .join(invoice_ids, "order_id", "left")
    )
    # Number the narrow order headers, then attach the line lists: the
    # numbering's checkpoint never carries the nested lines.
    numbered = number_rows(headers, [F.col("created_at").desc(), F.col("order_id").desc()])
    rows = numbered.join(lines, "order_id", "left")
    empty = F.array().cast(lines.schema["lines"].dataType)
    return rows.select(
        "order_id", "created_at", "total", "note", "table_id", "table_name", "area_name", "invoice_id",
        F.col("invoice_id").isNotNull().alias("is_confirmed"), F.coalesce("lines", empty).alias("lines"),
        "position",
    )


def orders_by_id(
    sales_orders: DataFrame, order_lines: DataFrame, dishes: DataFrame, buffet_sets: DataFrame, ids: DataFrame
) -> DataFrame:
    """The orders named in ``ids`` with their lines (the short form: no table or invoice).

    Lines are gathered only for the requested orders: both tables are cut
    by a semi join on the ids before the lines are grouped.
    """
    wanted = ids.select("order_id").distinct()
    item = F.struct("line_id", "item_type", "item_id", "name", "quantity", "unit_price", "amount")
    lines = (
        named_lines(order_lines.join(wanted, "order_id", "left_semi"), dishes, buffet_sets)
        .groupBy("order_id")
        .agg(X.ordered_collect([F.col("line_id")], item).alias("lines"))
    )
    empty = F.array().cast(lines.schema["lines"].dataType)
    return (
        sales_orders.select("order_id", "created_at", "total", "note")
        .join(wanted, "order_id", "left_semi")
        .join(lines, "order_id", "left")
        .withColumn("lines", F.coalesce("lines", empty))
    )


def order_item_summary(order_lines: DataFrame, dishes: DataFrame, buffet_sets: DataFrame) -> DataFrame:
    """Per order, ``name (xN)`` for each named line in line order, joined by ", ".

    Text longer than the limit is cut to the limit and ends in ``...``.
    """
    named = named_lines(order_lines, dishes, buffet_sets).filter(F.col("name").isNotNull())
    part = F.format_string("%s (x%d)", F.col("name"), F.col("quantity"))
    per_order = named.groupBy("order_id").agg(
        F.array_join(X.ordered_collect([F.col("line_id")], part), ", ").alias("_text")
    )
    text = F.when(
        F.char_length("_text") > SUMMARY_LIMIT, F.concat(F.substring("_text", 1, SUMMARY_LIMIT), F.lit("..."))
    ).otherwise(F.col("_text"))
    return per_order.select("order_id", text.alias("summary"))


# Reference SQL (DuckDB, tables registered as views).
_NAMED_LINES = """
SELECT l.line_id, l.order_id,
       CASE WHEN l.dish_id IS NOT NULL THEN 'dish' WHEN l.set_id IS NOT NULL THEN 'set' END AS item_type,
       coalesce(l.dish_id, l.set_id) AS item_id,
       CASE WHEN l.dish_id IS NOT NULL THEN d.dish_name ELSE s.set_name END AS name,
       l.quantity, l.unit_price, l.amount
FROM order_lines l
LEFT JOIN dishes d ON d.dish_id = l.dish_id
LEFT JOIN buffet_sets s ON s.set_id = l.set_id
"""

ORDERS_WITH_LINES_SQL = f"""
WITH n AS ({_NAMED_LINES}),
lists AS (
  SELECT order_id,
         list(struct_pack(line_id := line_id, item_type := item_type, item_id := item_id, name := name,
                          quantity := quantity, unit_price := unit_price, amount := amount) ORDER BY line_id) AS lines
  FROM n GROUP BY order_id)
SELECT o.order_id, o.created_at, o.total, o.note, o.table_id, t.table_name, a.area_name, i.invoice_id,
       i.invoice_id IS NOT NULL AS is_confirmed, coalesce(l.lines, []) AS lines,
       row_number() OVER (ORDER BY o.created_at DESC, o.order_id DESC) AS position
FROM sales_orders o
LEFT JOIN dining_tables t ON t.table_id = o.table_id
LEFT JOIN areas a ON a.area_id = t.area_id
LEFT JOIN (SELECT order_id, min(invoice_id) AS invoice_id FROM invoices GROUP BY order_id) i ON i.order_id = o.order_id
LEFT JOIN lists l ON l.order_id = o.order_id
"""

ORDER_ITEM_SUMMARY_SQL = f"""
WITH n AS ({_NAMED_LINES}),
s AS (
  SELECT order_id, string_agg(name || ' (x' || CAST(quantity AS VARCHAR) || ')', ', ' ORDER BY line_id) AS t
  FROM n WHERE name IS NOT NULL GROUP BY order_id)
SELECT order_id, CASE WHEN length(t) > 100 THEN substr(t, 1, 100) || '...' ELSE t END AS summary FROM s
"""
