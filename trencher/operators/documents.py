"""Printable documents as rows: invoice statements, kitchen tickets and the
items of each booking.

Lines are aggregated per order before they meet the invoice or order, so
each document is one row with an ordered list of numbered lines.  Values the
printed documents treat as missing are repaired the same way: a quantity of
0 or NULL prints as 1, a missing amount is quantity times price, and a
missing or zero invoice gross falls back to the sum of the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trencher.functions import expressions as X

# Placeholders printed for missing values (Vietnamese UI strings).
ITEM_PLACEHOLDER = "Món ăn"
NO_TABLE_PLACEHOLDER = "Chưa chọn bàn"


def _lines_with_names(order_lines: DataFrame, dishes: DataFrame, buffet_sets: DataFrame) -> DataFrame:
    return order_lines.join(dishes.select("dish_id", "dish_name"), "dish_id", "left").join(
        buffet_sets.select("set_id", "set_name"), "set_id", "left"
    )


def invoice_lines(
    invoices: DataFrame, order_lines: DataFrame, dishes: DataFrame, buffet_sets: DataFrame
) -> DataFrame:
    """Lines of each invoice, told apart by ``line_id``: sold quantity, price and amount, item name and the dish's current price."""
    return (
        invoices.select("invoice_id", "order_id")
        .join(order_lines, "order_id", "inner")
        .join(dishes.select("dish_id", "dish_name", F.col("unit_price").alias("list_price")), "dish_id", "left")
        .join(buffet_sets.select("set_id", "set_name"), "set_id", "left")
        .select(
            "invoice_id", "line_id", "quantity", "unit_price", "amount",
            F.coalesce("dish_name", "set_name").alias("name"), "list_price",
        )
    )


def invoice_statements(
    invoices: DataFrame, sales_orders: DataFrame, order_lines: DataFrame, dishes: DataFrame, buffet_sets: DataFrame
) -> DataFrame:
    """One statement per invoice: header, numbered lines, subtotal, discount, surcharge and total.

    The total is not clamped at 0.  The subtotal is the invoice gross, or
    the sum of the printed line amounts when the gross is 0 or NULL.
    """
    lines = _lines_with_names(order_lines, dishes, buffet_sets)
    quantity = F.coalesce(F.nullif(F.col("quantity"), F.lit(0)), F.lit(1))
    price = F.coalesce(F.col("unit_price"), F.lit(0)).cast("decimal(18,2)")
    amount = F.coalesce(F.nullif(F.col("amount"), F.lit(0)), quantity * price).cast("decimal(28,2)")
    item = F.struct(
        F.coalesce("dish_name", "set_name", F.lit(ITEM_PLACEHOLDER)).alias("name"),
        quantity.alias("quantity"),
        price.alias("unit_price"),
        amount.alias("amount"),
    )
    per_order = lines.groupBy("order_id").agg(
        X.ordered_collect([F.col("line_id")], item).alias("_items"),
        F.sum(amount).cast("decimal(28,2)").alias("_lines_total"),
    )
    numbered = F.transform(
        F.col("_items"), lambda x, i: F.struct((i + 1).alias("line_no"), x["name"], x["quantity"], x["unit_price"], x["amount"])
    )
    rows = (
        invoices.select("invoice_id", "order_id", "gross", "discount", "surcharge", "payment_status", "issued_at")
        .join(sales_orders.select("order_id", "note", F.col("created_at").alias("order_created_at")), "order_id", "left")
        .join(per_order, "order_id", "left")
    )
    empty = F.array().cast(rows.select(numbered.alias("l")).schema["l"].dataType)
    subtotal = F.coalesce(F.nullif(F.col("gross"), F.lit(0)), F.col("_lines_total"), F.lit(0)).cast("decimal(28,2)")
    discount = F.coalesce("discount", F.lit(0)).cast("decimal(18,2)")
    surcharge = F.coalesce("surcharge", F.lit(0)).cast("decimal(18,2)")
    return rows.select(
        "invoice_id",
        F.concat(F.lit("HD"), F.col("invoice_id").cast("string")).alias("document_number"),
        "order_id",
        "note",
        "order_created_at",
        "issued_at",
        "payment_status",
        F.coalesce(numbered, empty).alias("lines"),
        subtotal.alias("subtotal"),
        discount.alias("discount"),
        surcharge.alias("surcharge"),
        (subtotal - discount + surcharge).cast("decimal(30,2)").alias("total"),
    )


def kitchen_tickets(
    sales_orders: DataFrame,
    order_lines: DataFrame,
    dishes: DataFrame,
    buffet_sets: DataFrame,
    dining_tables: DataFrame,
    areas: DataFrame,
) -> DataFrame:
    """One ticket per order: table, area, note and numbered item names with quantities, no prices."""
    lines = _lines_with_names(order_lines, dishes, buffet_sets)
    item = F.struct(
        F.coalesce("dish_name", "set_name", F.lit(ITEM_PLACEHOLDER)).alias("name"),
        F.coalesce(F.nullif(F.col("quantity"), F.lit(0)), F.lit(1)).alias("quantity"),
    )
    per_order = lines.groupBy("order_id").agg(X.ordered_collect([F.col("line_id")], item).alias("_items"))
    numbered = F.transform(F.col("_items"), lambda x, i: F.struct((i + 1).alias("line_no"), x["name"], x["quantity"]))
    rows = (
        sales_orders.select("order_id", "created_at", "note", "table_id")
        .join(dining_tables.select("table_id", "table_name", "area_id"), "table_id", "left")
        .join(areas.select("area_id", "area_name"), "area_id", "left")
        .join(per_order, "order_id", "left")
    )
    empty = F.array().cast(rows.select(numbered.alias("l")).schema["l"].dataType)
    return rows.select(
        "order_id",
        F.concat(F.lit("DH"), F.col("order_id").cast("string")).alias("document_number"),
        "created_at",
        F.coalesce("table_name", F.lit(NO_TABLE_PLACEHOLDER)).alias("table_name"),
        F.coalesce("area_name", F.lit("")).alias("area_name"),
        F.coalesce("note", F.lit("")).alias("note"),
        F.coalesce(numbered, empty).alias("items"),
    )


def booking_items(
    bookings: DataFrame, invoices: DataFrame, order_lines: DataFrame, dishes: DataFrame, buffet_sets: DataFrame
) -> DataFrame:
    """Booking -> linked invoices -> order lines: quantity, name and sold price.

    A booking with no linked invoice, or whose invoice has no lines, gives
    one row with NULL item fields.
    """
    linked = invoices.filter(F.col("booking_id").isNotNull()).select("booking_id", "invoice_id", "order_id")
    lines = _lines_with_names(order_lines, dishes, buffet_sets).select(
        "order_id", "line_id", "quantity", F.coalesce("dish_name", "set_name").alias("name"), "unit_price"
    )
    return (
        bookings.select("booking_id")
        .join(linked, "booking_id", "left")
        .join(lines, "order_id", "left")
        .select("booking_id", "invoice_id", "line_id", "quantity", "name", "unit_price")
    )


def render_invoices(statements: DataFrame) -> DataFrame:
    """One HTML document per invoice statement: (invoice_id, html).

    Built with string functions inside the query, so rendering runs on the
    executors with the rest of the plan.  Discount and surcharge rows appear
    only when above 0; all text is escaped.
    """
    row = F.transform(
        F.col("lines"),
        lambda x: F.format_string(
            "<tr><td>%d</td><td>%s</td><td>%d</td><td>%s</td><td>%s</td></tr>",
            x["line_no"], X.escape_html(x["name"]), x["quantity"], X.format_money(x["unit_price"]),
            X.format_money(x["amount"]),
        ),
    )
    discount = F.when(F.col("discount") > 0, F.format_string("<p>Giảm giá: %s</p>", X.format_money(F.col("discount"))))
    surcharge = F.when(
        F.col("surcharge") > 0, F.format_string("<p>Phụ thu: %s</p>", X.format_money(F.col("surcharge")))
    )
    html = F.concat(
        F.format_string(
            "<article class=\"invoice\"><h1>%s</h1><p>Ngày lập: %s</p><p>Trạng thái: %s</p><p>Ghi chú: %s</p><table>",
            F.col("document_number"), F.coalesce(F.date_format("issued_at", "dd/MM/yyyy"), F.lit("")),
            X.escape_html(F.coalesce(X.label(F.col("payment_status"), X.PAYMENT_STATUS_LABELS), F.lit(""))),
            X.escape_html(F.coalesce("note", F.lit(""))),
        ),
        F.array_join(row, ""),
        F.format_string("</table><p>Tạm tính: %s</p>", X.format_money(F.col("subtotal"))),
        F.coalesce(discount, F.lit("")),
        F.coalesce(surcharge, F.lit("")),
        F.format_string("<p>Tổng cộng: %s</p></article>", X.format_money(F.col("total"))),
    )
    return statements.select("invoice_id", html.alias("html"))


def render_tickets(tickets: DataFrame) -> DataFrame:
    """One HTML kitchen ticket per order: (order_id, html), no prices."""
    row = F.transform(
        F.col("items"),
        lambda x: F.format_string("<li>%d. %s x%d</li>", x["line_no"], X.escape_html(x["name"]), x["quantity"]),
    )
    html = F.concat(
        F.format_string(
            "<article class=\"ticket\"><h1>%s</h1><p>%s %s</p><p>Bàn: %s</p><p>Khu vực: %s</p><p>Ghi chú: %s</p><ol>",
            F.col("document_number"),
            F.coalesce(F.date_format("created_at", "dd/MM/yyyy"), F.lit("")),
            F.coalesce(F.date_format("created_at", "HH:mm:ss"), F.lit("")),
            X.escape_html(F.col("table_name")), X.escape_html(F.col("area_name")), X.escape_html(F.col("note")),
        ),
        F.array_join(row, ""),
        F.lit("</ol></article>"),
    )
    return tickets.select("order_id", html.alias("html"))


# Reference SQL (DuckDB, tables registered as views).
INVOICE_LINES_SQL = """
SELECT i.invoice_id, l.line_id, l.quantity, l.unit_price, l.amount, coalesce(d.dish_name, s.set_name) AS name,
       d.unit_price AS list_price
FROM invoices i JOIN order_lines l ON l.order_id = i.order_id
LEFT JOIN dishes d ON d.dish_id = l.dish_id
LEFT JOIN buffet_sets s ON s.set_id = l.set_id
"""

INVOICE_STATEMENTS_SQL = """
WITH l AS (
  SELECT ol.order_id, ol.line_id, coalesce(d.dish_name, s.set_name, 'Món ăn') AS name,
         coalesce(nullif(ol.quantity, 0), 1) AS quantity,
         CAST(coalesce(ol.unit_price, 0) AS DECIMAL(18,2)) AS unit_price,
         CAST(coalesce(nullif(ol.amount, 0), coalesce(nullif(ol.quantity, 0), 1) * coalesce(ol.unit_price, 0))
              AS DECIMAL(28,2)) AS amount
  FROM order_lines ol LEFT JOIN dishes d ON d.dish_id = ol.dish_id LEFT JOIN buffet_sets s ON s.set_id = ol.set_id),
n AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_id) AS line_no FROM l),
per AS (
  SELECT order_id,
         list(struct_pack(line_no := CAST(line_no AS INTEGER), name := name, quantity := quantity,
                          unit_price := unit_price, amount := amount) ORDER BY line_id) AS lines,
         CAST(sum(amount) AS DECIMAL(28,2)) AS lines_total
  FROM n GROUP BY order_id),
r AS (
  SELECT i.invoice_id, i.order_id, o.note, o.created_at AS order_created_at, i.issued_at, i.payment_status,
         coalesce(p.lines, []) AS lines,
         CAST(coalesce(nullif(i.gross, 0), p.lines_total, 0) AS DECIMAL(28,2)) AS subtotal,
         CAST(coalesce(i.discount, 0) AS DECIMAL(18,2)) AS discount,
         CAST(coalesce(i.surcharge, 0) AS DECIMAL(18,2)) AS surcharge
  FROM invoices i LEFT JOIN sales_orders o ON o.order_id = i.order_id LEFT JOIN per p ON p.order_id = i.order_id)
SELECT invoice_id, 'HD' || invoice_id AS document_number, order_id, note, order_created_at, issued_at,
       payment_status, lines, subtotal, discount, surcharge,
       CAST(subtotal - discount + surcharge AS DECIMAL(30,2)) AS total
FROM r
"""

KITCHEN_TICKETS_SQL = """
WITH n AS (
  SELECT ol.order_id, ol.line_id, coalesce(d.dish_name, s.set_name, 'Món ăn') AS name,
         coalesce(nullif(ol.quantity, 0), 1) AS quantity,
         row_number() OVER (PARTITION BY ol.order_id ORDER BY ol.line_id) AS line_no
  FROM order_lines ol LEFT JOIN dishes d ON d.dish_id = ol.dish_id LEFT JOIN buffet_sets s ON s.set_id = ol.set_id),
per AS (
  SELECT order_id,
         list(struct_pack(line_no := CAST(line_no AS INTEGER), name := name, quantity := quantity) ORDER BY line_id)
           AS items
  FROM n GROUP BY order_id)
SELECT o.order_id, 'DH' || o.order_id AS document_number, o.created_at,
       coalesce(t.table_name, 'Chưa chọn bàn') AS table_name, coalesce(a.area_name, '') AS area_name,
       coalesce(o.note, '') AS note, coalesce(p.items, []) AS items
FROM sales_orders o LEFT JOIN dining_tables t ON t.table_id = o.table_id
LEFT JOIN areas a ON a.area_id = t.area_id
LEFT JOIN per p ON p.order_id = o.order_id
"""

BOOKING_ITEMS_SQL = """
SELECT b.booking_id, i.invoice_id, ol.line_id, ol.quantity, coalesce(d.dish_name, s.set_name) AS name, ol.unit_price
FROM bookings b
LEFT JOIN invoices i ON i.booking_id = b.booking_id
LEFT JOIN order_lines ol ON ol.order_id = i.order_id
LEFT JOIN dishes d ON d.dish_id = ol.dish_id
LEFT JOIN buffet_sets s ON s.set_id = ol.set_id
"""
