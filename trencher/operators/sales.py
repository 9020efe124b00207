"""Menu sales reports: what sold, by dish and by category.

Order lines are the largest table.  Each report first narrows the orders in
scope (paid invoices in a period, or bookings in a span) and keeps only lines
of those orders with a semi join, so lines are never widened with invoice or
booking columns.  Catalogue tables (dishes, categories) are fixed in size;
the planner broadcasts them by their file statistics, and falls back to a
shuffled join if they ever outgrow the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trencher.functions import expressions as X
from trencher.operators.spreading import spread_by_key


def paid_order_ids(invoices: DataFrame, first_day, last_day) -> DataFrame:
    """Orders with a paid invoice issued in ``first_day..last_day``."""
    in_range = X.filter_days(invoices, "issued_at", first_day, last_day)
    return in_range.filter(F.col("payment_status") == X.PAID).select("order_id")


def booked_order_ids(bookings: DataFrame, sales_orders: DataFrame, start, end) -> DataFrame:
    """Orders whose booking starts in the raw span ``start..end``."""
    in_span = X.filter_span(bookings, "starts_at", start, end).select("booking_id")
    return sales_orders.select("order_id", "booking_id").join(in_span, "booking_id", "left_semi").select("order_id")


def per_item_orders(lines: DataFrame, item: str) -> DataFrame:
    """Line totals per item with distinct orders, in two aggregation levels.

    Lines first collapse per (item, order), which also spreads a very popular
    item over many tasks; the second level counts the orders per item.  This
    is the shape Spark uses for a distinct count, without first copying
    every line once per aggregate group.
    """
    per_pair = lines.groupBy(item, "order_id").agg(
        F.sum("quantity").alias("_q"),
        F.sum("amount").alias("_a"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("_r"),
        F.sum("unit_price").alias("_ps"),
        F.count("unit_price").alias("_pn"),
    )
    return per_pair.groupBy(item).agg(
        F.sum("_q").cast("bigint").alias("total_quantity"),
        F.sum("_a").cast("decimal(28,2)").alias("total_revenue"),
        F.sum("_r").alias("_qxp"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("_ps").alias("_price_sum"),
        F.sum("_pn").alias("_price_n"),
    )


def mean_price(places: int = 0):
    """Unweighted mean of the line prices, as Spark's decimal average, then rounded."""
    mean = F.try_divide(F.col("_price_sum"), F.col("_price_n").cast("decimal(20,0)")).cast("decimal(22,6)")
    return F.round(mean, places).cast(f"decimal(18,{places})")


def _categorised_dishes(dishes: DataFrame, dish_categories: DataFrame) -> DataFrame:
    return dishes.select("dish_id", "dish_name", "category_id", F.col("unit_price").alias("list_price")).join(
        dish_categories.select("category_id", "category_name"), "category_id", "inner"
    )


def revenue_by_dish(
    invoices: DataFrame, order_lines: DataFrame, dishes: DataFrame, dish_categories: DataFrame, first_day, last_day
) -> DataFrame:
    """Lines of paid invoices per dish: quantity, line revenue, distinct orders, mean price.

    Uncategorised and unknown dishes drop out with the inner catalogue join;
    set lines have no dish id and drop out too.
    """
    lines = order_lines.select("order_id", "dish_id", "quantity", "unit_price", "amount").filter(
        F.col("dish_id").isNotNull()
    )
    orders = spread_by_key(paid_order_ids(invoices, first_day, last_day), "order_id", beside=order_lines)
    lines = lines.join(orders, "order_id", "left_semi")
    # Aggregate the lines per dish before joining the catalogue: the join
    # then sees one row per dish instead of one per line.
    per_dish = per_item_orders(lines, "dish_id").withColumn("avg_price", mean_price())
    named = per_dish.join(_categorised_dishes(dishes, dish_categories), "dish_id", "inner")
    # One row per catalogue dish: a fixed-size ranking, fine in one task.
    order = Window.orderBy(F.col("total_revenue").desc(), F.col("total_quantity").desc(), F.col("dish_id").asc())
    return named.select(
        "dish_id",
        "dish_name",
        "category_name",
        "total_quantity",
        "total_revenue",
        "order_count",
        "avg_price",
        F.row_number().over(order).cast("int").alias("rank"),
    )


def revenue_by_set(
    invoices: DataFrame, order_lines: DataFrame, buffet_sets: DataFrame, first_day, last_day
) -> DataFrame:
    """Lines of paid invoices per buffet set: quantity, line revenue, distinct orders, mean price.

    Unlike dishes, sets without a category are kept; set categories are not
    part of the extract, so the set's category id is reported as stored.
    Ranked by revenue, then quantity.
    """
    lines = order_lines.select("order_id", "set_id", "quantity", "unit_price", "amount").filter(
        F.col("set_id").isNotNull()
    )
    orders = spread_by_key(paid_order_ids(invoices, first_day, last_day), "order_id", beside=order_lines)
    lines = lines.join(orders, "order_id", "left_semi")
    per_set = per_item_orders(lines, "set_id").withColumn("avg_price", mean_price())
    named = per_set.join(buffet_sets.select("set_id", "set_name", "category_id"), "set_id", "inner")
    # One row per catalogue set: a fixed-size ranking.
    order = Window.orderBy(F.col("total_revenue").desc(), F.col("total_quantity").desc(), F.col("set_id").asc())
    return named.select(
        "set_id", "set_name", "category_id", "total_quantity", "total_revenue", "order_count", "avg_price",
        F.row_number().over(order).cast("int").alias("rank"),
    )


def _booked_dish_lines(
    bookings: DataFrame, sales_orders: DataFrame, order_lines: DataFrame, start, end
) -> DataFrame:
    lines = order_lines.select("order_id", "dish_id", "quantity", "unit_price").filter(F.col("dish_id").isNotNull())
    orders = spread_by_key(booked_order_ids(bookings, sales_orders, start, end), "order_id", beside=order_lines)
    return lines.join(orders, "order_id", "left_semi")


def category_sales(
    bookings: DataFrame,
    sales_orders: DataFrame,
    order_lines: DataFrame,
    dishes: DataFrame,
    dish_categories: DataFrame,
    start,
    end,
) -> DataFrame:
    """Dish sales per category for orders tied to bookings starting in the span; payment ignored."""
    lines = _booked_dish_lines(bookings, sales_orders, order_lines, start, end)
    per_dish = lines.groupBy("dish_id").agg(
        F.sum("quantity").cast("bigint").alias("q"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("r"),
    )
    per_category = (
        per_dish.join(_categorised_dishes(dishes, dish_categories), "dish_id", "inner")
        .groupBy("category_id", "category_name")
        .agg(
            F.count_distinct("dish_id").alias("dish_count"),
            F.sum("q").cast("bigint").alias("total_quantity"),
            F.sum("r").cast("decimal(38,2)").alias("revenue"),
        )
    )
    # One row per dish category: a fixed-size ranking.
    order = Window.orderBy(F.col("revenue").desc(), F.col("category_id").asc())
    return per_category.withColumn("rank", F.row_number().over(order).cast("int"))


def popular_dishes(
    bookings: DataFrame,
    sales_orders: DataFrame,
    order_lines: DataFrame,
    dishes: DataFrame,
    dish_categories: DataFrame,
    start,
    end,
    k: int = 20,
) -> DataFrame:
    """The ``k`` dishes with the largest quantity on orders tied to bookings in the span."""
    lines = _booked_dish_lines(bookings, sales_orders, order_lines, start, end).withColumn(
        "amount", F.lit(None).cast("decimal(18,2)")
    )
    per_dish = per_item_orders(lines, "dish_id").withColumn("revenue", F.col("_qxp").cast("decimal(38,2)"))
    named = per_dish.join(_categorised_dishes(dishes, dish_categories), "dish_id", "inner")
    top = named.orderBy(F.col("total_quantity").desc(), F.col("dish_id").asc()).limit(k)
    # Ranks the k rows kept by the top-k above.
    order = Window.orderBy(F.col("total_quantity").desc(), F.col("dish_id").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "dish_id",
        "dish_name",
        "category_name",
        "list_price",
        "total_quantity",
        "order_count",
        "revenue",
    )


# Reference SQL (DuckDB, tables registered as views) for the default periods.
DISH_REVENUE_SQL = """
SELECT d.dish_id, d.dish_name, c.category_name,
       CAST(sum(l.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(l.amount) AS DECIMAL(28,2)) AS total_revenue,
       count(DISTINCT l.order_id) AS order_count,
       CAST(round(avg(l.unit_price), 0) AS DECIMAL(18,0)) AS avg_price,
       CAST(row_number() OVER (ORDER BY sum(l.amount) DESC, sum(l.quantity) DESC, d.dish_id) AS INTEGER) AS rank
FROM order_lines l
JOIN dishes d ON d.dish_id = l.dish_id
JOIN dish_categories c ON c.category_id = d.category_id
WHERE EXISTS (SELECT 1 FROM invoices i
              WHERE i.order_id = l.order_id AND i.payment_status = 'paid'
                AND CAST(i.issued_at AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31')
GROUP BY d.dish_id, d.dish_name, c.category_name
"""

_BOOKED_LINES = """
FROM order_lines l
JOIN dishes d ON d.dish_id = l.dish_id
JOIN dish_categories c ON c.category_id = d.category_id
WHERE EXISTS (SELECT 1 FROM sales_orders o JOIN bookings b ON b.booking_id = o.booking_id
              WHERE o.order_id = l.order_id
                AND b.starts_at BETWEEN TIMESTAMP '2025-10-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00')
"""

CATEGORY_SALES_SQL = f"""
SELECT c.category_id, c.category_name, count(DISTINCT d.dish_id) AS dish_count,
       CAST(sum(l.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS revenue,
       CAST(row_number() OVER (ORDER BY sum(l.quantity * l.unit_price) DESC, c.category_id) AS INTEGER) AS rank
{_BOOKED_LINES}
GROUP BY c.category_id, c.category_name
"""

POPULAR_DISHES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sum(l.quantity) DESC, d.dish_id) AS INTEGER) AS rank,
       d.dish_id, d.dish_name, c.category_name, d.unit_price AS list_price,
       CAST(sum(l.quantity) AS BIGINT) AS total_quantity, count(DISTINCT l.order_id) AS order_count,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS revenue
{_BOOKED_LINES}
GROUP BY d.dish_id, d.dish_name, c.category_name, d.unit_price
ORDER BY total_quantity DESC, d.dish_id
LIMIT 20
"""

SET_REVENUE_SQL = """
SELECT s.set_id, s.set_name, s.category_id,
       CAST(sum(l.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(l.amount) AS DECIMAL(28,2)) AS total_revenue,
       count(DISTINCT l.order_id) AS order_count,
       CAST(round(avg(l.unit_price), 0) AS DECIMAL(18,0)) AS avg_price,
       CAST(row_number() OVER (ORDER BY sum(l.amount) DESC, sum(l.quantity) DESC, s.set_id) AS INTEGER) AS rank
FROM order_lines l
JOIN buffet_sets s ON s.set_id = l.set_id
WHERE EXISTS (SELECT 1 FROM invoices i
              WHERE i.order_id = l.order_id AND i.payment_status = 'paid'
                AND CAST(i.issued_at AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31')
GROUP BY s.set_id, s.set_name, s.category_id
"""
