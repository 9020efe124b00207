"""Dishes that guests order together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trencher.sources.tables import shared_folder


def dishes_ordered_together(order_lines: DataFrame) -> DataFrame:
    """Pairs of dishes in one order, with how much more often than by chance they meet (``lift``).

    One pass over the lines counts pairs, single dishes and orders: each order also
    yields every dish paired with itself, and its first dish marks the order.  The
    counts are bounded by the catalogue, so they are stored and joined as a small table.
    """
    shared_folder(order_lines.sparkSession)
    baskets = (
        order_lines.filter("dish_id IS NOT NULL AND quantity > 0").groupBy("order_id").agg(F.array_sort(F.collect_set("dish_id")).alias("dishes"))
    )
    firsts = baskets.select("dishes", F.posexplode("dishes").alias("at", "dish_a"))
    pairs = firsts.select("at", "dish_a", F.explode(F.expr("slice(dishes, at + 1, size(dishes))")).alias("dish_b"))
    counts = (
        pairs.groupBy("dish_a", "dish_b")
        .agg(F.count(F.lit(1)).alias("orders_both"), F.count_if((F.col("at") == 0) & (F.col("dish_a") == F.col("dish_b"))).alias("opened"))
        .checkpoint()
    )
    orders = counts.agg(F.sum("opened")).first()[0]
    single = counts.filter("dish_a = dish_b")
    # Products of two counts may pass 64 bits.
    both, of_a, of_b = (F.col(name).cast("double") for name in ("orders_both", "orders_a", "orders_b"))
    lift = both * F.lit(orders) / (of_a * of_b)
    return (
        counts.filter("dish_a < dish_b")
        .join(single.select("dish_a", F.col("orders_both").alias("orders_a")), "dish_a")
        .join(single.select("dish_b", F.col("orders_both").alias("orders_b")), "dish_b")
        .select("dish_a", "dish_b", "orders_a", "orders_b", "orders_both", lift.alias("lift"))
    )


# Reference SQL (DuckDB, tables registered as views).
DISHES_ORDERED_TOGETHER_SQL = """
WITH had AS (SELECT DISTINCT order_id, dish_id FROM order_lines WHERE dish_id IS NOT NULL AND quantity > 0),
single AS (SELECT dish_id, count(*) AS orders FROM had GROUP BY 1),
pairs AS (SELECT a.dish_id AS dish_a, b.dish_id AS dish_b, count(*) AS orders_both
          FROM had a JOIN had b ON a.order_id = b.order_id AND a.dish_id < b.dish_id GROUP BY 1, 2)
SELECT dish_a, dish_b, a.orders AS orders_a, b.orders AS orders_b, orders_both,
       orders_both * (SELECT count(DISTINCT order_id) FROM had) / (a.orders * b.orders) AS lift
FROM pairs JOIN single a ON a.dish_id = dish_a JOIN single b ON b.dish_id = dish_b
"""
