"""Set menus, the guest-facing menu built on them, menu search and dish demand.

``set_menu`` is one small tree: rows of type category, and rows of type set
that name their category and list their dishes (dish_id, quantity per guest).
Numbering and lists run over this catalogue only; order lines are reduced
before they meet it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trencher.functions import expressions as X
from trencher.operators.promotions import runs_on

DISH_LIST = "array<struct<dish_id:bigint,dish_name:string,image:string,quantity:int,unit_price:decimal(18,2)>>"


def sets_of(set_menu: DataFrame) -> DataFrame:
    return set_menu.filter(F.col("entry_type") == "set")


def categories_of(set_menu: DataFrame) -> DataFrame:
    return set_menu.filter(F.col("entry_type") == "category")


def listed_dish(quantity: Column, unit_price: Column) -> Column:
    return F.struct("dish_id", "dish_name", "image", quantity.cast("int").alias("quantity"), unit_price.cast("decimal(18,2)").alias("unit_price"))


def dishes_of_sets(sets: DataFrame, dishes: DataFrame, with_prices: bool = True) -> DataFrame:
    """Per set (entry_id) the existing dishes it names, by id and quantity; repeated items stay."""
    items = sets.select("entry_id", F.inline("items")).join(dishes.select("dish_id", "dish_name", "image", "unit_price"), "dish_id")
    dish = listed_dish(F.col("quantity"), F.col("unit_price") if with_prices else F.lit(None))
    return items.groupBy("entry_id").agg(X.ordered_collect([F.col("dish_id"), F.col("quantity")], dish).alias("dishes"))


def sets_with_dishes(set_menu: DataFrame, dishes: DataFrame) -> DataFrame:
    """Every set with its category name and dishes, by category name and price."""
    sets = sets_of(set_menu)
    names = categories_of(set_menu).select(F.col("entry_id").alias("category_id"), F.col("entry_name").alias("category_name"))
    order = Window.orderBy(*[F.col(name).asc_nulls_last() for name in ("category_name", "unit_price", "entry_id")])
    return (
        sets.join(names, "category_id", "left")
        .join(dishes_of_sets(sets, dishes), "entry_id", "left")
        .select(
            F.col("entry_id").alias("set_id"),
            F.col("entry_name").alias("set_name"),
            "unit_price",
            "status",
            "category_name",
            F.coalesce("dishes", F.array().cast(DISH_LIST)).alias("dishes"),
            F.row_number().over(order).cast("bigint").alias("position"),
        )
    )


def set_category_counts(set_menu: DataFrame) -> DataFrame:
    """Sets per category, empty categories kept, numbered by name."""
    counts = sets_of(set_menu).groupBy("category_id").agg(F.count(F.lit(1)).alias("set_count"))
    categories = categories_of(set_menu).select(F.col("entry_id").alias("category_id"), F.col("entry_name").alias("category_name"))
    return categories.join(counts, "category_id", "left").select(
        "category_id",
        "category_name",
        F.coalesce("set_count", F.lit(0)).cast("bigint").alias("set_count"),
        F.row_number().over(Window.orderBy("category_name", "category_id")).alias("position"),
    )


def public_menu(dish_categories: DataFrame, dishes: DataFrame, set_menu: DataFrame, promotions: DataFrame, today) -> DataFrame:
    """What guests see, one row per entry: dish categories with their available
    dishes, active sets with theirs (without dish prices), set categories and
    the promotions running ``today``."""
    available = (
        dishes.filter(F.col("status") == "available")
        .groupBy("category_id")
        .agg(X.ordered_collect([F.col("dish_name"), F.col("dish_id")], listed_dish(F.lit(None), F.col("unit_price"))).alias("dishes"))
    )
    sets = sets_of(set_menu).filter(F.col("status") == "active")
    nothing = F.array().cast(DISH_LIST)

    def section(rows: DataFrame, name: str, entry: str, title: str, order: str, price: Column | None = None, listed: Column = nothing) -> DataFrame:
        position = F.row_number().over(Window.orderBy(F.col(order).asc_nulls_last(), F.col(entry)))
        return rows.select(
            F.lit(name).alias("section"),
            F.col(entry).alias("entry_id"),
            position.cast("bigint").alias("position"),
            F.col(title).alias("name"),
            (F.lit(None) if price is None else price).cast("decimal(18,2)").alias("unit_price"),
            F.coalesce(listed, nothing).alias("dishes"),
        )

    return (
        section(dish_categories.join(available, "category_id", "left"), "dish_category", "category_id", "category_name", "category_name", listed=F.col("dishes"))
        .unionByName(
            section(
                sets.join(dishes_of_sets(sets, dishes, with_prices=False), "entry_id", "left"),
                "set", "entry_id", "entry_name", "unit_price", F.col("unit_price"), F.col("dishes"),
            )
        )
        .unionByName(section(categories_of(set_menu), "set_category", "entry_id", "entry_name", "entry_name"))
        .unionByName(section(promotions.filter(runs_on(X.day(today))), "promotion", "promotion_id", "promotion_name", "ends_on"))
    )


def search_menu(dishes: DataFrame, set_menu: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Dishes and sets whose name or description holds a term; case is ignored, accents are not."""
    items = dishes.select(
        F.lit("dish").alias("item_type"), F.col("dish_id").alias("item_id"), F.col("dish_name").alias("item_name"), "unit_price", F.col("note").alias("details")
    ).unionByName(
        sets_of(set_menu).select(
            F.lit("set").alias("item_type"), F.col("entry_id").alias("item_id"), F.col("entry_name").alias("item_name"), "unit_price", F.col("description").alias("details")
        )
    )
    sought = items.withColumn("term", F.explode(F.array(*map(F.lit, terms))))
    found = [F.coalesce(F.lower(field).contains(F.lower("term")), F.lit(False)) for field in ("item_name", "details")]
    return sought.filter(found[0] | found[1]).select("term", "item_type", "item_id", "item_name", "unit_price")


def dish_demand(sales_orders: DataFrame, order_lines: DataFrame, set_menu: DataFrame, dishes: DataFrame) -> DataFrame:
    """Portions of each dish per month, ordered on its own and as part of sets.

    Lines are summed per month and item first, so only those sums are spread
    over the dishes of a set.
    """
    months = sales_orders.select("order_id", F.trunc(F.to_date("created_at"), "month").alias("month"))
    sold = (
        order_lines.filter("quantity > 0")
        .select("order_id", "dish_id", "set_id", "quantity")
        .join(months, "order_id")
        .groupBy("month", "dish_id", "set_id")
        .agg(F.sum("quantity").alias("quantity"))
    )
    items = sets_of(set_menu).select(F.col("entry_id").alias("set_id"), F.inline("items")).filter("dish_id IS NOT NULL")
    items = items.groupBy("set_id", "dish_id").agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("portions"))
    alone = sold.filter("dish_id IS NOT NULL").select("month", "dish_id", F.col("quantity").alias("direct"), F.lit(0).cast("bigint").alias("in_sets"))
    in_sets = sold.drop("dish_id").join(items, "set_id").select(
        "month", "dish_id", F.lit(0).cast("bigint").alias("direct"), (F.col("quantity") * F.col("portions")).alias("in_sets")
    )
    totals = alone.unionByName(in_sets).groupBy("month", "dish_id").agg(
        F.sum("direct").alias("direct_portions"), F.sum("in_sets").alias("set_portions")
    )
    return totals.join(dishes.select("dish_id", "dish_name"), "dish_id", "left").select(
        "month", "dish_id", "dish_name", "direct_portions", "set_portions", (F.col("direct_portions") + F.col("set_portions")).alias("portions")
    )


# Reference SQL (DuckDB, tables registered as views).
_ITEMS = """
items AS (
  SELECT s.entry_id, s.item.dish_id AS dish_id, s.item.quantity AS quantity
  FROM (SELECT entry_id, unnest(items) AS item FROM set_menu WHERE entry_type = 'set') s)
"""

SETS_WITH_DISHES_SQL = f"""
WITH {_ITEMS},
lists AS (
  SELECT i.entry_id, list(struct_pack(dish_id := d.dish_id, dish_name := d.dish_name, image := d.image,
                                      quantity := i.quantity, unit_price := d.unit_price)
                          ORDER BY d.dish_id, i.quantity NULLS FIRST) AS dishes
  FROM items i JOIN dishes d ON d.dish_id = i.dish_id GROUP BY i.entry_id)
SELECT s.entry_id AS set_id, s.entry_name AS set_name, s.unit_price, s.status, c.entry_name AS category_name,
       coalesce(l.dishes, []) AS dishes,
       row_number() OVER (ORDER BY c.entry_name NULLS LAST, s.unit_price NULLS LAST, s.entry_id) AS position
FROM set_menu s
LEFT JOIN set_menu c ON c.entry_type = 'category' AND c.entry_id = s.category_id
LEFT JOIN lists l ON l.entry_id = s.entry_id
WHERE s.entry_type = 'set'
"""

SET_CATEGORY_COUNTS_SQL = """
SELECT c.entry_id AS category_id, c.entry_name AS category_name,
       (SELECT count(*) FROM set_menu s WHERE s.entry_type = 'set' AND s.category_id = c.entry_id) AS set_count,
       row_number() OVER (ORDER BY c.entry_name, c.entry_id) AS position
FROM set_menu c WHERE c.entry_type = 'category'
"""

PUBLIC_MENU_SQL = f"""
WITH {_ITEMS},
entries AS (
  SELECT 'dish_category' AS section, c.category_id AS entry_id, c.category_name AS name, NULL AS unit_price,
         row_number() OVER (ORDER BY c.category_name, c.category_id) AS position
  FROM dish_categories c
  UNION ALL
  SELECT 'set', entry_id, entry_name, unit_price, row_number() OVER (ORDER BY unit_price NULLS LAST, entry_id)
  FROM set_menu WHERE entry_type = 'set' AND status = 'active'
  UNION ALL
  SELECT 'set_category', entry_id, entry_name, NULL, row_number() OVER (ORDER BY entry_name, entry_id)
  FROM set_menu WHERE entry_type = 'category'
  UNION ALL
  SELECT 'promotion', promotion_id, promotion_name, NULL, row_number() OVER (ORDER BY ends_on NULLS LAST, promotion_id)
  FROM promotions
  WHERE is_active AND coalesce(starts_on <= DATE '2026-07-01', true) AND coalesce(ends_on >= DATE '2026-07-01', true)),
listed AS (
  SELECT 'dish_category' AS section, category_id AS entry_id,
         list(struct_pack(dish_id := dish_id, dish_name := dish_name, image := image,
                          quantity := CAST(NULL AS INTEGER), unit_price := unit_price)
              ORDER BY dish_name, dish_id) AS dishes
  FROM dishes WHERE status = 'available' GROUP BY category_id
  UNION ALL
  SELECT 'set', i.entry_id,
         list(struct_pack(dish_id := d.dish_id, dish_name := d.dish_name, image := d.image,
                          quantity := i.quantity, unit_price := CAST(NULL AS DECIMAL(18,2)))
              ORDER BY d.dish_id, i.quantity NULLS FIRST)
  FROM items i JOIN dishes d ON d.dish_id = i.dish_id GROUP BY i.entry_id)
SELECT e.section, e.entry_id, e.position, e.name, e.unit_price, coalesce(l.dishes, []) AS dishes
FROM entries e LEFT JOIN listed l ON l.section = e.section AND l.entry_id = e.entry_id
"""

SEARCH_MENU_SQL = """
WITH items AS (
  SELECT 'dish' AS item_type, dish_id AS item_id, dish_name AS item_name, unit_price, note AS details FROM dishes
  UNION ALL
  SELECT 'set', entry_id, entry_name, unit_price, description FROM set_menu WHERE entry_type = 'set')
SELECT t.term, i.item_type, i.item_id, i.item_name, i.unit_price
FROM items i, (SELECT unnest(['NƯỚNG', 'vip', 'tiệc', '%']) AS term) t
WHERE contains(lower(i.item_name), lower(t.term)) OR coalesce(contains(lower(i.details), lower(t.term)), false)
"""

DISH_DEMAND_SQL = f"""
WITH {_ITEMS},
lines AS (
  SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS month, l.dish_id, l.set_id, l.quantity
  FROM order_lines l JOIN sales_orders o ON o.order_id = l.order_id WHERE l.quantity > 0),
parts AS (
  SELECT month, dish_id, quantity AS direct, 0 AS in_sets FROM lines WHERE dish_id IS NOT NULL
  UNION ALL
  SELECT l.month, i.dish_id, 0, l.quantity * coalesce(i.quantity, 0)
  FROM lines l JOIN items i ON i.entry_id = l.set_id WHERE i.dish_id IS NOT NULL)
SELECT p.month, p.dish_id, d.dish_name, CAST(sum(direct) AS BIGINT) AS direct_portions,
       CAST(sum(in_sets) AS BIGINT) AS set_portions, CAST(sum(direct) + sum(in_sets) AS BIGINT) AS portions
FROM parts p LEFT JOIN dishes d ON d.dish_id = p.dish_id
GROUP BY p.month, p.dish_id, d.dish_name
"""
