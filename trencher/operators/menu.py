"""Menu listings and the nested public menu.

The catalogue is fixed in size, but the jobs are written the same way as the
fact reports: children are aggregated per parent before the parent join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trencher.functions import expressions as X
from trencher.operators.paging import number_rows, page_of


def dish_list(
    dishes: DataFrame,
    dish_categories: DataFrame,
    page_size: int = 20,
    category_id: int | None = None,
    status: str | None = None,
    search: str | None = None,
) -> DataFrame:
    """Dishes with their category (inner), by category name, dish name and id, paged.

    Optional filters: one category, one status, and a pattern ``search``
    over the dish name (``%`` and ``_`` are wildcards, case folded).
    """
    if category_id is not None:
        dishes = dishes.filter(F.col("category_id") == F.lit(category_id))
    if status is not None:
        dishes = dishes.filter(F.col("status") == status)
    if search:
        dishes = dishes.filter(F.coalesce(F.col("dish_name").ilike(f"%{search}%"), F.lit(False)))
    rows = dishes.select("dish_id", "dish_name", "category_id", "unit_price", "status", "is_addon").join(
        dish_categories.select("category_id", "category_name"), "category_id", "inner"
    )
    numbered = number_rows(rows, [F.col("category_name"), F.col("dish_name"), F.col("dish_id")])
    return numbered.select(
        "dish_id", "dish_name", "category_name", "unit_price", "status", "is_addon", "position",
        page_of(F.col("position"), page_size).alias("page"),
    )


def dish_category_counts(dish_categories: DataFrame, dishes: DataFrame) -> DataFrame:
    """Dishes and available dishes per category, empty categories kept."""
    counts = dishes.filter(F.col("category_id").isNotNull()).groupBy("category_id").agg(
        F.count(F.lit(1)).alias("dish_count"), F.count_if(F.col("status") == "available").alias("available_count")
    )
    return dish_categories.select("category_id", "category_name").join(counts, "category_id", "left").select(
        "category_id",
        "category_name",
        F.coalesce("dish_count", F.lit(0)).cast("bigint").alias("dish_count"),
        F.coalesce("available_count", F.lit(0)).cast("bigint").alias("available_count"),
    )


def menu_by_category(dish_categories: DataFrame, dishes: DataFrame) -> DataFrame:
    """Every category with the count and the name-ordered list of its available dishes."""
    item = F.struct("dish_id", "dish_name", "unit_price", "is_addon", "image")
    lists = (
        dishes.filter(F.col("status") == "available")
        .groupBy("category_id")
        .agg(X.ordered_collect([F.col("dish_name"), F.col("dish_id")], item).alias("dishes"))
    )
    empty = F.array().cast(lists.schema["dishes"].dataType)
    out = dish_categories.select("category_id", "category_name").join(lists, "category_id", "left")
    out = out.withColumn("dishes", F.coalesce("dishes", empty))
    return out.select("category_id", "category_name", F.size("dishes").cast("bigint").alias("available_count"), "dishes")


def flatten_menu(menu: DataFrame) -> DataFrame:
    """One row per dish of a nested category menu, carrying the category."""
    return menu.select("category_id", "category_name", F.inline("dishes")).select(
        "category_id", "category_name", "dish_id", "dish_name", "unit_price", "is_addon"
    )


def orderable_items(dishes: DataFrame, buffet_sets: DataFrame) -> DataFrame:
    """Available dishes and active sets in one shape."""
    d = dishes.filter(F.col("status") == "available").select(
        F.col("dish_id").alias("item_id"), F.lit("dish").alias("item_type"), F.col("dish_name").alias("name"),
        F.col("unit_price").alias("price"), "image",
    )
    s = buffet_sets.filter(F.col("status") == "active").select(
        F.col("set_id").alias("item_id"), F.lit("set").alias("item_type"), F.col("set_name").alias("name"),
        F.col("unit_price").alias("price"), "image",
    )
    return d.unionByName(s)


# Reference SQL (DuckDB, tables registered as views).
DISH_LIST_SQL = """
WITH rows AS (
  SELECT d.dish_id, d.dish_name, c.category_name, d.unit_price, d.status, d.is_addon,
         row_number() OVER (ORDER BY c.category_name COLLATE "C", d.dish_name COLLATE "C", d.dish_id) AS position
  FROM dishes d JOIN dish_categories c ON c.category_id = d.category_id)
SELECT dish_id, dish_name, category_name, unit_price, status, is_addon, CAST(position AS BIGINT) AS position,
       CAST(ceil(position / 20.0) AS BIGINT) AS page
FROM rows
"""

DISH_CATEGORY_COUNTS_SQL = """
SELECT c.category_id, c.category_name,
       CAST(count(d.dish_id) AS BIGINT) AS dish_count,
       CAST(count(d.dish_id) FILTER (WHERE d.status = 'available') AS BIGINT) AS available_count
FROM dish_categories c LEFT JOIN dishes d ON d.category_id = c.category_id
GROUP BY c.category_id, c.category_name
"""

MENU_BY_CATEGORY_SQL = """
WITH lists AS (
  SELECT category_id,
         list(struct_pack(dish_id := dish_id, dish_name := dish_name, unit_price := unit_price,
                          is_addon := is_addon, image := image)
              ORDER BY dish_name COLLATE "C", dish_id) AS dishes
  FROM dishes WHERE status = 'available' GROUP BY category_id)
SELECT c.category_id, c.category_name, CAST(len(coalesce(l.dishes, [])) AS BIGINT) AS available_count,
       coalesce(l.dishes, []) AS dishes
FROM dish_categories c LEFT JOIN lists l ON l.category_id = c.category_id
"""

FLATTEN_MENU_SQL = """
SELECT c.category_id, c.category_name, d.dish_id, d.dish_name, d.unit_price, d.is_addon
FROM dishes d JOIN dish_categories c ON c.category_id = d.category_id
WHERE d.status = 'available'
"""

ORDERABLE_ITEMS_SQL = """
SELECT dish_id AS item_id, 'dish' AS item_type, dish_name AS name, unit_price AS price, image
FROM dishes WHERE status = 'available'
UNION ALL
SELECT set_id, 'set', set_name, unit_price, image FROM buffet_sets WHERE status = 'active'
"""
