"""Data-quality jobs: label every stored row with the entry rules it breaks.

Entry forms reject one bad request at a time; here every stored row of a table
is labelled in one pass.  Each rule is a built-in column expression that
yields its name when broken, and ``array_compact`` keeps the broken ones in
rule order, so the whole check runs inside generated code with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from trencher.functions import expressions as X
from trencher.operators.spreading import spread_by_key
from trencher.sources.tables import table_path, write_table


def _c(name: str) -> Column:
    return F.col(name)


def _blank(name: str) -> Column:
    return _c(name).isNull() | (_c(name) == "")


def _longer(name: str, n: int) -> Column:
    return X.code_points(_c(name)) > n


def customer_rules() -> list[Column]:
    name_len = X.code_points(_c("full_name"))
    return [
        X.rule(_blank("full_name"), "name_required"),
        X.rule((_c("full_name") != "") & ((name_len < 2) | (name_len > 100)), "name_length"),
        X.rule(_blank("phone"), "phone_required"),
        X.rule((_c("phone") != "") & ~X.is_phone(_c("phone")), "phone_format"),
        X.rule(_c("gender").isNotNull() & ~_c("gender").isin(*X.GENDERS), "gender_unknown"),
        X.rule(_c("email").isNotNull() & ~X.is_email(_c("email")), "email_format"),
        X.rule(_c("tier_id") < 1, "tier_not_positive"),
    ]


def booking_rules() -> list[Column]:
    party = _c("party_size")
    return [
        X.rule(_c("customer_id").isNull() & _c("guest_name").isNull(), "no_customer_or_guest"),
        X.rule(_c("customer_id") < 1, "customer_not_positive"),
        X.rule(_c("guest_name") == "", "guest_name_empty"),
        X.rule(_longer("guest_name", 100), "guest_name_length"),
        X.rule(_c("table_id") < 1, "table_not_positive"),
        X.rule(party.isNull() | (party < 1) | (party > 20), "party_size_range"),
        X.rule(_c("starts_at").isNull(), "start_required"),
        X.rule(_c("guest_phone").isNotNull() & ~X.is_phone(_c("guest_phone")), "guest_phone_format"),
        X.rule(_c("guest_email").isNotNull() & ~X.is_email(_c("guest_email")), "guest_email_format"),
    ]


def dining_table_rules() -> list[Column]:
    seats = _c("seats")
    return [
        X.rule(_c("area_id").isNull() | (_c("area_id") < 1), "area_not_positive"),
        X.rule(_blank("table_name"), "name_required"),
        X.rule(_longer("table_name", 50), "name_length"),
        X.rule(seats.isNull() | (seats < 1) | (seats > 20), "seats_range"),
        X.rule(_longer("position", 200), "position_length"),
        X.rule(_c("status").isNotNull() & ~_c("status").isin(*X.TABLE_STATUSES), "status_unknown"),
    ]


def dish_rules() -> list[Column]:
    return [
        X.rule(_blank("dish_name"), "name_required"),
        X.rule(_longer("dish_name", 300), "name_length"),
        X.rule(_c("category_id").isNull() | (_c("category_id") < 1), "category_required"),
        X.rule(_c("unit_price").isNull() | (_c("unit_price") < 0), "price_negative"),
        X.rule(_c("status").isNotNull() & ~_c("status").isin(*X.DISH_STATUSES), "status_unknown"),
    ]


def set_rules() -> list[Column]:
    """Buffet sets: the stored rules, then the stricter rules of the set form."""
    price = _c("unit_price")
    frm, to = _c("serve_from"), _c("serve_to")
    return [
        X.rule(_blank("set_name"), "name_required"),
        X.rule(_longer("set_name", 300), "name_length"),
        X.rule(price.isNull() | (price < 0), "price_negative"),
        X.rule(frm.isNotNull() & ~X.is_clock_time(frm), "serve_from_format"),
        X.rule(to.isNotNull() & ~X.is_clock_time(to), "serve_to_format"),
        X.rule(_c("status").isNotNull() & ~_c("status").isin(*X.SET_STATUSES), "status_unknown"),
        X.rule(_c("category_id").isNull(), "category_missing"),
        X.rule(price == 0, "price_zero"),
        X.rule(
            X.is_clock_time(frm) & X.is_clock_time(to) & (_clock("serve_from") >= _clock("serve_to")),
            "serve_order",
        ),
    ]


def employee_rules() -> list[Column]:
    name_len = X.code_points(_c("full_name"))
    user_len = X.code_points(_c("username"))
    return [
        X.rule(_blank("full_name"), "name_required"),
        X.rule((_c("full_name") != "") & ((name_len < 2) | (name_len > 200)), "name_length"),
        X.rule(_c("username").isNotNull() & ((user_len < 3) | (user_len > 50)), "username_length"),
        X.rule(_c("phone").isNotNull() & ~X.is_phone(_c("phone")), "phone_format"),
        X.rule(_c("email").isNotNull() & ~X.is_email(_c("email")), "email_format"),
        X.rule(_longer("shift", 100), "shift_length"),
    ]


def promotion_rules() -> list[Column]:
    return [
        X.rule(_blank("promotion_name"), "name_required"),
        X.rule(_longer("promotion_name", 300), "name_length"),
        X.rule(~F.coalesce(_c("kind").isin("percentage", "fixed", "buyxgety"), F.lit(False)), "kind_unknown"),
        X.rule(_c("value").isNull() | (_c("value") < 0), "value_negative"),
        X.rule(_c("starts_on").isNull(), "start_required"),
        X.rule(_c("ends_on").isNull(), "end_required"),
    ]


RULES = {
    "customers": ("customer_id", customer_rules),
    "bookings": ("booking_id", booking_rules),
    "dining_tables": ("table_id", dining_table_rules),
    "dishes": ("dish_id", dish_rules),
    "buffet_sets": ("set_id", set_rules),
    "employees": ("employee_id", employee_rules),
    "promotions": ("promotion_id", promotion_rules),
}


def label_rows(df: DataFrame, entity: str) -> DataFrame:
    """All columns of ``df`` plus ``errors`` (broken rules, in order) and ``valid``."""
    _, rules = RULES[entity]
    errors = X.broken_rules(*rules())
    return df.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def record_checks(df: DataFrame, entity: str) -> DataFrame:
    """One row per record: its key, the broken rules and whether it is valid."""
    key, _ = RULES[entity]
    return label_rows(df, entity).select(key, "errors", "valid")


def split_valid(df: DataFrame, entity: str, out_root: str) -> DataFrame:
    """Write labelled rows, then valid rows and rejected rows as separate tables.

    The checks run once: the labelled table is written first and both splits
    are read from it.  Returns the per-record labels read back from disk.
    """
    key, _ = RULES[entity]
    labelled = write_table(label_rows(df, entity), out_root, f"{entity}_checked")
    write_table(labelled.filter("valid").drop("errors", "valid"), out_root, f"{entity}_valid")
    write_table(labelled.filter(~F.col("valid")).drop("valid"), out_root, f"{entity}_rejected")
    return labelled.select(key, "errors", "valid")


def order_checks(sales_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Every order against the order-entry rules, with the count of bad lines.

    Lines are reduced to one row of flags per order (a partial aggregate)
    before meeting the orders.
    """
    no_id = _c("dish_id").isNull() & _c("set_id").isNull()
    two_ids = _c("dish_id").isNotNull() & _c("set_id").isNotNull()
    bad_qty = _c("quantity") <= 0
    per_order = order_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.bool_or(no_id).alias("_no_id"),
        F.bool_or(two_ids).alias("_two_ids"),
        F.bool_or(bad_qty).alias("_bad_qty"),
        F.count_if(no_id | two_ids | F.coalesce(bad_qty, F.lit(False))).alias("_bad"),
    )
    rows = sales_orders.select("order_id").join(per_order, "order_id", "left")
    errors = X.broken_rules(
        X.rule(F.coalesce(_c("_lines"), F.lit(0)) == 0, "no_items"),
        X.rule(F.coalesce(_c("_no_id"), F.lit(False)), "item_without_id"),
        X.rule(F.coalesce(_c("_two_ids"), F.lit(False)), "item_with_two_ids"),
        X.rule(F.coalesce(_c("_bad_qty"), F.lit(False)), "quantity_not_positive"),
    )
    return rows.select(
        "order_id", errors.alias("errors"), F.coalesce(_c("_bad"), F.lit(0)).cast("bigint").alias("bad_lines")
    ).withColumn("valid", F.size("errors") == 0)


def duplicate_keys(df: DataFrame, keys: list[str], *carry: str) -> DataFrame:
    """Rows whose non-NULL key is shared with another row, with the group size.

    Counting per key is a partial aggregate, so a key held by a third of all
    rows still reaches the final stage as one count per map task; the rows
    then meet only the keys that repeat.
    """
    present = df
    for k in keys:
        present = present.filter(_c(k).isNotNull())
    sizes = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_size")).filter(_c("group_size") > 1)
    return present.select(*carry, *[k for k in keys if k not in carry]).join(sizes, keys, "inner")


def duplicate_customer_phones(customers: DataFrame) -> DataFrame:
    """Undeleted customers sharing a phone, compared exactly as stored."""
    undeleted = customers.filter(_c("is_deleted") == F.lit(False))
    return duplicate_keys(undeleted, ["phone"], "customer_id").select("phone", "customer_id", "group_size")


def duplicate_table_names(dining_tables: DataFrame) -> DataFrame:
    """Tables whose (area, name) pair repeats; names compare case-sensitively, untrimmed."""
    return duplicate_keys(dining_tables, ["area_id", "table_name"], "table_id").select(
        "table_id", "area_id", "table_name", "group_size"
    )


def orphan_rows(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows with a non-NULL foreign key that names no parent."""
    parent_key = parent_key or child_key
    parents = parent.select(F.col(parent_key).alias(child_key))
    return child.filter(_c(child_key).isNotNull()).join(parents, child_key, "left_anti")


# Foreign keys of the extract: (child table, key column, parent table, parent key).
FOREIGN_KEYS = [
    ("dining_tables", "area_id", "areas", "area_id"),
    ("dishes", "category_id", "dish_categories", "category_id"),
    ("customers", "tier_id", "tiers", "tier_id"),
    ("bookings", "customer_id", "customers", "customer_id"),
    ("bookings", "table_id", "dining_tables", "table_id"),
    ("booking_history", "booking_id", "bookings", "booking_id"),
    ("sales_orders", "table_id", "dining_tables", "table_id"),
    ("sales_orders", "booking_id", "bookings", "booking_id"),
    ("order_lines", "order_id", "sales_orders", "order_id"),
    ("order_lines", "dish_id", "dishes", "dish_id"),
    ("order_lines", "set_id", "buffet_sets", "set_id"),
    ("invoices", "order_id", "sales_orders", "order_id"),
    ("invoices", "booking_id", "bookings", "booking_id"),
]


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Every non-NULL foreign key value that names no parent, per (child, column).

    One row per distinct missing value: child table, key column, the value
    and how many child rows carry it.  Counting per value is a partial
    aggregate, so a value repeated on a third of a table is one row per
    map task before the anti join.
    """
    parts = []
    for child, column, parent, parent_key in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        values = (
            tables[child].filter(_c(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("child_rows"))
        )
        parents = spread_by_key(tables[parent].select(F.col(parent_key).alias(column)), column)
        missing = values.join(parents, column, "left_anti")
        parts.append(
            missing.select(
                F.lit(child).alias("child_table"), F.lit(column).alias("key_column"),
                F.col(column).cast("bigint").alias("missing_value"), "child_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dataset_audit(spark, root: str, expected: dict) -> DataFrame:
    """Per expected table: present, missing columns, columns of another type, and row count.

    Schemas come from the file footers; row counts are one aggregate per
    table, unioned into a single job.
    """
    rows, counts = [], []
    for name, schema in expected.items():
        try:
            found = spark.read.parquet(table_path(root, name))
        except AnalysisException:
            rows.append((name, False, [f.name for f in schema.fields], []))
            continue
        have = {f.name: f.dataType for f in found.schema.fields}
        missing = [f.name for f in schema.fields if f.name not in have]
        retyped = [f.name for f in schema.fields if f.name in have and have[f.name] != f.dataType]
        rows.append((name, True, missing, retyped))
        counts.append(found.agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(name)))
    info = spark.createDataFrame(
        rows,
        T.StructType([
            T.StructField("table_name", T.StringType()), T.StructField("present", T.BooleanType()),
            T.StructField("missing_columns", T.ArrayType(T.StringType())),
            T.StructField("retyped_columns", T.ArrayType(T.StringType())),
        ]),
    )
    if counts:
        total = counts[0]
        for c in counts[1:]:
            total = total.unionByName(c)
        info = info.join(total, "table_name", "left")
    else:
        info = info.withColumn("row_count", F.lit(None).cast("bigint"))
    return info.select("table_name", "present", "missing_columns", "retyped_columns", "row_count")


def _clock(column: str) -> Column:
    """``H:mm`` or ``HH:mm`` as zero-padded ``HH:mm``; NULL when not a clock time."""
    c = F.col(column)
    return F.when(
        X.is_clock_time(c), F.concat(F.lpad(F.split(c, ":").getItem(0), 2, "0"), F.lit(":"), F.split(c, ":").getItem(1))
    )


def serving_hours_audit(
    order_lines: DataFrame, sales_orders: DataFrame, buffet_sets: DataFrame, wrap: bool = True
) -> DataFrame:
    """Set lines whose order time falls outside the set's serving hours (both ends included).

    Times are compared as ``HH:mm``.  With ``wrap`` a range whose end is
    before its start (18:00-02:00) runs past midnight; without it such a
    range contains no time at all, as a plain between-check would have it.
    Sets without valid hours are not audited.
    """
    hours = buffet_sets.select(
        "set_id", "set_name", _clock("serve_from").alias("serve_from"), _clock("serve_to").alias("serve_to")
    ).filter(F.col("serve_from").isNotNull() & F.col("serve_to").isNotNull())
    lines = order_lines.filter(F.col("set_id").isNotNull()).select("line_id", "order_id", "set_id")
    rows = lines.join(hours, "set_id", "inner").join(
        sales_orders.select("order_id", F.col("created_at").alias("ordered_at")), "order_id", "inner"
    )
    t = F.date_format("ordered_at", "HH:mm")
    plain = (t >= F.col("serve_from")) & (t <= F.col("serve_to"))
    inside = plain
    if wrap:
        inside = F.when(
            F.col("serve_from") <= F.col("serve_to"), plain
        ).otherwise((t >= F.col("serve_from")) | (t <= F.col("serve_to")))
    return rows.filter(~inside).select(
        "line_id", "order_id", "set_id", "set_name", "ordered_at", "serve_from", "serve_to"
    )


# Reference SQL (DuckDB, tables registered as views).  Rules listed in order;
# list_filter drops the NULLs of rules that hold.


def _checks_sql(key: str, table: str, rules: list[tuple[str, str]]) -> str:
    parts = ",\n      ".join(f"CASE WHEN coalesce({cond}, false) THEN '{name}' END" for name, cond in rules)
    return f"""
SELECT {key}, errors, len(errors) = 0 AS valid
FROM (SELECT {key}, list_filter([
      {parts}], lambda x: x IS NOT NULL) AS errors
      FROM {table})
"""


def _bad_phone(c: str) -> str:
    return f"NOT regexp_full_match({c}, '[0-9]{{10,11}}')"


def _bad_email(c: str) -> str:
    return f"NOT regexp_full_match({c}, '[^\\s@]+@[^\\s@]+\\.[^\\s@]+')"


CUSTOMER_CHECKS_SQL = _checks_sql("customer_id", "customers", [
    ("name_required", "full_name IS NULL OR full_name = ''"),
    ("name_length", "full_name <> '' AND (length(full_name) < 2 OR length(full_name) > 100)"),
    ("phone_required", "phone IS NULL OR phone = ''"),
    ("phone_format", f"phone <> '' AND {_bad_phone('phone')}"),
    ("gender_unknown", "gender IS NOT NULL AND gender NOT IN ('male', 'female', 'other')"),
    ("email_format", f"email IS NOT NULL AND {_bad_email('email')}"),
    ("tier_not_positive", "tier_id < 1"),
])

BOOKING_CHECKS_SQL = _checks_sql("booking_id", "bookings", [
    ("no_customer_or_guest", "customer_id IS NULL AND guest_name IS NULL"),
    ("customer_not_positive", "customer_id < 1"),
    ("guest_name_empty", "guest_name = ''"),
    ("guest_name_length", "length(guest_name) > 100"),
    ("table_not_positive", "table_id < 1"),
    ("party_size_range", "party_size IS NULL OR party_size < 1 OR party_size > 20"),
    ("start_required", "starts_at IS NULL"),
    ("guest_phone_format", f"guest_phone IS NOT NULL AND {_bad_phone('guest_phone')}"),
    ("guest_email_format", f"guest_email IS NOT NULL AND {_bad_email('guest_email')}"),
])

DINING_TABLE_CHECKS_SQL = _checks_sql("table_id", "dining_tables", [
    ("area_not_positive", "area_id IS NULL OR area_id < 1"),
    ("name_required", "table_name IS NULL OR table_name = ''"),
    ("name_length", "length(table_name) > 50"),
    ("seats_range", "seats IS NULL OR seats < 1 OR seats > 20"),
    ("position_length", "length(position) > 200"),
    ("status_unknown", "status IS NOT NULL AND status NOT IN ('free', 'reserved', 'occupied', 'locked', 'maintenance')"),
])

DISH_CHECKS_SQL = _checks_sql("dish_id", "dishes", [
    ("name_required", "dish_name IS NULL OR dish_name = ''"),
    ("name_length", "length(dish_name) > 300"),
    ("category_required", "category_id IS NULL OR category_id < 1"),
    ("price_negative", "unit_price IS NULL OR unit_price < 0"),
    ("status_unknown", "status IS NOT NULL AND status NOT IN ('available', 'sold_out')"),
])

ORDER_CHECKS_SQL = """
WITH per AS (
  SELECT order_id, count(*) AS n,
         bool_or(dish_id IS NULL AND set_id IS NULL) AS no_id,
         bool_or(dish_id IS NOT NULL AND set_id IS NOT NULL) AS two_ids,
         bool_or(quantity <= 0) AS bad_qty,
         count(*) FILTER (WHERE (dish_id IS NULL AND set_id IS NULL) OR (dish_id IS NOT NULL AND set_id IS NOT NULL)
                          OR quantity <= 0) AS bad
  FROM order_lines GROUP BY order_id),
e AS (
  SELECT o.order_id,
         list_filter([CASE WHEN coalesce(p.n, 0) = 0 THEN 'no_items' END,
                      CASE WHEN coalesce(p.no_id, false) THEN 'item_without_id' END,
                      CASE WHEN coalesce(p.two_ids, false) THEN 'item_with_two_ids' END,
                      CASE WHEN coalesce(p.bad_qty, false) THEN 'quantity_not_positive' END], lambda x: x IS NOT NULL)
           AS errors,
         CAST(coalesce(p.bad, 0) AS BIGINT) AS bad_lines
  FROM sales_orders o LEFT JOIN per p ON p.order_id = o.order_id)
SELECT order_id, errors, bad_lines, len(errors) = 0 AS valid FROM e
"""

DUPLICATE_CUSTOMER_PHONES_SQL = """
SELECT phone, customer_id, group_size FROM (
  SELECT phone, customer_id, count(*) OVER (PARTITION BY phone) AS group_size
  FROM customers WHERE is_deleted = false AND phone IS NOT NULL)
WHERE group_size > 1
"""

DUPLICATE_TABLE_NAMES_SQL = """
SELECT table_id, area_id, table_name, group_size FROM (
  SELECT table_id, area_id, table_name, count(*) OVER (PARTITION BY area_id, table_name) AS group_size
  FROM dining_tables WHERE table_name IS NOT NULL AND area_id IS NOT NULL)
WHERE group_size > 1
"""

ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}' AS child_table, '{column}' AS key_column, CAST(c.{column} AS BIGINT) AS missing_value,
       count(*) AS child_rows
FROM {child} c
WHERE c.{column} IS NOT NULL AND c.{column} NOT IN (SELECT {pkey} FROM {parent} WHERE {pkey} IS NOT NULL)
GROUP BY c.{column}"""
    for child, column, parent, pkey in FOREIGN_KEYS
)

SERVING_HOURS_AUDIT_SQL = """
WITH h AS (
  SELECT set_id, set_name,
         lpad(split_part(serve_from, ':', 1), 2, '0') || ':' || split_part(serve_from, ':', 2) AS serve_from,
         lpad(split_part(serve_to, ':', 1), 2, '0') || ':' || split_part(serve_to, ':', 2) AS serve_to
  FROM buffet_sets
  WHERE regexp_full_match(serve_from, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
    AND regexp_full_match(serve_to, '([01]?[0-9]|2[0-3]):[0-5][0-9]')),
r AS (
  SELECT l.line_id, l.order_id, l.set_id, h.set_name, o.created_at AS ordered_at, h.serve_from, h.serve_to,
         strftime(o.created_at, '%H:%M') AS t
  FROM order_lines l JOIN h ON h.set_id = l.set_id JOIN sales_orders o ON o.order_id = l.order_id)
SELECT line_id, order_id, set_id, set_name, ordered_at, serve_from, serve_to
FROM r
WHERE NOT CASE WHEN serve_from <= serve_to THEN t BETWEEN serve_from AND serve_to
               ELSE t >= serve_from OR t <= serve_to END
"""

SET_CHECKS_SQL = _checks_sql("set_id", "buffet_sets", [
    ("name_required", "set_name IS NULL OR set_name = ''"),
    ("name_length", "length(set_name) > 300"),
    ("price_negative", "unit_price IS NULL OR unit_price < 0"),
    ("serve_from_format", "serve_from IS NOT NULL AND NOT regexp_full_match(serve_from, '([01]?[0-9]|2[0-3]):[0-5][0-9]')"),
    ("serve_to_format", "serve_to IS NOT NULL AND NOT regexp_full_match(serve_to, '([01]?[0-9]|2[0-3]):[0-5][0-9]')"),
    ("status_unknown", "status IS NOT NULL AND status NOT IN ('active', 'paused')"),
    ("category_missing", "category_id IS NULL"),
    ("price_zero", "unit_price = 0"),
    ("serve_order", "regexp_full_match(serve_from, '([01]?[0-9]|2[0-3]):[0-5][0-9]') "
                    "AND regexp_full_match(serve_to, '([01]?[0-9]|2[0-3]):[0-5][0-9]') "
                    "AND lpad(split_part(serve_from, ':', 1), 2, '0') || ':' || split_part(serve_from, ':', 2) "
                    ">= lpad(split_part(serve_to, ':', 1), 2, '0') || ':' || split_part(serve_to, ':', 2)"),
])
