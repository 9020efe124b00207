"""Explicit schemas for every table the library reads or writes.

Money is ``decimal(18,2)`` and never a double; timestamps are local wall-clock
time without a zone (``timestamp_ntz``); ids are 64-bit.  Reading with a fixed
schema avoids inference and lets the Parquet reader prune columns early.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TIERS = _schema(
    ("tier_id", T.LongType()),
    ("tier_name", T.StringType()),
    ("perks", T.StringType()),
    ("created_at", TS),
)

DISH_CATEGORIES = _schema(
    ("category_id", T.LongType()),
    ("category_name", T.StringType()),
    ("description", T.StringType()),
)

DISHES = _schema(
    ("dish_id", T.LongType()),
    ("dish_name", T.StringType()),
    ("category_id", T.LongType()),
    ("unit_price", MONEY),
    ("status", T.StringType()),
    ("is_addon", T.BooleanType()),
    ("note", T.StringType()),
    ("image", T.StringType()),
)

BUFFET_SETS = _schema(
    ("set_id", T.LongType()),
    ("set_name", T.StringType()),
    ("unit_price", MONEY),
    ("serve_from", T.StringType()),
    ("serve_to", T.StringType()),
    ("description", T.StringType()),
    ("status", T.StringType()),
    ("image", T.StringType()),
    ("category_id", T.LongType()),
)

SET_MENU = _schema(
    ("entry_id", T.LongType()),
    ("entry_type", T.StringType()),
    ("entry_name", T.StringType()),
    ("category_id", T.LongType()),
    ("unit_price", MONEY),
    ("status", T.StringType()),
    ("description", T.StringType()),
    ("items", T.ArrayType(_schema(("dish_id", T.LongType()), ("quantity", T.IntegerType())))),
)

PROMOTIONS = _schema(
    ("promotion_id", T.LongType()),
    ("promotion_name", T.StringType()),
    ("kind", T.StringType()),
    ("value", MONEY),
    ("starts_on", T.DateType()),
    ("ends_on", T.DateType()),
    ("conditions", T.StringType()),
    ("is_active", T.BooleanType()),
    ("scopes", T.ArrayType(_schema(("object_type", T.StringType()), ("object_id", T.LongType())))),
)

ROLES = _schema(
    ("role_id", T.LongType()),
    ("role_name", T.StringType()),
    ("permissions", T.ArrayType(T.StringType())),
)

EMPLOYEES = _schema(
    ("employee_id", T.LongType()),
    ("full_name", T.StringType()),
    ("username", T.StringType()),
    ("role_id", T.LongType()),
    ("phone", T.StringType()),
    ("email", T.StringType()),
    ("shift", T.StringType()),
    ("hired_on", T.DateType()),
    ("is_active", T.BooleanType()),
    ("created_at", TS),
)

AREAS = _schema(
    ("area_id", T.LongType()),
    ("area_name", T.StringType()),
    ("description", T.StringType()),
)

DINING_TABLES = _schema(
    ("table_id", T.LongType()),
    ("area_id", T.LongType()),
    ("table_name", T.StringType()),
    ("seats", T.IntegerType()),
    ("position", T.StringType()),
    ("status", T.StringType()),
    ("version", T.IntegerType()),
    ("note", T.StringType()),
)

CUSTOMERS = _schema(
    ("customer_id", T.LongType()),
    ("full_name", T.StringType()),
    ("gender", T.StringType()),
    ("phone", T.StringType()),
    ("email", T.StringType()),
    ("address", T.StringType()),
    ("tier_id", T.LongType()),
    ("created_at", TS),
    ("updated_at", TS),
    ("is_deleted", T.BooleanType()),
)

BOOKINGS = _schema(
    ("booking_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("guest_name", T.StringType()),
    ("guest_phone", T.StringType()),
    ("guest_email", T.StringType()),
    ("table_id", T.LongType()),
    ("party_size", T.IntegerType()),
    ("starts_at", TS),
    ("arrived_at", TS),
    ("cancelled_at", TS),
    ("status", T.StringType()),
    ("channel", T.StringType()),
    ("created_at", TS),
    ("created_by", T.LongType()),
    ("updated_at", TS),
    ("token", T.StringType()),
    ("cancel_deadline", TS),
    ("note", T.StringType()),
    ("purge_at", TS),
)

BOOKING_HISTORY = _schema(
    ("history_id", T.LongType()),
    ("booking_id", T.LongType()),
    ("occurred_at", TS),
    ("action", T.StringType()),
    ("detail", T.StringType()),
    ("employee_id", T.LongType()),
)

SALES_ORDERS = _schema(
    ("order_id", T.LongType()),
    ("total", MONEY),
    ("note", T.StringType()),
    ("created_at", TS),
    ("table_id", T.LongType()),
    ("booking_id", T.LongType()),
)

ORDER_LINES = _schema(
    ("line_id", T.LongType()),
    ("order_id", T.LongType()),
    ("dish_id", T.LongType()),
    ("set_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("unit_price", MONEY),
    ("amount", MONEY),
)

INVOICES = _schema(
    ("invoice_id", T.LongType()),
    ("order_id", T.LongType()),
    ("gross", MONEY),
    ("discount", MONEY),
    ("surcharge", MONEY),
    ("payment_status", T.StringType()),
    ("issued_at", TS),
    ("payment_method", T.StringType()),
    ("booking_id", T.LongType()),
    ("amount_paid", MONEY),
)

AUDIT_LOG = _schema(
    ("employee_id", T.LongType()),
    ("entity", T.StringType()),
    ("entity_id", T.LongType()),
    ("action", T.StringType()),
    ("detail", T.StringType()),
    ("at", TS),
)

# Tables of the operational extract, by name.
TABLES: dict[str, T.StructType] = {
    "tiers": TIERS,
    "dish_categories": DISH_CATEGORIES,
    "dishes": DISHES,
    "buffet_sets": BUFFET_SETS,
    "set_menu": SET_MENU,
    "promotions": PROMOTIONS,
    "roles": ROLES,
    "employees": EMPLOYEES,
    "areas": AREAS,
    "dining_tables": DINING_TABLES,
    "customers": CUSTOMERS,
    "bookings": BOOKINGS,
    "booking_history": BOOKING_HISTORY,
    "sales_orders": SALES_ORDERS,
    "order_lines": ORDER_LINES,
    "invoices": INVOICES,
}

# Request and command tables.  Each carries a unique ``seq`` that fixes one
# serial order; those that change data also carry the time ``at``.
BOOKING_REQUESTS = _schema(
    ("seq", T.LongType()),
    ("at", TS),
    ("booking_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("guest_name", T.StringType()),
    ("guest_phone", T.StringType()),
    ("guest_email", T.StringType()),
    ("table_id", T.LongType()),
    ("party_size", T.IntegerType()),
    ("starts_at", TS),
    ("note", T.StringType()),
)

BOOKING_COMMANDS = _schema(
    ("seq", T.LongType()),
    ("at", TS),
    ("action", T.StringType()),
    ("booking_id", T.LongType()),
    ("token", T.StringType()),
    ("employee_id", T.LongType()),
    ("reason", T.StringType()),
)

TABLE_COMMANDS = _schema(
    ("seq", T.LongType()),
    ("at", TS),
    ("table_id", T.LongType()),
    ("status", T.StringType()),
    ("version", T.IntegerType()),
    ("employee_id", T.LongType()),
)

PROBES = _schema(
    ("probe_at", TS),
    ("table_id", T.LongType()),
    ("party_size", T.IntegerType()),
    ("area_id", T.LongType()),
)
