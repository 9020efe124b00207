"""Staff listings, lookups, searches and nested booking documents.

Listings number every row in one global order with :func:`number_rows`, which
sorts in parallel and adds per-partition offsets instead of funnelling the
listing through a single task.  Child lists (history, recent bookings) are
aggregated per parent first and then left-joined, so a parent with no
children gets an empty list, never a list holding a NULL element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trencher.functions import expressions as X
from trencher.operators.changes import dedupe_by_key
from trencher.operators.customers import latest_per_key
from trencher.operators.paging import number_rows, page_of


def _placed(bookings: DataFrame, dining_tables: DataFrame, areas: DataFrame, *table_columns: str) -> DataFrame:
    """Bookings whose table exists and whose table's area exists."""
    return bookings.join(
        dining_tables.select("table_id", "area_id", *table_columns), "table_id", "inner"
    ).join(areas.select("area_id", "area_name"), "area_id", "inner")


def _empty_like(df: DataFrame, column: str) -> Column:
    return F.array().cast(df.schema[column].dataType)


def booking_list(
    bookings: DataFrame,
    dining_tables: DataFrame,
    areas: DataFrame,
    customers: DataFrame,
    page_size: int = 10,
    status: str | None = None,
    start=None,
    end=None,
) -> DataFrame:
    """Bookings with table, area and customer name, newest created first, paged.

    Optional filters: one status, and a raw ``starts_at`` span with both ends
    included.  Listing never changes data: stale bookings are shown as stored.
    """
    if status is not None:
        bookings = bookings.filter(F.col("status") == status)
    if start is not None and end is not None:
        bookings = X.filter_span(bookings, "starts_at", start, end)
    rows = _placed(
        bookings.select(
            "booking_id", "status", "starts_at", "party_size", "table_id", "customer_id", "guest_name",
            "created_by", "created_at",
        ),
        dining_tables,
        areas,
        "table_name",
    ).join(customers.select("customer_id", F.col("full_name").alias("customer_name")), "customer_id", "left")
    numbered = number_rows(rows, [F.col("created_at").desc(), F.col("booking_id").desc()], with_total="total_rows")
    return numbered.select(
        "booking_id", "status", "starts_at", "party_size", "table_name", "area_name", "customer_name", "guest_name",
        "created_by", "created_at", "position", page_of(F.col("position"), page_size).alias("page"), "total_rows",
    )


def bookings_by_token(bookings: DataFrame, dining_tables: DataFrame, areas: DataFrame, tokens: DataFrame) -> DataFrame:
    """Resolve guest tokens (exact, case-sensitive) to bookings with table and area.

    Internal ids (customer and creating staff) are not returned.
    """
    wanted = tokens.select("token").filter(F.col("token").isNotNull()).distinct()
    matched = bookings.select(
        "token", "booking_id", "guest_name", "guest_phone", "party_size", "starts_at", "status", "cancel_deadline",
        "note", "table_id",
    ).join(wanted, "token", "inner")
    return _placed(matched, dining_tables, areas, "table_name", "seats").select(
        "token", "booking_id", "guest_name", "guest_phone", "party_size", "starts_at", "status", "cancel_deadline",
        "note", "table_name", "seats", "area_name",
    )


def bookings_with_history(
    bookings: DataFrame, customers: DataFrame, dining_tables: DataFrame, areas: DataFrame, booking_history: DataFrame
) -> DataFrame:
    """Booking documents with contact, table, area and the history log newest first.

    Repeated log rows are collapsed per ``history_id`` before grouping (the
    smallest copy wins, so reruns agree); the dedup is a partial aggregate,
    so even a much-repeated row costs one row per map task in the shuffle.
    """
    history = dedupe_by_key(booking_history, "history_id")
    item = F.struct("history_id", "occurred_at", "action", "detail", "employee_id")
    # Newest first: sort ascending by (occurred_at, history_id), then reverse.
    logs = history.groupBy("booking_id").agg(
        F.reverse(X.ordered_collect([F.col("occurred_at"), F.col("history_id")], item)).alias("history")
    )
    rows = _placed(
        bookings.select("booking_id", "status", "starts_at", "table_id", "customer_id", "created_by"),
        dining_tables,
        areas,
        "table_name",
    ).join(
        customers.select(
            "customer_id",
            F.col("full_name").alias("customer_name"),
            F.col("phone").alias("customer_phone"),
            F.col("email").alias("customer_email"),
        ),
        "customer_id",
        "left",
    )
    out = rows.join(logs, "booking_id", "left")
    return out.select(
        "booking_id", "status", "starts_at", "table_name", "area_name", "customer_name", "customer_phone",
        "customer_email", "created_by", F.coalesce("history", _empty_like(logs, "history")).alias("history"),
    )


def table_profiles(
    dining_tables: DataFrame, areas: DataFrame, bookings: DataFrame, customers: DataFrame, recent_n: int = 5
) -> DataFrame:
    """Every table with its area and the bookings with the latest start, any status."""
    named = bookings.select("booking_id", "table_id", "starts_at", "status", "party_size", "customer_id", "guest_name")
    top = latest_per_key(named, "table_id", [F.col("starts_at").desc(), F.col("booking_id").desc()], recent_n)
    top = top.join(customers.select("customer_id", F.col("full_name").alias("customer_name")), "customer_id", "left")
    item = F.struct("booking_id", "starts_at", "status", "party_size", "customer_name", "guest_name")
    recent = top.groupBy("table_id").agg(X.ordered_collect([F.col("_rank")], item).alias("recent"))
    out = (
        dining_tables.select("table_id", "table_name", "area_id", "seats")
        .join(areas.select("area_id", "area_name"), "area_id", "left")
        .join(recent, "table_id", "left")
    )
    return out.select(
        "table_id", "table_name", "area_name", "seats",
        F.coalesce("recent", _empty_like(recent, "recent")).alias("recent"),
    )


def order_overview(sales_orders: DataFrame, dining_tables: DataFrame, areas: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every order with table, area and invoice status, newest first."""
    rows = (
        sales_orders.select("order_id", "created_at", "total", "note", "table_id")
        .join(dining_tables.select("table_id", "table_name", "area_id"), "table_id", "left")
        .join(areas.select("area_id", "area_name"), "area_id", "left")
        .join(invoices.select("order_id", "invoice_id", "payment_status", "issued_at"), "order_id", "left")
    )
    numbered = number_rows(rows, [F.col("created_at").desc(), F.col("order_id").desc()])
    return numbered.select(
        "order_id", "created_at", "total", "note", "table_name", "area_name", "invoice_id", "payment_status",
        "issued_at", "position",
    )


def invoice_list(invoices: DataFrame) -> DataFrame:
    """Each invoice's current fields and the payable amount, ``max(0, net)``, newest first."""
    rows = invoices.select(
        "invoice_id", "order_id", "gross", "discount", "surcharge", "payment_status", "issued_at", "payment_method",
        F.greatest(X.net(), F.lit(0)).cast("decimal(20,2)").alias("payable"),
    )
    return number_rows(rows, [F.col("issued_at").desc(), F.col("invoice_id").desc()])


def search_literal(df: DataFrame, columns: list[str], term: str) -> DataFrame:
    """Rows where the lower-cased term is a substring of any lower-cased column.

    Case folding is Unicode-aware; accents are kept; ``%`` and ``_`` are plain
    characters; NULL fields never match; an empty term keeps every row.
    """
    if term == "":
        return df
    needle = F.lit(term.lower())
    cond = None
    for c in columns:
        part = F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False))
        cond = part if cond is None else cond | part
    return df.filter(cond)


def search_pattern(df: DataFrame, columns: list[str], term: str) -> DataFrame:
    """Rows where any column matches ``%term%`` case-insensitively; ``%`` and ``_`` stay wildcards."""
    pattern = f"%{term}%"
    cond = None
    for c in columns:
        part = F.coalesce(F.col(c).ilike(pattern), F.lit(False))
        cond = part if cond is None else cond | part
    return df.filter(cond)


def search_bookings(bookings: DataFrame, customers: DataFrame, term: str) -> DataFrame:
    """Bookings whose guest name, guest phone or customer name contains the term."""
    rows = bookings.select("booking_id", "guest_name", "guest_phone", "customer_id").join(
        customers.select("customer_id", F.col("full_name").alias("customer_name")), "customer_id", "left"
    )
    return search_literal(rows, ["guest_name", "guest_phone", "customer_name"], term).select(
        "booking_id", "guest_name", "guest_phone", "customer_name"
    )


def search_customers(customers: DataFrame, term: str) -> DataFrame:
    """Undeleted customers whose name, phone or email matches the pattern term."""
    undeleted = customers.filter(F.col("is_deleted") == F.lit(False)).select("customer_id", "full_name", "phone", "email")
    return search_pattern(undeleted, ["full_name", "phone", "email"], term)


# Reference SQL (DuckDB, tables registered as views).
BOOKING_LIST_SQL = """
WITH rows AS (
  SELECT b.booking_id, b.status, b.starts_at, b.party_size, t.table_name, a.area_name,
         c.full_name AS customer_name, b.guest_name, b.created_by, b.created_at,
         row_number() OVER (ORDER BY b.created_at DESC, b.booking_id DESC) AS position
  FROM bookings b JOIN dining_tables t ON t.table_id = b.table_id
  JOIN areas a ON a.area_id = t.area_id
  LEFT JOIN customers c ON c.customer_id = b.customer_id)
SELECT booking_id, status, starts_at, party_size, table_name, area_name, customer_name, guest_name, created_by,
       created_at, CAST(position AS BIGINT) AS position, CAST(ceil(position / 10.0) AS BIGINT) AS page,
       CAST(count(*) OVER () AS BIGINT) AS total_rows
FROM rows
"""

BOOKINGS_WITH_HISTORY_SQL = """
WITH h AS (SELECT DISTINCT ON (history_id) * FROM booking_history),
lists AS (
  SELECT booking_id,
         list(struct_pack(history_id := history_id, occurred_at := occurred_at, action := action,
                          detail := detail, employee_id := employee_id)
              ORDER BY occurred_at DESC, history_id DESC) AS history
  FROM h GROUP BY booking_id)
SELECT b.booking_id, b.status, b.starts_at, t.table_name, a.area_name, c.full_name AS customer_name,
       c.phone AS customer_phone, c.email AS customer_email, b.created_by, coalesce(l.history, []) AS history
FROM bookings b JOIN dining_tables t ON t.table_id = b.table_id
JOIN areas a ON a.area_id = t.area_id
LEFT JOIN customers c ON c.customer_id = b.customer_id
LEFT JOIN lists l ON l.booking_id = b.booking_id
"""

TABLE_PROFILES_SQL = """
WITH ranked AS (
  SELECT b.table_id, b.booking_id, b.starts_at, b.status, b.party_size, c.full_name AS customer_name, b.guest_name,
         row_number() OVER (PARTITION BY b.table_id ORDER BY b.starts_at DESC, b.booking_id DESC) AS rn
  FROM bookings b LEFT JOIN customers c ON c.customer_id = b.customer_id),
lists AS (
  SELECT table_id,
         list(struct_pack(booking_id := booking_id, starts_at := starts_at, status := status,
                          party_size := party_size, customer_name := customer_name, guest_name := guest_name)
              ORDER BY rn) AS recent
  FROM ranked WHERE rn <= 5 GROUP BY table_id)
SELECT t.table_id, t.table_name, a.area_name, t.seats, coalesce(l.recent, []) AS recent
FROM dining_tables t LEFT JOIN areas a ON a.area_id = t.area_id
LEFT JOIN lists l ON l.table_id = t.table_id
"""

ORDER_OVERVIEW_SQL = """
SELECT o.order_id, o.created_at, o.total, o.note, t.table_name, a.area_name, i.invoice_id, i.payment_status,
       i.issued_at, CAST(row_number() OVER (ORDER BY o.created_at DESC, o.order_id DESC) AS BIGINT) AS position
FROM sales_orders o LEFT JOIN dining_tables t ON t.table_id = o.table_id
LEFT JOIN areas a ON a.area_id = t.area_id
LEFT JOIN invoices i ON i.order_id = o.order_id
"""

INVOICE_LIST_SQL = """
SELECT invoice_id, order_id, gross, discount, surcharge, payment_status, issued_at, payment_method,
       CAST(greatest(gross - coalesce(discount, 0) + coalesce(surcharge, 0), 0) AS DECIMAL(20,2)) AS payable,
       CAST(row_number() OVER (ORDER BY issued_at DESC, invoice_id DESC) AS BIGINT) AS position
FROM invoices
"""

SEARCH_BOOKINGS_SQL = """
SELECT b.booking_id, b.guest_name, b.guest_phone, c.full_name AS customer_name
FROM bookings b LEFT JOIN customers c ON c.customer_id = b.customer_id
WHERE contains(lower(b.guest_name), lower('nguyễn'))
   OR contains(lower(b.guest_phone), lower('nguyễn'))
   OR contains(lower(c.full_name), lower('nguyễn'))
"""

SEARCH_CUSTOMERS_SQL = """
SELECT customer_id, full_name, phone, email FROM customers
WHERE is_deleted = false
  AND (full_name ILIKE '%ng_c%' OR phone ILIKE '%ng_c%' OR email ILIKE '%ng_c%')
"""
