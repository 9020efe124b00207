"""Customer reports, directory, lookups and profile documents.

Bookings are aggregated per customer before they meet the customer table,
so the join sees one row per customer rather than one per booking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trencher.functions import expressions as X
from trencher.operators.bookings import with_linked_invoices
from trencher.operators.paging import number_rows, page_of

MONEY_SUM = "decimal(28,2)"


def _undeleted(customers: DataFrame) -> DataFrame:
    return customers.filter(F.col("is_deleted") == F.lit(False))


def _per_customer(rows: DataFrame) -> DataFrame:
    status = F.col("status")
    return rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(status == "completed").alias("completed"),
        F.count_if(status == "cancelled").alias("cancelled"),
        F.sum("amount_paid").alias("spend"),
        F.count("amount_paid").alias("_paid_rows"),
        F.max("created_at").alias("last_created"),
    )


def customer_lifetime_stats(customers: DataFrame, bookings: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every customer: all-time booking rows, completed rows and spend on linked invoices."""
    own = bookings.filter(F.col("customer_id").isNotNull()).select("booking_id", "customer_id", "status", "created_at")
    stats = _per_customer(with_linked_invoices(own, invoices, "amount_paid", narrow=False))
    return customers.select("customer_id").join(stats, "customer_id", "left").select(
        "customer_id",
        F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"),
        F.coalesce("completed", F.lit(0)).cast("bigint").alias("completed"),
        F.coalesce("spend", F.lit(0)).cast(MONEY_SUM).alias("spend"),
    )


def _span_stats(customers: DataFrame, bookings: DataFrame, invoices: DataFrame, start, end) -> DataFrame:
    in_span = X.filter_span(bookings, "starts_at", start, end).filter(F.col("customer_id").isNotNull()).select(
        "booking_id", "customer_id", "status", "created_at"
    )
    stats = _per_customer(with_linked_invoices(in_span, invoices, "amount_paid"))
    return _undeleted(customers).join(stats, "customer_id", "inner")


def tier_revenue(customers: DataFrame, tiers: DataFrame, bookings: DataFrame, invoices: DataFrame, start, end) -> DataFrame:
    """Per tier: customers who booked in the span, their booking rows, spend and mean spend.

    Customers without a tier, or with a tier id that names no tier, form one
    group under a NULL id and the "no tier" label.
    """
    per_customer = _span_stats(customers, bookings, invoices, start, end).select(
        "customer_id", "tier_id", "bookings", "spend", "_paid_rows"
    )
    named = per_customer.join(tiers.select("tier_id", "tier_name"), "tier_id", "left").select(
        F.when(F.col("tier_name").isNotNull(), F.col("tier_id")).alias("tier_id"),
        F.coalesce("tier_name", F.lit(X.NO_TIER_LABEL)).alias("tier_name"),
        "bookings", "spend", "_paid_rows",
    )
    per_tier = named.groupBy("tier_id", "tier_name").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("bookings").cast("bigint").alias("bookings"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY_SUM).alias("spend"),
        (F.sum("spend") / F.sum("_paid_rows")).cast("double").alias("avg_spend"),
    )
    # One row per membership tier (a fixed catalogue) plus the no-tier group.
    order = Window.orderBy(F.col("spend").desc(), F.col("tier_id").asc_nulls_last())
    return per_tier.withColumn("rank", F.row_number().over(order).cast("int"))


def tier_member_counts(tiers: DataFrame, customers: DataFrame) -> DataFrame:
    """Undeleted customers per tier, empty tiers kept, in tier creation order."""
    members = _undeleted(customers).filter(F.col("tier_id").isNotNull()).groupBy("tier_id").agg(
        F.count(F.lit(1)).alias("member_count")
    )
    # One row per membership tier: a fixed-size ranking.
    order = Window.orderBy(F.col("created_at").asc(), F.col("tier_id").asc())
    return tiers.join(members, "tier_id", "left").select(
        "tier_id",
        "tier_name",
        F.coalesce("member_count", F.lit(0)).cast("bigint").alias("member_count"),
        F.row_number().over(order).cast("int").alias("position"),
    )


RANKINGS = {
    "spend": "spend",
    "bookings": "bookings",
    "recency": "last_created",
}


def top_customers(
    customers: DataFrame,
    tiers: DataFrame,
    bookings: DataFrame,
    invoices: DataFrame,
    start,
    end,
    k: int = 100,
    by: str = "spend",
) -> DataFrame:
    """The ``k`` undeleted customers who booked in the span, ranked by spend (default),
    booking count or most recent booking; ties by customer id."""
    if by not in RANKINGS:
        raise ValueError(f"unknown ranking: {by}")
    stats = _span_stats(customers, bookings, invoices, start, end)
    rows = stats.join(tiers.select("tier_id", "tier_name"), "tier_id", "left").select(
        "customer_id", "full_name", "phone", "email", "tier_name",
        F.col("bookings").cast("bigint").alias("bookings"),
        F.col("completed").cast("bigint").alias("completed"),
        F.col("cancelled").cast("bigint").alias("cancelled"),
        F.coalesce("spend", F.lit(0)).cast(MONEY_SUM).alias("spend"),
        (F.col("spend") / F.col("_paid_rows")).cast("double").alias("avg_spend"),
        "last_created",
    )
    order = [F.col(RANKINGS[by]).desc_nulls_last(), F.col("customer_id").asc()]
    top = rows.orderBy(*order).limit(k)  # planned as a per-partition top-k, then k rows ranked
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *rows.columns)


def customer_directory(
    customers: DataFrame,
    tiers: DataFrame,
    bookings: DataFrame,
    page_size: int = 20,
    search: str | None = None,
    tier_id: int | None = None,
) -> DataFrame:
    """Undeleted customers with tier, booking count and latest booking, newest first, paged.

    Optional filters: a pattern ``search`` over name, phone and email (``%``
    and ``_`` are wildcards, case folded) and one tier.
    """
    if tier_id is not None:
        customers = customers.filter(F.col("tier_id") == F.lit(tier_id))
    if search:
        pattern = f"%{search}%"
        customers = customers.filter(
            F.coalesce(F.col("full_name").ilike(pattern), F.lit(False))
            | F.coalesce(F.col("phone").ilike(pattern), F.lit(False))
            | F.coalesce(F.col("email").ilike(pattern), F.lit(False))
        )
    per_customer = (
        bookings.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("booking_count"), F.max("created_at").alias("last_booking_created"))
    )
    rows = (
        _undeleted(customers)
        .select("customer_id", "full_name", "phone", "email", "tier_id", "created_at")
        .join(tiers.select("tier_id", "tier_name", "perks"), "tier_id", "left")
        .join(per_customer, "customer_id", "left")
        .select(
            "customer_id", "full_name", "phone", "email", "tier_name", "perks",
            F.coalesce("booking_count", F.lit(0)).cast("bigint").alias("booking_count"),
            "last_booking_created", "created_at",
        )
    )
    numbered = number_rows(rows, [F.col("created_at").desc(), F.col("customer_id").asc()])
    return numbered.select(
        "customer_id", "full_name", "phone", "email", "tier_name", "perks", "booking_count",
        "last_booking_created", F.col("position").cast("bigint").alias("position"),
        page_of(F.col("position"), page_size).alias("page"),
    )


def customers_by_phone(customers: DataFrame, tiers: DataFrame, phones: DataFrame) -> DataFrame:
    """Undeleted customers whose phone equals a looked-up value exactly, with tier and perks."""
    wanted = phones.select("phone").filter(F.col("phone").isNotNull()).distinct()
    matched = _undeleted(customers).select("customer_id", "full_name", "phone", "tier_id").join(wanted, "phone", "inner")
    return matched.join(tiers.select("tier_id", "tier_name", "perks"), "tier_id", "left").select(
        "phone", "customer_id", "full_name", "tier_name", "perks"
    )


def latest_per_key(df: DataFrame, key: str, order: list, n: int, rank: str = "_rank") -> DataFrame:
    """The first ``n`` rows of each ``key`` in ``order``.

    Spark plans this as a partial per-partition limit before the shuffle, so
    a key with millions of rows sends at most ``n`` rows per map task.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= n)


def customer_profiles(
    customers: DataFrame,
    tiers: DataFrame,
    bookings: DataFrame,
    dining_tables: DataFrame,
    areas: DataFrame,
    invoices: DataFrame,
    recent_n: int = 10,
) -> DataFrame:
    """Undeleted customer, tier, lifetime stats and the latest-created bookings as a list."""
    stats = customer_lifetime_stats(customers, bookings, invoices)
    own = bookings.filter(F.col("customer_id").isNotNull()).select(
        "booking_id", "customer_id", "table_id", "party_size", "starts_at", "status", "created_at"
    )
    placed = own.join(dining_tables.select("table_id", "table_name", "area_id"), "table_id", "inner").join(
        areas.select("area_id", "area_name"), "area_id", "inner"
    )
    rows = with_linked_invoices(placed, invoices, "amount_paid", narrow=False)
    # Rows of one booking with two linked invoices tie on the listed keys;
    # the amount breaks the tie so reruns build the same list.
    order = [F.col("created_at").desc(), F.col("booking_id").desc(), F.col("amount_paid").asc_nulls_first()]
    top = latest_per_key(rows, "customer_id", order, recent_n)
    item = F.struct(
        "booking_id", "party_size", "starts_at", "status", "created_at", "table_name", "area_name", "amount_paid"
    )
    recent = top.groupBy("customer_id").agg(X.ordered_collect([F.col("_rank")], item).alias("recent"))
    return (
        _undeleted(customers)
        .select("customer_id", "full_name", "tier_id")
        .join(tiers.select("tier_id", "tier_name"), "tier_id", "left")
        .join(stats, "customer_id", "left")
        .join(recent, "customer_id", "left")
        .select(
            "customer_id", "full_name", "tier_name", "bookings", "completed", "spend",
            F.coalesce("recent", F.array().cast(recent.schema["recent"].dataType)).alias("recent"),
        )
    )


# Reference SQL (DuckDB, tables registered as views) for the default periods.
_LINKED = "bookings b LEFT JOIN invoices i ON i.booking_id = b.booking_id"

CUSTOMER_LIFETIME_STATS_SQL = f"""
SELECT c.customer_id,
       CAST(coalesce(s.bookings, 0) AS BIGINT) AS bookings,
       CAST(coalesce(s.completed, 0) AS BIGINT) AS completed,
       CAST(coalesce(s.spend, 0) AS DECIMAL(28,2)) AS spend
FROM customers c
LEFT JOIN (SELECT b.customer_id, count(*) AS bookings,
                  count(*) FILTER (WHERE b.status = 'completed') AS completed, sum(i.amount_paid) AS spend
           FROM {_LINKED} GROUP BY b.customer_id) s ON s.customer_id = c.customer_id
"""

_SPAN_CUSTOMER_ROWS = f"""
FROM customers c JOIN {_LINKED} ON b.customer_id = c.customer_id
WHERE c.is_deleted = false
  AND b.starts_at BETWEEN TIMESTAMP '2025-10-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'
"""

TIER_REVENUE_SQL = f"""
WITH rows AS (
  SELECT CASE WHEN t.tier_name IS NOT NULL THEN c.tier_id END AS tier_id,
         coalesce(t.tier_name, 'Chưa có hạng') AS tier_name, c.customer_id, i.amount_paid
  FROM customers c JOIN {_LINKED} ON b.customer_id = c.customer_id
  LEFT JOIN tiers t ON t.tier_id = c.tier_id
  WHERE c.is_deleted = false
    AND b.starts_at BETWEEN TIMESTAMP '2025-10-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'),
g AS (
  SELECT tier_id, tier_name, count(DISTINCT customer_id) AS customer_count, count(*) AS bookings,
         CAST(coalesce(sum(amount_paid), 0) AS DECIMAL(28,2)) AS spend, CAST(avg(amount_paid) AS DOUBLE) AS avg_spend
  FROM rows GROUP BY tier_id, tier_name)
SELECT *, CAST(row_number() OVER (ORDER BY spend DESC, tier_id ASC NULLS LAST) AS INTEGER) AS rank FROM g
"""

TIER_MEMBER_COUNTS_SQL = """
SELECT t.tier_id, t.tier_name,
       CAST((SELECT count(*) FROM customers c WHERE c.tier_id = t.tier_id AND c.is_deleted = false) AS BIGINT)
         AS member_count,
       CAST(row_number() OVER (ORDER BY t.created_at, t.tier_id) AS INTEGER) AS position
FROM tiers t
"""

TOP_CUSTOMERS_SQL = f"""
WITH g AS (
  SELECT c.customer_id, c.full_name, c.phone, c.email, t.tier_name,
         count(*) AS bookings,
         count(*) FILTER (WHERE b.status = 'completed') AS completed,
         count(*) FILTER (WHERE b.status = 'cancelled') AS cancelled,
         CAST(coalesce(sum(i.amount_paid), 0) AS DECIMAL(28,2)) AS spend,
         CAST(avg(i.amount_paid) AS DOUBLE) AS avg_spend,
         max(b.created_at) AS last_created
  FROM customers c JOIN {_LINKED} ON b.customer_id = c.customer_id
  LEFT JOIN tiers t ON t.tier_id = c.tier_id
  WHERE c.is_deleted = false
    AND b.starts_at BETWEEN TIMESTAMP '2025-10-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'
  GROUP BY c.customer_id, c.full_name, c.phone, c.email, t.tier_name)
SELECT CAST(row_number() OVER (ORDER BY spend DESC, customer_id) AS INTEGER) AS rank, *
FROM g ORDER BY spend DESC, customer_id LIMIT 100
"""

CUSTOMER_DIRECTORY_SQL = """
WITH rows AS (
  SELECT c.customer_id, c.full_name, c.phone, c.email, t.tier_name, t.perks,
         (SELECT count(*) FROM bookings b WHERE b.customer_id = c.customer_id) AS booking_count,
         (SELECT max(b.created_at) FROM bookings b WHERE b.customer_id = c.customer_id) AS last_booking_created,
         row_number() OVER (ORDER BY c.created_at DESC, c.customer_id) AS position
  FROM customers c LEFT JOIN tiers t ON t.tier_id = c.tier_id
  WHERE c.is_deleted = false)
SELECT customer_id, full_name, phone, email, tier_name, perks, booking_count, last_booking_created,
       CAST(position AS BIGINT) AS position, CAST(ceil(position / 20.0) AS BIGINT) AS page
FROM rows
"""

CUSTOMER_PROFILES_SQL = f"""
WITH stats AS ({CUSTOMER_LIFETIME_STATS_SQL}),
rows AS (
  SELECT b.customer_id, b.booking_id, b.party_size, b.starts_at, b.status, b.created_at,
         dt.table_name, a.area_name, i.amount_paid
  FROM bookings b JOIN dining_tables dt ON dt.table_id = b.table_id
  JOIN areas a ON a.area_id = dt.area_id
  LEFT JOIN invoices i ON i.booking_id = b.booking_id
  WHERE b.customer_id IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, booking_id DESC) AS rn FROM rows),
lists AS (
  SELECT customer_id,
         list(struct_pack(booking_id := booking_id, party_size := party_size, starts_at := starts_at,
                          status := status, created_at := created_at, table_name := table_name,
                          area_name := area_name, amount_paid := amount_paid) ORDER BY rn) AS recent
  FROM ranked WHERE rn <= 10 GROUP BY customer_id)
SELECT c.customer_id, c.full_name, t.tier_name, s.bookings, s.completed, s.spend,
       coalesce(l.recent, []) AS recent
FROM customers c LEFT JOIN tiers t ON t.tier_id = c.tier_id
JOIN stats s ON s.customer_id = c.customer_id
LEFT JOIN lists l ON l.customer_id = c.customer_id
WHERE c.is_deleted = false
"""
