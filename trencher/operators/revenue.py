"""Invoice revenue reports: paid net revenue by day, month and year, and summaries.

All reports filter on the raw ``issued_at`` range first, so the Parquet scan
skips row groups outside the period, then aggregate with a partial
(map-side) and a final stage.  Outputs have one row per calendar unit, so
they stay small however many invoices there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trencher.functions import expressions as X
from trencher.operators.changes import dedupe_by_key

REVENUE = "decimal(38,2)"


def _paid(invoices: DataFrame) -> DataFrame:
    return invoices.filter(F.col("payment_status") == X.PAID)


def revenue_by_day(invoices: DataFrame, first_day, last_day, label_shift_days: int = 0) -> DataFrame:
    """Paid invoices per issue date: count and sum of net amount.

    ``label_shift_days`` moves only the day label (grouping is by the true
    issue date); 1 gives the day-late labels some screens print.
    """
    daily = (
        _paid(X.filter_days(invoices, "issued_at", first_day, last_day))
        .groupBy(F.to_date("issued_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("invoice_count"), F.sum(X.net()).cast(REVENUE).alias("revenue"))
    )
    if label_shift_days:
        daily = daily.withColumn("day", F.date_add("day", label_shift_days))
    return daily


def paid_revenue_by_issue_date(invoices: DataFrame) -> DataFrame:
    """Paid invoice count and net revenue for every issue date, no range."""
    return (
        invoices.filter(F.col("payment_status") == X.PAID)
        .groupBy(F.to_date("issued_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("invoice_count"), F.sum(X.net()).cast(REVENUE).alias("revenue"))
    )


def revenue_by_month(invoices: DataFrame, year: int) -> DataFrame:
    """Paid invoices per month number of one year."""
    return (
        _paid(X.filter_years(invoices, "issued_at", year, year))
        .groupBy(F.month("issued_at").cast("int").alias("month"))
        .agg(F.count(F.lit(1)).alias("invoice_count"), F.sum(X.net()).cast(REVENUE).alias("revenue"))
    )


def revenue_by_year(invoices: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Paid invoices per calendar year, both ends included."""
    return (
        _paid(X.filter_years(invoices, "issued_at", first_year, last_year))
        .groupBy(F.year("issued_at").cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("invoice_count"), F.sum(X.net()).cast(REVENUE).alias("revenue"))
    )


def revenue_overview(invoices: DataFrame, first_day, last_day) -> DataFrame:
    """One row: counts by payment status, paid revenue and mean paid net.

    Status counts are sums of indicators, so they are NULL, not 0, over an
    empty period, as the invoice screen shows them.
    """
    status = F.col("payment_status")
    paid_net = F.when(status == X.PAID, X.net())
    return X.filter_days(invoices, "issued_at", first_day, last_day).agg(
        F.count(F.lit(1)).alias("total_invoices"),
        F.sum(F.when(status == X.PAID, 1).otherwise(0)).cast("bigint").alias("paid_count"),
        F.sum(F.when(status == X.UNPAID, 1).otherwise(0)).cast("bigint").alias("unpaid_count"),
        F.sum(F.when(status == X.CANCELLED_INVOICE, 1).otherwise(0)).cast("bigint").alias("cancelled_count"),
        F.sum(paid_net).cast(REVENUE).alias("paid_revenue"),
        F.avg(paid_net).cast("double").alias("avg_paid"),
    )


def payment_status_breakdown(invoices: DataFrame, first_day, last_day) -> DataFrame:
    """Invoice count and net amount per payment status, ranked by count."""
    counts = (
        X.filter_days(invoices, "issued_at", first_day, last_day)
        .groupBy("payment_status")
        .agg(F.count(F.lit(1)).alias("invoice_count"), F.sum(X.net()).cast(REVENUE).alias("amount"))
    )
    # One row per status value: a handful of rows, ranked in one small task.
    order = Window.orderBy(F.col("invoice_count").desc(), F.col("payment_status").asc_nulls_last())
    return counts.withColumn("rank", F.row_number().over(order).cast("int"))


def _one_per_invoice(invoices: DataFrame) -> DataFrame:
    """Invoices without repeats, cut to the columns that the reports below need."""
    return dedupe_by_key(invoices.select("invoice_id", "order_id", "issued_at", "gross", "discount", "surcharge"), "invoice_id")


def daily_revenue_detail(invoices: DataFrame, first_day, last_day) -> DataFrame:
    """Per issue date: distinct paid invoices and orders, and net revenue (each invoice once)."""
    paid = _one_per_invoice(_paid(X.filter_days(invoices, "issued_at", first_day, last_day)))
    # Invoices are unique after the dedup, so counting them needs no distinct;
    # distinct orders come from a first level per (day, order).
    per_order = paid.groupBy(F.to_date("issued_at").alias("day"), "order_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(X.net()).alias("_net")
    )
    return per_order.groupBy("day").agg(
        F.sum("_n").cast("bigint").alias("invoice_count"),
        F.count("order_id").alias("order_count"),
        F.sum("_net").cast(REVENUE).alias("revenue"),
    )


def monthly_revenue_detail(invoices: DataFrame, year: int) -> DataFrame:
    """Per month of one year: distinct paid invoices and net revenue (each invoice once)."""
    paid = _one_per_invoice(_paid(X.filter_years(invoices, "issued_at", year, year)))
    # Invoices are unique after the dedup, so a plain count is the distinct count.
    return paid.groupBy(F.month("issued_at").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum(X.net()).cast(REVENUE).alias("revenue"),
    )


def invoice_stats(invoices: DataFrame) -> DataFrame:
    """All-time counts and net amounts, paid and unpaid; the total equals the paid amount."""
    status = F.col("payment_status")
    paid_net = F.sum(F.when(status == X.PAID, X.net())).cast(REVENUE)
    return invoices.agg(
        F.count(F.lit(1)).alias("total_invoices"),
        F.sum(F.when(status == X.PAID, 1).otherwise(0)).cast("bigint").alias("paid_count"),
        F.sum(F.when(status == X.UNPAID, 1).otherwise(0)).cast("bigint").alias("unpaid_count"),
        paid_net.alias("paid_amount"),
        F.sum(F.when(status == X.UNPAID, X.net())).cast(REVENUE).alias("unpaid_amount"),
        paid_net.alias("total_amount"),
    )


def top_revenue_days(invoices: DataFrame, first_day, last_day, k: int = 10) -> DataFrame:
    """The ``k`` dates with the highest paid revenue, ties to the earlier day."""
    daily = revenue_by_day(invoices, first_day, last_day)
    # Ranks only the k rows kept by the top-k below.
    order = Window.orderBy(F.col("revenue").desc(), F.col("day").asc())
    # A global top-k: Spark plans a per-partition limit before the single-task
    # sort, so only k rows per partition reach it.
    top = daily.orderBy(F.col("revenue").desc(), F.col("day").asc()).limit(k)
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "day", "invoice_count", "revenue")


def calendar(invoices: DataFrame, first_day, last_day) -> DataFrame:
    """Every date of ``first_day..last_day``; empty when the first is after the last."""
    first, last = X.as_date(first_day), X.as_date(last_day)
    spark = invoices.sparkSession
    if first > last:
        return spark.range(0).select(X.day(first).alias("day"))
    return spark.range(1).select(F.explode(F.sequence(X.day(first), X.day(last))).alias("day"))


def dense_daily_revenue(invoices: DataFrame, first_day, last_day) -> DataFrame:
    """Daily paid revenue with every date present and empty days as 0.

    The calendar and the daily totals both have one row per date of the
    range, so the join is a broadcast of a bounded side.
    """
    first, last = X.as_date(first_day), X.as_date(last_day)
    fmt = "dd/MM" if (last - first).days + 1 <= 31 else "dd/MM/yy"
    daily = revenue_by_day(invoices, first, last)
    return (
        calendar(invoices, first, last)
        .join(F.broadcast(daily), "day", "left")
        .select(
            "day",
            F.date_format("day", fmt).alias("label"),
            F.coalesce("invoice_count", F.lit(0)).cast("bigint").alias("invoice_count"),
            F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue"),
        )
    )


def dense_yearly_revenue(invoices: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Paid revenue per year with every year of the range present, gaps as 0."""
    spark = invoices.sparkSession
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    yearly = revenue_by_year(invoices, first_year, last_year)
    return years.join(F.broadcast(yearly), "year", "left").select(
        "year",
        F.coalesce("invoice_count", F.lit(0)).cast("bigint").alias("invoice_count"),
        F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue"),
    )


def dense_monthly_revenue(invoices: DataFrame, year: int) -> DataFrame:
    """All twelve months of one year: distinct paid invoices and net revenue, gaps as 0."""
    spark = invoices.sparkSession
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    monthly = monthly_revenue_detail(invoices, year)
    return months.join(F.broadcast(monthly), "month", "left").select(
        "month",
        F.coalesce("invoice_count", F.lit(0)).cast("bigint").alias("invoice_count"),
        F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue"),
    )


# Reference SQL (DuckDB, tables registered as views) for the default periods.
NET = "(gross - coalesce(discount, 0) + coalesce(surcharge, 0))"

PAID_REVENUE_BY_DAY_SQL = f"""
SELECT CAST(issued_at AS DATE) AS day, count(*) AS invoice_count,
       CAST(sum({NET}) AS DECIMAL(38,2)) AS revenue
FROM invoices
WHERE payment_status = 'paid'
  AND CAST(issued_at AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY 1
"""

PAID_REVENUE_BY_MONTH_SQL = f"""
SELECT CAST(month(issued_at) AS INTEGER) AS month, count(*) AS invoice_count,
       CAST(sum({NET}) AS DECIMAL(38,2)) AS revenue
FROM invoices
WHERE payment_status = 'paid' AND year(issued_at) = 2025
GROUP BY 1
"""

PAID_REVENUE_BY_YEAR_SQL = f"""
SELECT CAST(year(issued_at) AS INTEGER) AS year, count(*) AS invoice_count,
       CAST(sum({NET}) AS DECIMAL(38,2)) AS revenue
FROM invoices
WHERE payment_status = 'paid' AND year(issued_at) BETWEEN 2024 AND 2026
GROUP BY 1
"""

REVENUE_OVERVIEW_SQL = f"""
SELECT count(*) AS total_invoices,
       CAST(sum(CASE WHEN payment_status = 'paid' THEN 1 ELSE 0 END) AS BIGINT) AS paid_count,
       CAST(sum(CASE WHEN payment_status = 'unpaid' THEN 1 ELSE 0 END) AS BIGINT) AS unpaid_count,
       CAST(sum(CASE WHEN payment_status = 'cancelled' THEN 1 ELSE 0 END) AS BIGINT) AS cancelled_count,
       CAST(sum(CASE WHEN payment_status = 'paid' THEN {NET} END) AS DECIMAL(38,2)) AS paid_revenue,
       CAST(avg(CASE WHEN payment_status = 'paid' THEN {NET} END) AS DOUBLE) AS avg_paid
FROM invoices
WHERE CAST(issued_at AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
"""

PAYMENT_STATUS_BREAKDOWN_SQL = f"""
SELECT payment_status, invoice_count, amount,
       CAST(row_number() OVER (ORDER BY invoice_count DESC, payment_status) AS INTEGER) AS rank
FROM (SELECT payment_status, count(*) AS invoice_count, CAST(sum({NET}) AS DECIMAL(38,2)) AS amount
      FROM invoices
      WHERE CAST(issued_at AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
      GROUP BY payment_status)
"""

DAILY_REVENUE_DETAIL_SQL = f"""
SELECT CAST(issued_at AS DATE) AS day, count(DISTINCT invoice_id) AS invoice_count,
       count(DISTINCT order_id) AS order_count, CAST(sum({NET}) AS DECIMAL(38,2)) AS revenue
FROM (SELECT DISTINCT * FROM invoices)
WHERE payment_status = 'paid'
  AND CAST(issued_at AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY 1
"""

MONTHLY_REVENUE_DETAIL_SQL = f"""
SELECT CAST(month(issued_at) AS INTEGER) AS month, count(DISTINCT invoice_id) AS invoice_count,
       CAST(sum({NET}) AS DECIMAL(38,2)) AS revenue
FROM (SELECT DISTINCT * FROM invoices)
WHERE payment_status = 'paid' AND year(issued_at) = 2025
GROUP BY 1
"""

INVOICE_STATS_SQL = f"""
SELECT count(*) AS total_invoices,
       CAST(sum(CASE WHEN payment_status = 'paid' THEN 1 ELSE 0 END) AS BIGINT) AS paid_count,
       CAST(sum(CASE WHEN payment_status = 'unpaid' THEN 1 ELSE 0 END) AS BIGINT) AS unpaid_count,
       CAST(sum(CASE WHEN payment_status = 'paid' THEN {NET} END) AS DECIMAL(38,2)) AS paid_amount,
       CAST(sum(CASE WHEN payment_status = 'unpaid' THEN {NET} END) AS DECIMAL(38,2)) AS unpaid_amount,
       CAST(sum(CASE WHEN payment_status = 'paid' THEN {NET} END) AS DECIMAL(38,2)) AS total_amount
FROM invoices
"""

TOP_REVENUE_DAYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, day) AS INTEGER) AS rank, day, invoice_count, revenue
FROM ({PAID_REVENUE_BY_DAY_SQL})
ORDER BY revenue DESC, day
LIMIT 10
"""

DENSE_DAILY_REVENUE_SQL = f"""
SELECT CAST(d.day AS DATE) AS day, strftime(d.day, '%d/%m') AS label,
       CAST(coalesce(r.invoice_count, 0) AS BIGINT) AS invoice_count,
       CAST(coalesce(r.revenue, 0) AS DECIMAL(38,2)) AS revenue
FROM generate_series(DATE '2025-12-01', DATE '2025-12-31', INTERVAL 1 DAY) AS d(day)
LEFT JOIN (SELECT CAST(issued_at AS DATE) AS day, count(*) AS invoice_count, sum({NET}) AS revenue
           FROM invoices WHERE payment_status = 'paid' GROUP BY 1) r
  ON r.day = CAST(d.day AS DATE)
"""

DENSE_YEARLY_REVENUE_SQL = f"""
SELECT CAST(y.year AS INTEGER) AS year, CAST(coalesce(r.invoice_count, 0) AS BIGINT) AS invoice_count,
       CAST(coalesce(r.revenue, 0) AS DECIMAL(38,2)) AS revenue
FROM range(2024, 2027) AS y(year)
LEFT JOIN (SELECT year(issued_at) AS year, count(*) AS invoice_count, sum({NET}) AS revenue
           FROM invoices WHERE payment_status = 'paid' GROUP BY 1) r
  ON r.year = y.year
"""
