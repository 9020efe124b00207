"""Booking reports, all dated by the booking's start.

Several reports follow the legacy invoice link (``invoices.booking_id``):
bookings are left-joined to invoices and counts follow the joined rows, so a
booking with two linked invoices counts twice.  The invoice side is first
cut to the bookings in the period with a semi join; when the period is short
the booking ids are few and the planner broadcasts them, so the invoice
table is scanned once without a shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trencher.functions import expressions as X

MONEY_SUM = "decimal(28,2)"


def with_linked_invoices(
    bookings: DataFrame, invoices: DataFrame, *invoice_columns: str, narrow: bool = True
) -> DataFrame:
    """Bookings left-joined to the invoices that name them; one row per pair.

    With ``narrow`` (for bookings cut to a period) the invoices are first cut
    to those bookings by a semi join the planner can broadcast; for all-time
    reports that step would only add a shuffle, so callers turn it off.
    """
    linked = invoices.select("booking_id", *invoice_columns).filter(F.col("booking_id").isNotNull())
    if narrow:
        linked = linked.join(bookings.select("booking_id"), "booking_id", "left_semi")
    return bookings.join(linked, "booking_id", "left")


def _count(condition: Column) -> Column:
    return F.count_if(condition)


def booking_report(bookings: DataFrame, first_day, last_day) -> DataFrame:
    """One row: counts by status and channel, cancellation percentage and mean party size."""
    status, channel = F.col("status"), F.col("channel")
    counts = X.filter_days(bookings, "starts_at", first_day, last_day).agg(
        F.count(F.lit(1)).alias("total"),
        _count(status == "pending").alias("pending"),
        _count(status == "confirmed").alias("confirmed"),
        _count(status == "completed").alias("completed"),
        _count(status == "cancelled").alias("cancelled"),
        _count(channel == "online").alias("online"),
        _count(channel == "walk_in").alias("walk_in"),
        F.avg("party_size").cast("double").alias("avg_party_size"),
    )
    rate = F.coalesce(X.percent(F.col("cancelled"), F.col("total")), F.lit(0)).cast("decimal(10,2)")
    return counts.select(
        "total", "pending", "confirmed", "completed", "cancelled", rate.alias("cancel_rate"),
        "online", "walk_in", "avg_party_size",
    )


def booking_day_stats(bookings: DataFrame, invoices: DataFrame, day) -> DataFrame:
    """For one start date: waiting, in-use and completed rows, and amount paid on completed ones."""
    of_day = X.filter_days(bookings, "starts_at", day, day).select("booking_id", "status")
    rows = with_linked_invoices(of_day, invoices, "amount_paid")
    status = F.col("status")
    return rows.agg(
        _count(status.isin(*X.WAITING_BOOKING)).alias("waiting"),
        _count(status == "in_use").alias("in_use"),
        _count(status == "completed").alias("completed"),
        F.coalesce(F.sum(F.when(status == "completed", F.col("amount_paid"))), F.lit(0))
        .cast(MONEY_SUM)
        .alias("paid_amount"),
    )


def booking_month_stats(bookings: DataFrame, invoices: DataFrame, year: int, month: int) -> DataFrame:
    """For one month of starts: joined rows, completed rows and amount paid of any status."""
    first = X.as_date(f"{year:04d}-{month:02d}-01")
    nxt = X.as_date(f"{year + (month == 12):04d}-{month % 12 + 1:02d}-01")
    in_month = X.filter_range(
        bookings, "starts_at", dt.datetime.combine(first, dt.time()), dt.datetime.combine(nxt, dt.time()), False
    )
    rows = with_linked_invoices(in_month.select("booking_id", "status"), invoices, "amount_paid")
    return rows.agg(
        F.count(F.lit(1)).alias("bookings"),
        _count(F.col("status") == "completed").alias("completed"),
        F.coalesce(F.sum("amount_paid"), F.lit(0)).cast(MONEY_SUM).alias("paid_amount"),
    )


def _revenue_aggs(with_mean: bool) -> list[Column]:
    status = F.col("status")
    aggs = [
        F.count(F.lit(1)).alias("bookings"),
        _count(status == "completed").alias("completed"),
        _count(status == "cancelled").alias("cancelled"),
        F.coalesce(F.sum("gross"), F.lit(0)).cast(MONEY_SUM).alias("gross"),
        F.coalesce(F.sum("discount"), F.lit(0)).cast(MONEY_SUM).alias("discount"),
        F.coalesce(F.sum("amount_paid"), F.lit(0)).cast(MONEY_SUM).alias("paid"),
    ]
    if with_mean:
        aggs.append(F.avg("amount_paid").cast("double").alias("avg_paid"))
    return aggs


GRAINS = {"day": "day", "week": "week", "month": "month"}


def booking_revenue_series(bookings: DataFrame, invoices: DataFrame, start, end, grain: str = "day") -> DataFrame:
    """Per day, week (from Monday) or month of start: bookings and linked invoice sums."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain: {grain}")
    in_span = X.filter_span(bookings, "starts_at", start, end).select("booking_id", "status", "starts_at")
    rows = with_linked_invoices(in_span, invoices, "gross", "discount", "amount_paid")
    start_date = F.to_date("starts_at")
    bucket = start_date if grain == "day" else F.trunc(start_date, GRAINS[grain])
    name = {"day": "day", "week": "week_start", "month": "month_start"}[grain]
    return rows.groupBy(bucket.alias(name)).agg(*_revenue_aggs(with_mean=True))


def booking_revenue_summary(bookings: DataFrame, invoices: DataFrame, start, end) -> DataFrame:
    """The series over the whole span as one row, without the mean."""
    in_span = X.filter_span(bookings, "starts_at", start, end).select("booking_id", "status")
    rows = with_linked_invoices(in_span, invoices, "gross", "discount", "amount_paid")
    return rows.agg(*_revenue_aggs(with_mean=False))


# Reference SQL (DuckDB, tables registered as views) for the default periods.
_HALF_UP_PERCENT = "CAST(({num} * 20000 + {den}) // (2 * {den}) AS DECIMAL(18,0)) / 100"

BOOKING_REPORT_SQL = f"""
SELECT total, pending, confirmed, completed, cancelled,
       CAST(CASE WHEN total = 0 THEN 0 ELSE {_HALF_UP_PERCENT.format(num="cancelled", den="total")} END
            AS DECIMAL(10,2)) AS cancel_rate,
       online, walk_in, avg_party_size
FROM (SELECT count(*) AS total,
             count(*) FILTER (WHERE status = 'pending') AS pending,
             count(*) FILTER (WHERE status = 'confirmed') AS confirmed,
             count(*) FILTER (WHERE status = 'completed') AS completed,
             count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
             count(*) FILTER (WHERE channel = 'online') AS online,
             count(*) FILTER (WHERE channel = 'walk_in') AS walk_in,
             CAST(avg(party_size) AS DOUBLE) AS avg_party_size
      FROM bookings
      WHERE CAST(starts_at AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2025-12-31')
"""

BOOKING_DAY_STATS_SQL = """
SELECT count(*) FILTER (WHERE b.status IN ('pending', 'confirmed')) AS waiting,
       count(*) FILTER (WHERE b.status = 'in_use') AS in_use,
       count(*) FILTER (WHERE b.status = 'completed') AS completed,
       CAST(coalesce(sum(CASE WHEN b.status = 'completed' THEN i.amount_paid END), 0) AS DECIMAL(28,2)) AS paid_amount
FROM bookings b LEFT JOIN invoices i ON i.booking_id = b.booking_id
WHERE CAST(b.starts_at AS DATE) = DATE '2025-12-20'
"""

BOOKING_MONTH_STATS_SQL = """
SELECT count(*) AS bookings,
       count(*) FILTER (WHERE b.status = 'completed') AS completed,
       CAST(coalesce(sum(i.amount_paid), 0) AS DECIMAL(28,2)) AS paid_amount
FROM bookings b LEFT JOIN invoices i ON i.booking_id = b.booking_id
WHERE b.starts_at >= TIMESTAMP '2025-12-01 00:00:00' AND b.starts_at < TIMESTAMP '2026-01-01 00:00:00'
"""

_SPAN_ROWS = """
FROM bookings b LEFT JOIN invoices i ON i.booking_id = b.booking_id
WHERE b.starts_at BETWEEN TIMESTAMP '2025-10-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'
"""

_SPAN_AGGS = """
count(*) AS bookings,
count(*) FILTER (WHERE b.status = 'completed') AS completed,
count(*) FILTER (WHERE b.status = 'cancelled') AS cancelled,
CAST(coalesce(sum(i.gross), 0) AS DECIMAL(28,2)) AS gross,
CAST(coalesce(sum(i.discount), 0) AS DECIMAL(28,2)) AS discount,
CAST(coalesce(sum(i.amount_paid), 0) AS DECIMAL(28,2)) AS paid
"""

WEEKLY_BOOKING_REVENUE_SQL = f"""
SELECT CAST(date_trunc('week', b.starts_at) AS DATE) AS week_start, {_SPAN_AGGS},
       CAST(avg(i.amount_paid) AS DOUBLE) AS avg_paid
{_SPAN_ROWS}
GROUP BY 1
"""

BOOKING_REVENUE_SUMMARY_SQL = f"""
SELECT {_SPAN_AGGS}
{_SPAN_ROWS}
"""
