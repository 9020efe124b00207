"""Records that should agree: orders with their lines, invoices and bookings,
guest bookings with registered customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trencher.functions import expressions as X
from trencher.operators.intervals import epoch_micros


def reconcile_sales(sales_orders: DataFrame, order_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Orders, with each of their invoices, whose stored amounts disagree, and what disagrees."""
    line_totals = order_lines.groupBy("order_id").agg(F.sum("amount").alias("line_total"))
    issued = invoices.select(
        "order_id", "invoice_id", "gross", "payment_status", "amount_paid", F.greatest(X.net(), F.lit(0)).cast("decimal(20,2)").alias("payable")
    )
    rows = (
        sales_orders.select("order_id", "total")
        .join(line_totals, "order_id", "left")
        .withColumn("line_total", F.coalesce("line_total", F.lit(0)).cast("decimal(28,2)"))
        .join(issued, "order_id", "left")
    )
    issues = X.broken_rules(
        X.rule(F.col("total").isNull() | (F.col("total") != F.col("line_total")), "order_total"),
        X.rule(F.col("gross") != F.col("line_total"), "gross"),
        X.rule((F.col("payment_status") == X.PAID) & (F.col("amount_paid") != F.col("payable")), "amount_paid"),
    )
    return rows.select(
        "order_id", "invoice_id", "line_total", "total", "gross", "payable", "amount_paid", issues.alias("issues")
    ).filter(F.size("issues") > 0)


def dialled(phone: Column | str) -> Column:
    """The digits of a phone number with a leading 0 for the country code 84; null unless 10 or 11 remain."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    local = F.when(digits.rlike("^84[0-9]{9}$"), F.concat(F.lit("0"), F.substring(digits, 3, 9))).otherwise(digits)
    return F.when(F.length(local).isin(10, 11), local)


def link_guest_bookings(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """The registered customer behind each guest booking, where the phone number names exactly one."""
    guests = bookings.filter("customer_id IS NULL").select("booking_id", dialled("guest_phone").alias("phone"))
    owners = (
        customers.filter("NOT is_deleted")
        .select("customer_id", dialled("phone").alias("phone"))
        .filter("phone IS NOT NULL")
        .groupBy("phone")
        .agg(F.count(F.lit(1)).alias("owners"), F.min("customer_id").alias("owner"))
    )
    # Bookings without a number stay out of the join, where they would all meet in one task.
    reachable = guests.filter("phone IS NOT NULL").join(owners, "phone", "left")
    unreachable = guests.filter("phone IS NULL").withColumns({"owners": F.lit(None).cast("bigint"), "owner": F.lit(None).cast("bigint")})
    result = (
        F.when(F.col("phone").isNull(), "no_phone")
        .when(F.col("owners").isNull(), "no_match")
        .when(F.col("owners") > 1, "ambiguous")
        .otherwise("linked")
    )
    return reachable.unionByName(unreachable).select(
        "booking_id", "phone", result.alias("result"), F.when(F.col("owners") == 1, F.col("owner")).alias("matched_customer_id")
    )


def match_orders_to_bookings(
    sales_orders: DataFrame, bookings: DataFrame, slot: dt.timedelta = X.SLOT, hold: dt.timedelta = X.HOLD_BEFORE
) -> DataFrame:
    """The booking behind each order: the recorded one if it exists, else the nearest that held the table at that time.

    Bookings shrink to one per table and start.  Those around a stretch of time are kept as one short list,
    so an order meets one row, however many orders or bookings a table has.
    """
    before, width = (span // dt.timedelta(microseconds=1) for span in (hold, hold + slot))

    def stretch(micros: Column) -> Column:
        return F.call_function("div", micros, F.lit(width))

    opens = F.col("_start") - before
    holding = (
        bookings.filter("status <> 'cancelled'")
        .groupBy("table_id", epoch_micros("starts_at").alias("_start"))
        .agg(F.min("booking_id").alias("booking_id"))
        .withColumn("_stretch", F.explode(F.array_distinct(F.array(stretch(opens), stretch(opens + (width - 1))))))
        .groupBy("table_id", "_stretch")
        .agg(F.collect_list(F.struct("_start", "booking_id")).alias("_near"))
    )
    recorded = (
        sales_orders.filter("booking_id IS NOT NULL")
        .join(bookings.select("booking_id"), "booking_id", "left_semi")
        .select("order_id", F.col("booking_id").alias("_recorded"))
    )
    at = epoch_micros("created_at")
    orders = sales_orders.select("order_id", "table_id", at.alias("_at"), stretch(at).alias("_stretch"))
    held = F.filter("_near", lambda b: (b["_start"] - before <= F.col("_at")) & (F.col("_at") < b["_start"] + (width - before)))
    by_distance = F.transform(held, lambda b: F.struct(F.abs(b["_start"] - F.col("_at")).alias("gap"), b["_start"].alias("start"), b["booking_id"].alias("booking_id")))
    found = F.array_min(by_distance)["booking_id"]
    source = F.when(F.col("_recorded").isNotNull(), "recorded").when(found.isNotNull(), "matched").otherwise("none")
    return (
        orders.join(recorded, "order_id", "left")
        .join(holding, ["table_id", "_stretch"], "left")
        .select("order_id", F.coalesce("_recorded", found).alias("booking_id"), source.alias("source"))
    )


def with_order_bookings(rows: DataFrame, matched: DataFrame) -> DataFrame:
    """Orders or invoices with the booking that ``matched`` names for their order; rows of unknown orders stay as they are."""
    new = matched.select("order_id", F.col("booking_id").alias("_booking"), F.lit(True).alias("_known"))
    booking = F.when(F.col("_known"), F.col("_booking")).otherwise(F.col("booking_id"))
    return rows.join(new, "order_id", "left").withColumn("booking_id", booking).select(*rows.columns)


# Reference SQL (DuckDB, tables registered as views).
MATCH_ORDERS_TO_BOOKINGS_SQL = """
WITH near AS (
  SELECT o.order_id, b.booking_id,
         row_number() OVER (PARTITION BY o.order_id
                            ORDER BY abs(epoch_us(b.starts_at) - epoch_us(o.created_at)), b.starts_at, b.booking_id) AS nth
  FROM sales_orders o JOIN bookings b ON b.table_id = o.table_id AND b.status <> 'cancelled'
   AND b.starts_at - INTERVAL 30 MINUTE <= o.created_at AND o.created_at < b.starts_at + INTERVAL 2 HOUR)
SELECT o.order_id, coalesce(b.booking_id, n.booking_id) AS booking_id,
       CASE WHEN b.booking_id IS NOT NULL THEN 'recorded' WHEN n.booking_id IS NOT NULL THEN 'matched' ELSE 'none' END AS source
FROM sales_orders o LEFT JOIN bookings b ON b.booking_id = o.booking_id LEFT JOIN near n ON n.order_id = o.order_id AND nth = 1
"""

RECONCILE_SALES_SQL = """
WITH sums AS (SELECT order_id, sum(amount) AS line_total FROM order_lines GROUP BY order_id),
rows AS (
  SELECT o.order_id, i.invoice_id, CAST(coalesce(s.line_total, 0) AS DECIMAL(28,2)) AS line_total, o.total, i.gross,
         CASE WHEN i.invoice_id IS NOT NULL
              THEN greatest(i.gross - coalesce(i.discount, 0) + coalesce(i.surcharge, 0), 0) END AS payable,
         i.amount_paid, i.payment_status
  FROM sales_orders o LEFT JOIN sums s ON s.order_id = o.order_id LEFT JOIN invoices i ON i.order_id = o.order_id),
judged AS (
  SELECT *, list_filter([CASE WHEN total IS NULL OR total <> line_total THEN 'order_total' END,
                         CASE WHEN gross <> line_total THEN 'gross' END,
                         CASE WHEN payment_status = 'paid' AND amount_paid <> payable THEN 'amount_paid' END],
                        lambda x: x IS NOT NULL) AS issues
  FROM rows)
SELECT order_id, invoice_id, line_total, total, gross, payable, amount_paid, issues FROM judged WHERE len(issues) > 0
"""

_DIALLED = """
CASE WHEN regexp_matches(regexp_replace({0}, '[^0-9]', '', 'g'), '^84[0-9]{{9}}$')
     THEN '0' || substr(regexp_replace({0}, '[^0-9]', '', 'g'), 3)
     WHEN length(regexp_replace({0}, '[^0-9]', '', 'g')) IN (10, 11) THEN regexp_replace({0}, '[^0-9]', '', 'g') END
"""

LINK_GUEST_BOOKINGS_SQL = f"""
WITH guests AS (SELECT booking_id, {_DIALLED.format("guest_phone")} AS phone FROM bookings WHERE customer_id IS NULL),
people AS (SELECT customer_id, {_DIALLED.format("phone")} AS phone FROM customers WHERE NOT is_deleted)
SELECT g.booking_id, g.phone,
       CASE WHEN g.phone IS NULL THEN 'no_phone' WHEN count(p.customer_id) = 0 THEN 'no_match'
            WHEN count(p.customer_id) > 1 THEN 'ambiguous' ELSE 'linked' END AS result,
       CASE WHEN count(p.customer_id) = 1 THEN min(p.customer_id) END AS matched_customer_id
FROM guests g LEFT JOIN people p ON p.phone = g.phone
GROUP BY g.booking_id, g.phone
"""
