"""Change jobs that write new snapshots.

Each job reads the current data set, computes every output from that one
input snapshot, and writes the new tables under a fresh output folder (by
default a new folder in the cluster's shared checkpoint folder).  Nothing is
overwritten: readers of the old snapshot are never disturbed, and a job
stopped half-way is simply run again into a new folder.  All outputs are
deterministic functions of the input and the parameters, so a rerun writes
the same snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trencher.functions import expressions as X
from trencher.operators import (
    billing,
    changes,
    facts,
    forecasts,
    identities,
    lifecycle,
    list_edits,
    promotions,
    reconciliation,
    reseating,
    revenue,
    search_index,
    staff,
    table_commands,
)
from trencher.operators.generic import backfill_column
from trencher.plans import periods as P
from trencher.plans import printed
from trencher.sources import schemas
from trencher.sources.tables import load_table, load_tables, new_output_folder, write_table


def _out(spark: SparkSession, out: str | None, label: str) -> str:
    return out or new_output_folder(spark, label)


def _conform(df: DataFrame, name: str) -> DataFrame:
    schema = schemas.TABLES[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# Scheduled sweeps -----------------------------------------------------------


def expire_no_shows(spark: SparkSession, root: str, as_of=P.EXTRACT_AT, out: str | None = None) -> DataFrame:
    """Cancel pending no-shows and write the new bookings snapshot; report every booking."""
    out = _out(spark, out, "expire-no-shows")
    swept = lifecycle.expire_no_shows(load_table(spark, root, "bookings"), as_of)
    write_table(_conform(swept, "bookings"), out, "bookings")
    # The sweep is a row-wise projection of the input, so the report is
    # recomputed from it rather than written a second time.
    return swept.select("booking_id", "status", "note", "cancelled_at", "updated_at", "expired")


def expire_on_read(spark: SparkSession, root: str, as_of=P.EXTRACT_AT, out: str | None = None) -> DataFrame:
    """Cancel pending bookings whose start has passed, as the booking list does when it is opened.

    Guests' notes are kept.  Writes the new bookings snapshot and reports every booking.
    """
    out = _out(spark, out, "expire-on-read")
    swept = lifecycle.expire_no_shows(load_table(spark, root, "bookings"), as_of, policy="on_read")
    write_table(_conform(swept, "bookings"), out, "bookings")
    return swept.select("booking_id", "status", "note", "cancelled_at", "purge_at", "updated_at", "expired")


def backfill_payment_method(spark: SparkSession, root: str, method: str = "cash", out: str | None = None) -> DataFrame:
    """Give invoices without a payment method one, and write the new invoices snapshot.

    Invoices stored before the column existed may lack it altogether.
    """
    out = _out(spark, out, "payment-method")
    invoices = load_table(spark, root, "invoices")
    write_table(backfill_column(invoices, "payment_method", method, "string"), out, "invoices")
    filled = F.col("payment_method").isNull().alias("filled")
    return invoices.select("invoice_id", F.coalesce("payment_method", F.lit(method)).alias("payment_method"), filled)


def match_orders_to_bookings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Find the booking behind each order, and write orders and invoices that name it."""
    out = _out(spark, out, "order-bookings")
    orders, bookings, invoices = load_tables(spark, root, "sales_orders", "bookings", "invoices")
    matched = write_table(reconciliation.match_orders_to_bookings(orders, bookings), out, "order_bookings")
    write_table(reconciliation.with_order_bookings(orders, matched), out, "sales_orders")
    write_table(reconciliation.with_order_bookings(invoices, matched), out, "invoices")
    return matched


def merge_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge customer records of one person; write the new customers and bookings snapshots."""
    out = _out(spark, out, "merge-customers")
    merged = identities.merge_customers(*load_tables(spark, root, "customers", "bookings"))
    write_table(merged.customers, out, "customers")
    write_table(merged.bookings, out, "bookings")
    return merged.report


def resolve_double_bookings(spark: SparkSession, root: str, since=P.EXTRACT_AT, out: str | None = None) -> DataFrame:
    """Move coming bookings that clash with earlier ones to free tables, and write the new bookings snapshot."""
    out = _out(spark, out, "double-bookings")
    bookings, tables = load_tables(spark, root, "bookings", "dining_tables")
    resolved = write_table(reseating.resolve_double_bookings(bookings, tables, since), out, "resolved_bookings")
    write_table(reseating.moved_bookings(bookings, resolved), out, "bookings")
    return resolved


def sales_facts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the sales fact table: each invoiced order line with its part of the invoice's net amount."""
    tables = load_tables(spark, root, "invoices", "sales_orders", "order_lines", "dining_tables")
    return write_table(facts.sales_facts(*tables), _out(spark, out, "sales-facts"), "sales_facts")


def forecast_revenue(spark: SparkSession, root: str, first_day=P.EXTRACT_AT.date(), out: str | None = None) -> DataFrame:
    """Each area's revenue for the next four weeks, and how the same method did on the last four.

    The daily revenue that forecasts are made from is written first.
    """
    areas, *sold = load_tables(spark, root, "areas", "invoices", "sales_orders", "dining_tables")
    daily = write_table(forecasts.area_revenue_by_day(*sold), _out(spark, out, "area-revenue"), "area_revenue")
    return forecasts.forecast_revenue(areas, daily, first_day)


def indexed_customer_search(spark: SparkSession, root: str, term: str = "nguy_n", out: str | None = None) -> DataFrame:
    """Write a search index over undeleted customers' names, phones and emails, and find ``term`` through it.

    Later searches open it with ``search_index.open_search_index``.
    """
    people = load_table(spark, root, "customers").filter("NOT is_deleted").select("customer_id", "full_name", "phone", "email")
    path = f"{_out(spark, out, 'customer-search')}/customer_search"
    return search_index.search(search_index.write_search_index(people, "customer_id", ["full_name", "phone", "email"], path), term)


#: Permissions by role: None grants all that exist.  Roles not named keep theirs.
ROLE_POLICY = {
    "owner": None,
    "branch lead": [f"{area}.{act}" for area in ("bookings", "menu", "guests") for act in ("view", "add", "edit", "remove")]
    + ["tables.view", "tables.edit", "staff.view", "reports.view"],
    "front desk": [f"{area}.{act}" for area in ("bookings", "guests") for act in ("view", "add", "edit")]
    + ["tables.view", "tables.edit", "menu.view"],
    "cashier": [f"{area}.view" for area in ("bookings", "tables", "menu", "guests")],
}


def expand_grants(spark: SparkSession, root: str, policy=ROLE_POLICY, out: str | None = None) -> DataFrame:
    """Apply a role policy: write the new roles table and report each grant kept, added or removed."""
    out = _out(spark, out, "grants")
    applied = staff.apply_role_policy(load_table(spark, root, "roles"), policy)
    write_table(_conform(applied, "roles"), out, "roles")
    return staff.grant_changes(applied)


def purge_cancelled_bookings(spark: SparkSession, root: str, as_of=P.EXTRACT_AT, out: str | None = None) -> DataFrame:
    """Drop cancelled bookings past their purge time and their history; report what went."""
    out = _out(spark, out, "purge-cancelled")
    bookings, history = load_tables(spark, root, "bookings", "booking_history")
    result = lifecycle.purge_cancelled(bookings, history, as_of)
    purged = write_table(result.purged, out, "purged")
    write_table(result.bookings, out, "bookings")
    write_table(result.history, out, "booking_history")
    return purged


def issue_invoices(spark: SparkSession, root: str, as_of=P.EXTRACT_AT, out: str | None = None) -> DataFrame:
    """Invoice every order without one and write the new invoices snapshot; return the new rows."""
    out = _out(spark, out, "issue-invoices")
    orders, lines, invoices = load_tables(spark, root, "sales_orders", "order_lines", "invoices")
    new = billing.issue_invoices(orders, lines, invoices, as_of, changes.max_key(invoices, "invoice_id"))
    written = write_table(new, out, "issued")
    write_table(invoices.unionByName(_conform(written, "invoices")), out, "invoices")
    return written


def clean_booking_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the deduplicated, numbered history log and return it."""
    out = _out(spark, out, "clean-history")
    return write_table(changes.clean_history(load_table(spark, root, "booking_history")), out, "booking_history_clean")


# Documents ------------------------------------------------------------------


def monthly_revenue_document(spark: SparkSession, root: str, year: int = P.REPORT_YEAR, out: str | None = None) -> DataFrame:
    """Export the year's monthly revenue with totals as JSON lines, NULL fields kept."""
    out = _out(spark, out, "monthly-revenue")
    doc = printed.monthly_revenue_document(load_table(spark, root, "invoices"), year)
    return printed.export_document(doc, f"{out}/monthly_revenue_{year}.json")


def dish_report_with_totals(spark: SparkSession, root: str, first_day=P.REPORT_FIRST_DAY, last_day=P.REPORT_LAST_DAY) -> DataFrame:
    tables = load_tables(spark, root, "invoices", "order_lines", "dishes", "dish_categories")
    return printed.dish_report_with_totals(*tables, first_day, last_day)


def table_report_with_totals(spark: SparkSession, root: str, first_day=P.REPORT_FIRST_DAY, last_day=P.REPORT_LAST_DAY) -> DataFrame:
    tables = load_tables(spark, root, "dining_tables", "areas", "sales_orders", "invoices")
    return printed.table_report_with_totals(*tables, first_day, last_day)


def daily_report_with_totals(spark: SparkSession, root: str, first_day=P.REPORT_FIRST_DAY, last_day=P.REPORT_LAST_DAY) -> DataFrame:
    return printed.daily_report_with_totals(load_table(spark, root, "invoices"), first_day, last_day)


def set_report_with_totals(spark: SparkSession, root: str, first_day=P.REPORT_FIRST_DAY, last_day=P.REPORT_LAST_DAY) -> DataFrame:
    tables = load_tables(spark, root, "invoices", "order_lines", "buffet_sets")
    return printed.set_report_with_totals(*tables, first_day, last_day)


# Nightly close --------------------------------------------------------------


def end_of_day_close(
    spark: SparkSession, root: str, day=P.LAST_CLOSED_DAY, as_of=P.EXTRACT_AT, out: str | None = None
) -> DataFrame:
    """Sweep no-shows, invoice open orders, and report the day in one row.

    Writes the swept bookings, the invoices with the new ones appended, and
    the close row (JSON).  Every figure is computed from the written
    snapshots, so a rerun into a new folder gives the same snapshots and row.
    """
    out = _out(spark, out, "end-of-day")
    swept = expire_no_shows(spark, root, as_of, out=f"{out}/sweep")
    issued = issue_invoices(spark, root, as_of, out=f"{out}/invoicing")
    bookings = load_table(spark, f"{out}/sweep", "bookings")
    invoices = load_table(spark, f"{out}/invoicing", "invoices")
    the_day = X.as_date(day)
    expired = swept.agg(F.count_if("expired").alias("expired_bookings"))
    n_issued = issued.agg(F.count(F.lit(1)).alias("invoices_issued"))
    started = X.filter_days(bookings, "starts_at", the_day, the_day).agg(
        F.count(F.lit(1)).alias("bookings_started"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled_started"),
    )
    paid = revenue.revenue_by_day(invoices, the_day, the_day).agg(
        F.coalesce(F.sum("invoice_count"), F.lit(0)).cast("bigint").alias("paid_invoices"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("paid_revenue"),
    )
    open_ = X.filter_days(invoices, "issued_at", the_day, the_day).agg(
        F.count_if(F.col("payment_status") == X.UNPAID).alias("open_invoices")
    )
    # Five one-row aggregates side by side: each is exactly one row, so the
    # joins on a constant key stay one row.
    row = expired.withColumn("_k", F.lit(1))
    for part in (n_issued, started, paid, open_):
        row = row.join(part.withColumn("_k", F.lit(1)), "_k")
    close = row.select(
        X.day(the_day).alias("day"), "expired_bookings", "invoices_issued", "bookings_started", "cancelled_started",
        "paid_invoices", "paid_revenue", "open_invoices",
    )
    return printed.export_document(close, f"{out}/close.json")


# Command batches ------------------------------------------------------------
#
# These take the batch of requests, commands or changes as a DataFrame next
# to the data-set folder, and write every changed table under ``out``.


def apply_admission(
    spark: SparkSession, root: str, requests: DataFrame, store: DataFrame | None = None, out: str | None = None
) -> DataFrame:
    """Admit booking requests against ``store`` (by default the data set's bookings).

    Writes the bookings with the accepted ones added, the history with one
    created row each, the tables with booked ones reserved, and the rejected
    requests with their reason.
    """
    out = _out(spark, out, "admission")
    bookings, tables, history = load_tables(spark, root, "bookings", "dining_tables", "booking_history")
    bookings = bookings if store is None else store
    decided = write_table(
        lifecycle.decide_admission(requests, bookings, tables, changes.max_key(bookings, "booking_id")),
        out,
        "admission_decided",
    )
    result = lifecycle.admission_outputs(decided, bookings, tables, changes.max_key(history, "history_id"))
    write_table(result.bookings, out, "bookings")
    write_table(history.unionByName(result.history), out, "booking_history")
    write_table(result.dining_tables, out, "dining_tables")
    write_table(result.rejected, out, "rejected_requests")
    # The decisions are a projection of the decided requests already written.
    return result.decisions


def apply_confirmations(spark: SparkSession, root: str, commands: DataFrame, out: str | None = None) -> DataFrame:
    """Confirm pending bookings; write bookings, history and tables (now occupied)."""
    out = _out(spark, out, "confirm")
    bookings, tables, history = load_tables(spark, root, "bookings", "dining_tables", "booking_history")
    result = lifecycle.confirm_bookings(bookings, commands, changes.max_key(history, "history_id"))
    report = write_table(result.report, out, "confirmations")
    write_table(result.bookings, out, "bookings")
    write_table(history.unionByName(result.history), out, "booking_history")
    write_table(lifecycle.occupy_tables(tables, result.table_ids), out, "dining_tables")
    return report


def apply_cancellations(spark: SparkSession, root: str, commands: DataFrame, out: str | None = None) -> DataFrame:
    """Cancel bookings by id or token; write bookings, history and freed tables."""
    out = _out(spark, out, "cancel")
    bookings, tables, history = load_tables(spark, root, "bookings", "dining_tables", "booking_history")
    result = lifecycle.cancel_bookings(bookings, commands, changes.max_key(history, "history_id"))
    report = write_table(result.report, out, "cancellations")
    write_table(result.bookings, out, "bookings")
    write_table(history.unionByName(result.history), out, "booking_history")
    write_table(lifecycle.free_tables(tables, result.table_ids), out, "dining_tables")
    return report


def apply_table_commands(spark: SparkSession, root: str, commands: DataFrame, out: str | None = None) -> DataFrame:
    """Apply table-status commands in ``seq`` order; write the report, tables, bookings and audit rows."""
    out = _out(spark, out, "table-status")
    tables, bookings = load_tables(spark, root, "dining_tables", "bookings")
    result = table_commands.set_table_status(tables, bookings, commands)
    report = write_table(result.report, out, "table_commands")
    write_table(result.dining_tables, out, "dining_tables")
    write_table(result.bookings, out, "bookings")
    write_table(result.audit, out, "audit_log")
    return report


def best_promotions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The best promotion for every invoice; promotions whose stored conditions cannot be read are written as a report."""
    out = _out(spark, out, "best-promotions")
    stored, invoices, lines = load_tables(spark, root, "promotions", "invoices", "order_lines")
    unreadable = promotions.with_conditions(stored).filter(~F.col("readable"))
    write_table(unreadable.select("promotion_id", "promotion_name", "conditions"), out, "unreadable_conditions")
    return promotions.best_promotions(stored, invoices, lines)


def replace_menu_lists(spark: SparkSession, root: str, dish_edits: DataFrame, scope_edits: DataFrame, out: str | None = None) -> DataFrame:
    """Replace the dishes of sets and the scopes of promotions; write both tables and report every set and promotion.

    ``dish_edits`` has (entry_id, items) and ``scope_edits`` (promotion_id, scopes).
    """
    out = _out(spark, out, "menu-lists")
    menu, stored, dishes = load_tables(spark, root, "set_menu", "promotions", "dishes")
    sets = menu.filter(F.col("entry_type") == "set")
    edited = list_edits.replace_lists(sets, dish_edits, "entry_id", "items", {"quantity": 1}, ("dish_id",), dishes.select("dish_id"))
    scoped = list_edits.replace_lists(stored, scope_edits, "promotion_id", "scopes", {"object_id": 0}, ("object_type", "object_id"))
    others = menu.filter(F.col("entry_type") != "set")
    write_table(others.unionByName(edited.drop("result")), out, "set_menu")
    write_table(scoped.drop("result"), out, "promotions")

    def child(object_type, object_id, quantity):
        return F.struct(object_type.alias("object_type"), object_id.alias("object_id"), quantity.cast("int").alias("quantity"))

    return list_edits.list_report(edited, "entry_id", "items", "set", lambda c: child(F.lit("dish"), c["dish_id"], c["quantity"])).unionByName(
        list_edits.list_report(scoped, "promotion_id", "scopes", "promotion", lambda c: child(c["object_type"], c["object_id"], F.lit(None)))
    )


def apply_invoice_changes(spark: SparkSession, root: str, changes_df: DataFrame, out: str | None = None) -> DataFrame:
    """Apply invoice edits, write the invoices snapshot, report the changed invoices."""
    out = _out(spark, out, "adjust-invoices")
    adjusted = billing.adjust_invoices(load_table(spark, root, "invoices"), changes_df)
    written = write_table(_conform(adjusted, "invoices"), out, "invoices")
    changed = written.join(changes_df.select("invoice_id").distinct(), "invoice_id", "left_semi")
    return changed.select("invoice_id", "discount", "surcharge", "payment_status", "payment_method", X.net().cast("decimal(20,2)").alias("net"))


def delete_orders(spark: SparkSession, root: str, requests: DataFrame, out: str | None = None) -> DataFrame:
    """Delete orders without an invoice, with their lines; write orders and lines."""
    out = _out(spark, out, "delete-orders")
    orders, lines, invoices = load_tables(spark, root, "sales_orders", "order_lines", "invoices")
    report, _, _ = changes.delete_with_children(orders, lines, requests, "order_id", invoices)
    written = write_table(report, out, "deleted_orders")
    # The written report names what goes, so it is not worked out again for each table.
    gone = written.filter("deleted").select("order_id")
    write_table(orders.join(gone, "order_id", "left_anti"), out, "sales_orders")
    write_table(lines.join(gone, "order_id", "left_anti"), out, "order_lines")
    return written


def add_dining_tables(spark: SparkSession, root: str, rows: DataFrame, out: str | None = None) -> DataFrame:
    """Insert new tables with fresh ids (current maximum + seq), free, version 1."""
    out = _out(spark, out, "add-tables")
    tables = load_table(spark, root, "dining_tables")
    new = changes.append_rows(
        tables, rows, "table_id", changes.max_key(tables, "table_id"),
        {"status": F.lit("free"), "version": F.lit(1)},
    )
    written = write_table(new, out, "added_tables")
    write_table(tables.unionByName(written), out, "dining_tables")
    return written


def soft_delete_customers(spark: SparkSession, root: str, requests: DataFrame, at=P.EXTRACT_AT, out: str | None = None) -> DataFrame:
    """Mark customers deleted unless they hold an active booking; write customers."""
    out = _out(spark, out, "soft-delete")
    customers, bookings = load_tables(spark, root, "customers", "bookings")
    report, snapshot = changes.soft_delete_customers(customers, bookings, requests, at)
    written = write_table(snapshot, out, "customers")
    return report.select("customer_id", "deleted", "reason").join(
        written.select("customer_id", "is_deleted", "updated_at"), "customer_id"
    )


def patch_customers(spark: SparkSession, root: str, changes_df: DataFrame, out: str | None = None) -> DataFrame:
    """Apply keyed partial customer updates; write and return the new snapshot."""
    out = _out(spark, out, "patch-customers")
    fields = [f for f in ("full_name", "gender", "phone", "email", "address", "tier_id", "is_deleted") if f in changes_df.columns]
    patched = changes.patch_rows(load_table(spark, root, "customers"), changes_df, "customer_id", fields)
    return write_table(patched, out, "customers")


def append_new_customers(spark: SparkSession, root: str, rows: DataFrame, out: str | None = None) -> DataFrame:
    """Append customers whose id is new; write and return the new table."""
    out = _out(spark, out, "append-customers")
    return write_table(changes.append_missing(load_table(spark, root, "customers"), rows, "customer_id"), out, "customers")


def merge_booking_changes(spark: SparkSession, root: str, feed: DataFrame, out: str | None = None) -> DataFrame:
    """Upsert a feed of booking rows, latest ``updated_at`` winning; write the merged snapshot."""
    out = _out(spark, out, "merge-bookings")
    merged = changes.merge_latest(load_table(spark, root, "bookings"), feed, "booking_id", "updated_at")
    written = write_table(merged, out, "bookings_merged")
    write_table(_conform(written, "bookings"), out, "bookings")
    return written


def append_history_batch(spark: SparkSession, log: DataFrame, batch: DataFrame, out: str | None = None) -> DataFrame:
    """Rows of a delivered history batch not yet in the log; write the extended log."""
    out = _out(spark, out, "append-history")
    new = write_table(changes.insert_missing(log, batch, "history_id"), out, "appended")
    write_table(log.unionByName(new), out, "booking_history")
    return new


def refresh_daily_revenue(spark: SparkSession, stored: DataFrame, invoices: DataFrame, batch: DataFrame, out: str | None = None) -> DataFrame:
    """Upsert the days a batch of invoices touches into a stored daily revenue table.

    Only the touched days are recomputed, from all invoices of those days;
    the other stored days are copied as they are.
    """
    out = _out(spark, out, "refresh-daily")
    touched = batch.select(F.to_date("issued_at").alias("day")).distinct()
    on_days = invoices.withColumn("day", F.to_date("issued_at")).join(touched, "day", "left_semi")
    fresh = (
        on_days.filter(F.col("payment_status") == X.PAID)
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("invoice_count"), F.sum(X.net()).cast("decimal(38,2)").alias("revenue"))
        .withColumn("touched", F.lit(True))
    )
    kept = stored.join(touched, "day", "left_anti").withColumn("touched", F.lit(False))
    return write_table(kept.unionByName(fresh), out, "daily_revenue")


# Reference SQL (DuckDB, tables registered as views) for the default parameters.
_EXPIRED = "coalesce(status = 'pending' AND starts_at + INTERVAL 10 MINUTE < TIMESTAMP '2026-07-01 00:00:00', false)"

EXPIRE_NO_SHOWS_SQL = f"""
SELECT booking_id,
       CASE WHEN e THEN 'cancelled' ELSE status END AS status,
       CASE WHEN e THEN 'Lý do hủy: Quá thời gian đặt bàn, khách không đến' ELSE note END AS note,
       CASE WHEN e THEN TIMESTAMP '2026-07-01 00:00:00' ELSE cancelled_at END AS cancelled_at,
       CASE WHEN e THEN TIMESTAMP '2026-07-01 00:00:00' ELSE updated_at END AS updated_at,
       e AS expired
FROM (SELECT *, {_EXPIRED} AS e FROM bookings)
"""

PURGE_CANCELLED_BOOKINGS_SQL = """
SELECT b.booking_id,
       CAST((SELECT count(DISTINCT h.history_id) FROM booking_history h WHERE h.booking_id = b.booking_id) AS BIGINT)
         AS history_rows
FROM bookings b
WHERE b.status = 'cancelled' AND b.purge_at IS NOT NULL AND b.purge_at <= TIMESTAMP '2026-07-01 00:00:00'
"""

ISSUE_INVOICES_SQL = """
WITH open AS (
  SELECT order_id, min(total) AS total FROM sales_orders o
  WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE i.order_id = o.order_id)
  GROUP BY order_id),
s AS (SELECT order_id, sum(amount) AS lines FROM order_lines GROUP BY order_id)
SELECT CAST((SELECT coalesce(max(invoice_id), 0) FROM invoices) + row_number() OVER (ORDER BY open.order_id)
            AS BIGINT) AS invoice_id,
       open.order_id,
       CAST(coalesce(nullif(s.lines, 0), nullif(open.total, 0), 0) AS DECIMAL(28,2)) AS gross,
       CAST(NULL AS DECIMAL(18,2)) AS discount, CAST(NULL AS DECIMAL(18,2)) AS surcharge,
       'unpaid' AS payment_status, TIMESTAMP '2026-07-01 00:00:00' AS issued_at, 'cash' AS payment_method,
       CAST(NULL AS BIGINT) AS booking_id, CAST(NULL AS DECIMAL(18,2)) AS amount_paid
FROM open LEFT JOIN s ON s.order_id = open.order_id
"""

END_OF_DAY_CLOSE_SQL = f"""
WITH swept AS (
  SELECT starts_at, {_EXPIRED} AS expired,
         CASE WHEN {_EXPIRED} THEN 'cancelled' ELSE status END AS status
  FROM bookings),
paid AS (
  SELECT * FROM invoices
  WHERE payment_status = 'paid' AND CAST(issued_at AS DATE) = DATE '2026-06-30')
SELECT DATE '2026-06-30' AS day,
       (SELECT count(*) FROM swept WHERE expired) AS expired_bookings,
       (SELECT count(DISTINCT order_id) FROM sales_orders o
         WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE i.order_id = o.order_id)) AS invoices_issued,
       (SELECT count(*) FROM swept WHERE CAST(starts_at AS DATE) = DATE '2026-06-30') AS bookings_started,
       (SELECT count(*) FROM swept WHERE CAST(starts_at AS DATE) = DATE '2026-06-30' AND status = 'cancelled')
         AS cancelled_started,
       (SELECT count(*) FROM paid) AS paid_invoices,
       (SELECT CAST(coalesce(sum(gross - coalesce(discount, 0) + coalesce(surcharge, 0)), 0) AS DECIMAL(38,2))
          FROM paid) AS paid_revenue,
       (SELECT count(*) FROM invoices WHERE CAST(issued_at AS DATE) = DATE '2026-06-30'
          AND payment_status = 'unpaid') AS open_invoices
"""

EXPIRE_ON_READ_SQL = """
WITH due AS (SELECT *, status = 'pending' AND starts_at < TIMESTAMP '2026-07-01 00:00:00' AS expired FROM bookings)
SELECT booking_id, CASE WHEN expired THEN 'cancelled' ELSE status END AS status,
       CASE WHEN NOT expired THEN note
            WHEN coalesce(note, '') = '' THEN 'Tự động hủy do quá hạn'
            ELSE note || ' (Tự động hủy do quá hạn)' END AS note,
       cancelled_at, purge_at, updated_at, expired
FROM due
"""

BACKFILL_PAYMENT_METHOD_SQL = """
SELECT invoice_id, coalesce(payment_method, 'cash') AS payment_method, payment_method IS NULL AS filled FROM invoices
"""
