"""Runnable jobs: each reads the tables it needs from a data-set folder and
returns the result DataFrame of one report or change, for the standard
periods in :mod:`trencher.plans.periods` unless other values are passed.

Every job takes ``(spark, root)`` first, where ``root`` is the folder holding
``<table>.parquet`` for each table of the extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trencher.operators import (
    baskets,
    bookings,
    cohorts,
    customers,
    documents,
    intervals,
    listings,
    menu,
    occupancy,
    orders,
    promotions,
    quality,
    reconciliation,
    revenue,
    sales,
    set_menus,
    staff,
    venues,
)
from trencher.plans import periods as P
from trencher.streaming import jobs as streams
from trencher.sources import schemas
from trencher.sources.tables import load_table, load_tables, new_output_folder


# Invoice revenue -------------------------------------------------------------


def revenue_by_day(spark: SparkSession, root: str, first_day=P.REPORT_FIRST_DAY, last_day=P.REPORT_LAST_DAY) -> DataFrame:
    return revenue.revenue_by_day(load_table(spark, root, "invoices"), first_day, last_day)


def revenue_by_month(spark: SparkSession, root: str, year: int = P.REPORT_YEAR) -> DataFrame:
    return revenue.revenue_by_month(load_table(spark, root, "invoices"), year)


def revenue_by_year(spark: SparkSession, root: str, first_year: int = P.YEARS_FIRST, last_year: int = P.YEARS_LAST) -> DataFrame:
    return revenue.revenue_by_year(load_table(spark, root, "invoices"), first_year, last_year)


def revenue_overview(spark: SparkSession, root: str, first_day=P.REPORT_FIRST_DAY, last_day=P.REPORT_LAST_DAY) -> DataFrame:
    return revenue.revenue_overview(load_table(spark, root, "invoices"), first_day, last_day)


def payment_status_breakdown(
    spark: SparkSession, root: str, first_day=P.REPORT_FIRST_DAY, last_day=P.REPORT_LAST_DAY
) -> DataFrame:
    return revenue.payment_status_breakdown(load_table(spark, root, "invoices"), first_day, last_day)


def daily_revenue_detail(
    spark: SparkSession, root: str, first_day=P.REPORT_FIRST_DAY, last_day=P.REPORT_LAST_DAY
) -> DataFrame:
    return revenue.daily_revenue_detail(load_table(spark, root, "invoices"), first_day, last_day)


def monthly_revenue_detail(spark: SparkSession, root: str, year: int = P.REPORT_YEAR) -> DataFrame:
    return revenue.monthly_revenue_detail(load_table(spark, root, "invoices"), year)


def invoice_stats(spark: SparkSession, root: str) -> DataFrame:
    return revenue.invoice_stats(load_table(spark, root, "invoices"))


def top_revenue_days(
    spark: SparkSession, root: str, first_day=P.REPORT_FIRST_DAY, last_day=P.REPORT_LAST_DAY, k: int = 10
) -> DataFrame:
    return revenue.top_revenue_days(load_table(spark, root, "invoices"), first_day, last_day, k)


def dense_daily_revenue(
    spark: SparkSession, root: str, first_day=P.MONTH_FIRST_DAY, last_day=P.MONTH_LAST_DAY
) -> DataFrame:
    return revenue.dense_daily_revenue(load_table(spark, root, "invoices"), first_day, last_day)


def dense_yearly_revenue(spark: SparkSession, root: str, first_year: int = P.YEARS_FIRST, last_year: int = P.YEARS_LAST) -> DataFrame:
    return revenue.dense_yearly_revenue(load_table(spark, root, "invoices"), first_year, last_year)


# Menu sales ------------------------------------------------------------------


def revenue_by_dish(spark: SparkSession, root: str, first_day=P.REPORT_FIRST_DAY, last_day=P.REPORT_LAST_DAY) -> DataFrame:
    invoices, lines, dishes, categories = load_tables(spark, root, "invoices", "order_lines", "dishes", "dish_categories")
    return sales.revenue_by_dish(invoices, lines, dishes, categories, first_day, last_day)


def category_sales(spark: SparkSession, root: str, start=P.SPAN_START, end=P.SPAN_END) -> DataFrame:
    tables = load_tables(spark, root, "bookings", "sales_orders", "order_lines", "dishes", "dish_categories")
    return sales.category_sales(*tables, start, end)


def popular_dishes(spark: SparkSession, root: str, start=P.SPAN_START, end=P.SPAN_END, k: int = 20) -> DataFrame:
    tables = load_tables(spark, root, "bookings", "sales_orders", "order_lines", "dishes", "dish_categories")
    return sales.popular_dishes(*tables, start, end, k)


# Booking reports -------------------------------------------------------------


def booking_report(spark: SparkSession, root: str, first_day=P.MONTH_FIRST_DAY, last_day=P.MONTH_LAST_DAY) -> DataFrame:
    return bookings.booking_report(load_table(spark, root, "bookings"), first_day, last_day)


def booking_day_stats(spark: SparkSession, root: str, day=P.REPORT_DAY) -> DataFrame:
    return bookings.booking_day_stats(*load_tables(spark, root, "bookings", "invoices"), day)


def booking_month_stats(spark: SparkSession, root: str, year: int = P.MONTH_FIRST_DAY.year, month: int = P.MONTH_FIRST_DAY.month) -> DataFrame:
    return bookings.booking_month_stats(*load_tables(spark, root, "bookings", "invoices"), year, month)


def booking_revenue_series(spark: SparkSession, root: str, start=P.SPAN_START, end=P.SPAN_END, grain: str = "week") -> DataFrame:
    return bookings.booking_revenue_series(*load_tables(spark, root, "bookings", "invoices"), start, end, grain)


def booking_revenue_summary(spark: SparkSession, root: str, start=P.SPAN_START, end=P.SPAN_END) -> DataFrame:
    return bookings.booking_revenue_summary(*load_tables(spark, root, "bookings", "invoices"), start, end)


# Tables and areas ------------------------------------------------------------


def table_performance(spark: SparkSession, root: str, first_day=P.REPORT_FIRST_DAY, last_day=P.REPORT_LAST_DAY) -> DataFrame:
    tables = load_tables(spark, root, "dining_tables", "areas", "sales_orders", "invoices")
    return venues.table_performance(*tables, first_day, last_day)


def table_performance_function(spark: SparkSession, root: str, first_day=P.REPORT_FIRST_DAY, last_day=P.REPORT_LAST_DAY) -> DataFrame:
    names = ("dining_tables", "areas", "sales_orders", "invoices")
    views = dict(zip(names, load_tables(spark, root, *names)))
    return venues.table_performance_sql(spark, views, first_day, last_day)


def table_usage(spark: SparkSession, root: str, start=P.SPAN_START, end=P.SPAN_END) -> DataFrame:
    tables = load_tables(spark, root, "dining_tables", "areas", "bookings", "invoices")
    return venues.table_usage(*tables, start, end)


def area_stats(spark: SparkSession, root: str, start=P.SPAN_START, end=P.SPAN_END) -> DataFrame:
    tables = load_tables(spark, root, "areas", "dining_tables", "bookings", "invoices")
    return venues.area_stats(*tables, start, end)


def stored_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return venues.stored_status_counts(load_table(spark, root, "dining_tables"))


# Customers -------------------------------------------------------------------


def customer_lifetime_stats(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_lifetime_stats(*load_tables(spark, root, "customers", "bookings", "invoices"))


def tier_revenue(spark: SparkSession, root: str, start=P.SPAN_START, end=P.SPAN_END) -> DataFrame:
    tables = load_tables(spark, root, "customers", "tiers", "bookings", "invoices")
    return customers.tier_revenue(*tables, start, end)


def tier_member_counts(spark: SparkSession, root: str) -> DataFrame:
    return customers.tier_member_counts(*load_tables(spark, root, "tiers", "customers"))


def top_customers(spark: SparkSession, root: str, start=P.SPAN_START, end=P.SPAN_END, k: int = 100) -> DataFrame:
    tables = load_tables(spark, root, "customers", "tiers", "bookings", "invoices")
    return customers.top_customers(*tables, start, end, k)


def customer_directory(spark: SparkSession, root: str, page_size: int = 20) -> DataFrame:
    return customers.customer_directory(*load_tables(spark, root, "customers", "tiers", "bookings"), page_size)


def customer_profiles(spark: SparkSession, root: str, recent_n: int = 10) -> DataFrame:
    tables = load_tables(spark, root, "customers", "tiers", "bookings", "dining_tables", "areas", "invoices")
    return customers.customer_profiles(*tables, recent_n)


# Intervals and the live floor ------------------------------------------------


def booking_overlaps(spark: SparkSession, root: str) -> DataFrame:
    return intervals.booking_overlaps(load_table(spark, root, "bookings"))


def live_table_status(spark: SparkSession, root: str, at=P.FLOOR_AT) -> DataFrame:
    return occupancy.live_table_status(*load_tables(spark, root, "dining_tables", "bookings"), at)


def live_status_counts(spark: SparkSession, root: str, at=P.FLOOR_AT) -> DataFrame:
    return occupancy.live_status_counts(*load_tables(spark, root, "dining_tables", "bookings"), at)


def next_booking(spark: SparkSession, root: str, at=P.FLOOR_AT) -> DataFrame:
    return occupancy.next_booking(*load_tables(spark, root, "dining_tables", "bookings"), at)


def floor_plan(spark: SparkSession, root: str, at=P.FLOOR_AT) -> DataFrame:
    return occupancy.floor_plan(*load_tables(spark, root, "areas", "dining_tables", "bookings"), at)


def delete_blockers(spark: SparkSession, root: str, today=P.LAST_CLOSED_DAY) -> DataFrame:
    return occupancy.delete_blockers(*load_tables(spark, root, "customers", "dining_tables", "bookings"), today)


# Listings and searches -------------------------------------------------------


def booking_list(spark: SparkSession, root: str, page_size: int = 10) -> DataFrame:
    tables = load_tables(spark, root, "bookings", "dining_tables", "areas", "customers")
    return listings.booking_list(*tables, page_size)


def bookings_with_history(spark: SparkSession, root: str) -> DataFrame:
    tables = load_tables(spark, root, "bookings", "customers", "dining_tables", "areas", "booking_history")
    return listings.bookings_with_history(*tables)


def table_profiles(spark: SparkSession, root: str, recent_n: int = 5) -> DataFrame:
    tables = load_tables(spark, root, "dining_tables", "areas", "bookings", "customers")
    return listings.table_profiles(*tables, recent_n)


def order_overview(spark: SparkSession, root: str) -> DataFrame:
    return listings.order_overview(*load_tables(spark, root, "sales_orders", "dining_tables", "areas", "invoices"))


def invoice_list(spark: SparkSession, root: str) -> DataFrame:
    return listings.invoice_list(load_table(spark, root, "invoices"))


def search_bookings(spark: SparkSession, root: str, term: str = "nguyễn") -> DataFrame:
    return listings.search_bookings(*load_tables(spark, root, "bookings", "customers"), term)


def search_customers(spark: SparkSession, root: str, term: str = "ng_c") -> DataFrame:
    return listings.search_customers(load_table(spark, root, "customers"), term)


# Menu ------------------------------------------------------------------------


def dish_list(spark: SparkSession, root: str, page_size: int = 20) -> DataFrame:
    return menu.dish_list(*load_tables(spark, root, "dishes", "dish_categories"), page_size)


def dish_category_counts(spark: SparkSession, root: str) -> DataFrame:
    return menu.dish_category_counts(*load_tables(spark, root, "dish_categories", "dishes"))


def menu_by_category(spark: SparkSession, root: str) -> DataFrame:
    return menu.menu_by_category(*load_tables(spark, root, "dish_categories", "dishes"))


def flatten_menu(spark: SparkSession, root: str) -> DataFrame:
    return menu.flatten_menu(menu_by_category(spark, root))


# Data quality ----------------------------------------------------------------


def _record_checks(spark: SparkSession, root: str, table: str, out: str | None) -> DataFrame:
    out = out or new_output_folder(spark, f"{table}-checks")
    return quality.split_valid(load_table(spark, root, table), table, out)


def customer_record_checks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Label customers with broken entry rules; write valid and rejected tables under ``out``."""
    return _record_checks(spark, root, "customers", out)


def booking_record_checks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Label bookings with broken entry rules; write valid and rejected tables under ``out``."""
    return _record_checks(spark, root, "bookings", out)


def dining_table_record_checks(spark: SparkSession, root: str) -> DataFrame:
    return quality.record_checks(load_table(spark, root, "dining_tables"), "dining_tables")


def dish_record_checks(spark: SparkSession, root: str) -> DataFrame:
    return quality.record_checks(load_table(spark, root, "dishes"), "dishes")


def order_checks(spark: SparkSession, root: str) -> DataFrame:
    return quality.order_checks(*load_tables(spark, root, "sales_orders", "order_lines"))


def duplicate_customer_phones(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_customer_phones(load_table(spark, root, "customers"))


def duplicate_table_names(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_table_names(load_table(spark, root, "dining_tables"))


# Streams ---------------------------------------------------------------------


def stream_no_shows(spark: SparkSession, root: str, as_of=P.EXTRACT_AT, out: str | None = None) -> DataFrame:
    """Stream the bookings until event time reaches ``as_of``; return the cancellations emitted."""
    return streams.run_no_shows(spark, root, as_of, out)


def stream_daily_revenue(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the invoices; return the final daily paid revenue table."""
    return streams.run_daily_revenue(spark, root, out)


def stream_table_status(spark: SparkSession, root: str, at=P.FLOOR_AT, out: str | None = None) -> DataFrame:
    """Stream the bookings; return every table's live status at ``at``."""
    return streams.run_table_status(spark, root, at, out)


# Orders ----------------------------------------------------------------------


def orders_with_lines(spark: SparkSession, root: str) -> DataFrame:
    tables = load_tables(
        spark, root, "sales_orders", "order_lines", "dishes", "buffet_sets", "dining_tables", "areas", "invoices"
    )
    return orders.orders_with_lines(*tables)


def order_item_summary(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_item_summary(*load_tables(spark, root, "order_lines", "dishes", "buffet_sets"))


# Documents, set sales and audits --------------------------------------------


def invoice_statements(spark: SparkSession, root: str) -> DataFrame:
    tables = load_tables(spark, root, "invoices", "sales_orders", "order_lines", "dishes", "buffet_sets")
    return documents.invoice_statements(*tables)


def kitchen_tickets(spark: SparkSession, root: str) -> DataFrame:
    tables = load_tables(spark, root, "sales_orders", "order_lines", "dishes", "buffet_sets", "dining_tables", "areas")
    return documents.kitchen_tickets(*tables)


def booking_items(spark: SparkSession, root: str) -> DataFrame:
    tables = load_tables(spark, root, "bookings", "invoices", "order_lines", "dishes", "buffet_sets")
    return documents.booking_items(*tables)


def revenue_by_set(spark: SparkSession, root: str, first_day=P.REPORT_FIRST_DAY, last_day=P.REPORT_LAST_DAY) -> DataFrame:
    invoices, lines, sets = load_tables(spark, root, "invoices", "order_lines", "buffet_sets")
    return sales.revenue_by_set(invoices, lines, sets, first_day, last_day)


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_references({name: load_table(spark, root, name) for name in schemas.TABLES})


def dataset_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.dataset_audit(spark, root, schemas.TABLES)


def serving_hours_audit(spark: SparkSession, root: str, wrap: bool = True) -> DataFrame:
    tables = load_tables(spark, root, "order_lines", "sales_orders", "buffet_sets")
    return quality.serving_hours_audit(*tables, wrap=wrap)


def invoice_documents(spark: SparkSession, root: str) -> DataFrame:
    """One HTML statement per invoice."""
    return documents.render_invoices(invoice_statements(spark, root))


def kitchen_ticket_documents(spark: SparkSession, root: str) -> DataFrame:
    """One HTML kitchen ticket per order."""
    return documents.render_tickets(kitchen_tickets(spark, root))


def orderable_items(spark: SparkSession, root: str) -> DataFrame:
    """Available dishes and active sets in one shape, for the order screen."""
    return menu.orderable_items(*load_tables(spark, root, "dishes", "buffet_sets"))


def invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    return documents.invoice_lines(*load_tables(spark, root, "invoices", "order_lines", "dishes", "buffet_sets"))


def set_record_checks(spark: SparkSession, root: str) -> DataFrame:
    return quality.record_checks(load_table(spark, root, "buffet_sets"), "buffet_sets")


# Set menus and promotions -----------------------------------------------------


def sets_with_dishes(spark: SparkSession, root: str) -> DataFrame:
    """Every set with its category and dishes, for staff."""
    return set_menus.sets_with_dishes(*load_tables(spark, root, "set_menu", "dishes"))


def set_category_counts(spark: SparkSession, root: str) -> DataFrame:
    return set_menus.set_category_counts(load_table(spark, root, "set_menu"))


def public_menu(spark: SparkSession, root: str, today=P.MENU_DAY) -> DataFrame:
    """The guest-facing menu: dishes, sets, set categories and running promotions."""
    return set_menus.public_menu(*load_tables(spark, root, "dish_categories", "dishes", "set_menu", "promotions"), today)


def search_menu(spark: SparkSession, root: str, terms=("NƯỚNG", "vip", "tiệc", "%")) -> DataFrame:
    return set_menus.search_menu(*load_tables(spark, root, "dishes", "set_menu"), terms)


def dish_demand(spark: SparkSession, root: str) -> DataFrame:
    """Monthly portions per dish, for the kitchen."""
    return set_menus.dish_demand(*load_tables(spark, root, "sales_orders", "order_lines", "set_menu", "dishes"))


def promotions_with_scopes(spark: SparkSession, root: str) -> DataFrame:
    return promotions.promotions_with_scopes(load_table(spark, root, "promotions"))


def promotion_impact(spark: SparkSession, root: str) -> DataFrame:
    """What each promotion would have cost on the paid invoices it covers."""
    return promotions.promotion_impact(*load_tables(spark, root, "promotions", "invoices", "order_lines"))


# Staff --------------------------------------------------------------------------


def employee_directory(spark: SparkSession, root: str, page_size: int = 20) -> DataFrame:
    return staff.employee_directory(*load_tables(spark, root, "employees", "roles"), page_size=page_size)


def employee_permissions(spark: SparkSession, root: str) -> DataFrame:
    return staff.employee_permissions(*load_tables(spark, root, "employees", "roles"))


def role_headcounts(spark: SparkSession, root: str) -> DataFrame:
    return staff.role_headcounts(*load_tables(spark, root, "roles", "employees"))


def access_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every logged staff action on bookings against the employee's present role and permissions."""
    return staff.access_audit(*load_tables(spark, root, "booking_history", "employees", "roles"))


# Occupancy and reconciliation ----------------------------------------------------


def peak_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return occupancy.peak_occupancy(*load_tables(spark, root, "bookings", "dining_tables"))


def reconcile_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose stored total, invoiced gross or recorded payment disagrees."""
    return reconciliation.reconcile_sales(*load_tables(spark, root, "sales_orders", "order_lines", "invoices"))


def link_guest_bookings(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation.link_guest_bookings(*load_tables(spark, root, "bookings", "customers"))


# Customers and dishes over time ---------------------------------------------------


def customer_retention(spark: SparkSession, root: str, until=P.EXTRACT_AT) -> DataFrame:
    """Of the customers first seen in a month, how many came back in each later month."""
    return cohorts.customer_retention(load_table(spark, root, "bookings"), until)


def dishes_ordered_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of dishes that orders hold together, to suggest add-ons on the order screen."""
    return baskets.dishes_ordered_together(load_table(spark, root, "order_lines"))
