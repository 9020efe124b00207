"""Plan checks: period filters reach the Parquet scan, and no report plan holds a
Cartesian product or a row-at-a-time Python UDF."""

from __future__ import annotations

import pytest

from trencher.operators import intervals
from trencher.plans import jobs
from trencher.sources.tables import load_tables

REPORTS = [
    jobs.revenue_by_day, jobs.revenue_by_month, jobs.revenue_by_year, jobs.revenue_overview,
    jobs.payment_status_breakdown, jobs.daily_revenue_detail, jobs.monthly_revenue_detail, jobs.invoice_stats,
    jobs.top_revenue_days, jobs.dense_daily_revenue, jobs.dense_yearly_revenue, jobs.revenue_by_dish,
    jobs.category_sales, jobs.popular_dishes, jobs.booking_report, jobs.booking_day_stats, jobs.booking_month_stats,
    jobs.booking_revenue_series, jobs.booking_revenue_summary, jobs.table_usage, jobs.stored_status_counts,
    jobs.customer_lifetime_stats, jobs.tier_revenue, jobs.tier_member_counts, jobs.top_customers,
    jobs.customer_profiles, jobs.booking_overlaps, jobs.live_table_status, jobs.live_status_counts,
    jobs.next_booking, jobs.floor_plan, jobs.delete_blockers, jobs.bookings_with_history, jobs.table_profiles,
    jobs.search_bookings, jobs.search_customers, jobs.menu_by_category, jobs.flatten_menu,
    jobs.dish_category_counts, jobs.dining_table_record_checks, jobs.dish_record_checks, jobs.order_checks,
    jobs.duplicate_customer_phones, jobs.duplicate_table_names, jobs.invoice_statements, jobs.kitchen_tickets,
    jobs.booking_items, jobs.revenue_by_set, jobs.orphan_references, jobs.serving_hours_audit, jobs.order_item_summary,
]

# (job, column whose range must be pushed to the scan)
PERIOD_REPORTS = [
    (jobs.revenue_by_day, "issued_at"), (jobs.revenue_by_month, "issued_at"), (jobs.revenue_by_year, "issued_at"),
    (jobs.revenue_by_dish, "issued_at"), (jobs.booking_report, "starts_at"), (jobs.booking_revenue_series, "starts_at"),
    (jobs.booking_month_stats, "starts_at"), (jobs.category_sales, "starts_at"), (jobs.live_table_status, "starts_at"),
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_no_cartesian_product_or_row_udf(spark, sf001, job):
    plan = physical_plan(job(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("job,column", PERIOD_REPORTS, ids=[j.__name__ for j, _ in PERIOD_REPORTS])
def test_period_filter_reaches_the_scan(spark, sf001, job, column):
    plan = physical_plan(job(spark, sf001))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line and column in line.split("PushedFilters")[1]]
    assert pushed, plan
    assert any("GreaterThan" in line.split("PushedFilters")[1] for line in pushed), plan


def test_columns_are_pruned_at_the_scan(spark, sf001):
    plan = physical_plan(jobs.revenue_by_day(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    columns = scan.split("FileScan parquet")[1].split("]")[0]
    assert "issued_at#" in columns and "invoice_id#" not in columns and "amount_paid#" not in columns


def test_probe_times_reach_the_scan(spark, sf001):
    tables, areas, bookings = load_tables(spark, sf001, "dining_tables", "areas", "bookings")
    probes = tables.selectExpr("table_id", "timestamp_ntz'2026-07-01 19:00' AS probe_at", "4 AS party_size", "CAST(NULL AS bigint) AS area_id")
    for answer in (
        intervals.slot_is_free(probes, bookings),
        intervals.available_tables(probes, tables, areas, bookings),
        intervals.table_status_at(probes, tables, bookings),
        intervals.booking_at(probes, bookings),
    ):
        pushed = [line.split("PushedFilters")[1] for line in physical_plan(answer).splitlines() if "PushedFilters" in line]
        assert any("GreaterThanOrEqual(starts_at" in part and "LessThanOrEqual(starts_at" in part for part in pushed)


def test_no_probes_find_nothing(spark, sf001):
    (bookings,) = load_tables(spark, sf001, "bookings")
    probes = spark.createDataFrame([], "table_id bigint, probe_at timestamp_ntz")
    assert intervals.slot_is_free(probes, bookings).count() == 0
