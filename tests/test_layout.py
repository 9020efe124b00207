"""A month-partitioned copy of the extract gives the same results and prunes months."""

from __future__ import annotations

import os

from tests.oracle import _normalise
from trencher.plans import jobs
from trencher.sources.layout import write_month_partitioned


def test_partitioned_layout_same_results_and_pruned(spark, sf01, scratch_dir):
    target = os.path.join(scratch_dir, "by_month")
    write_month_partitioned(spark, sf01, target, partitions=4)
    for job in (jobs.revenue_by_day, jobs.booking_report, jobs.table_performance, jobs.revenue_by_dish, jobs.table_usage):
        plain, parted = job(spark, sf01), job(spark, target)
        assert _normalise(plain.collect()) == _normalise(parted.collect()), job.__name__
    plan = jobs.revenue_by_day(spark, target)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(issued_at_month" in plan
    assert "issued_at_month#" in plan and ">= 2025-01-01" in plan
