"""The command line runs a job over a data-set folder and writes its result."""

from __future__ import annotations

import os

from trencher.__main__ import available_jobs, main


def test_jobs_are_listed():
    names = available_jobs()
    assert {"revenue_by_day", "floor_plan", "end_of_day_close", "expire_no_shows"} <= set(names)


def test_run_writes_result(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "daily")
    assert main(["run", "revenue_by_day", "--root", sf001, "--out", out,
                 "--param", "first_day=2025-01-01", "--param", "last_day=2025-12-31"]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["run", "revenue_by_year", "--root", sf001, "--param", "first_year=2024",
                 "--param", "last_year=2025", "--show", "5"]) == 0
