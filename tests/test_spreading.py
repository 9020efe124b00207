"""Large tables are spread over many tasks, with the same results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from trencher.operators import billing, quality, sales, spreading
from trencher.plans import jobs, maintenance, printed


def test_tasks_grow_with_the_rows(spark, monkeypatch):
    table = spark.range(1000).withColumnRenamed("id", "order_id")
    tasks = lambda: spreading.spread_by_key(table, "order_id").groupBy("order_id").count().select(F.spark_partition_id()).distinct().count()
    assert tasks() <= 8
    monkeypatch.setattr(spreading, "SMALL_TABLE_ROWS", 10)
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 50)
    assert tasks() > 15


@pytest.mark.parametrize("job, sql", [
    (jobs.revenue_by_dish, sales.DISH_REVENUE_SQL),
    (jobs.orphan_references, quality.ORPHAN_REFERENCES_SQL),
    (maintenance.issue_invoices, maintenance.ISSUE_INVOICES_SQL),
    (maintenance.end_of_day_close, maintenance.END_OF_DAY_CLOSE_SQL),
    (maintenance.dish_report_with_totals, printed.DISH_REPORT_WITH_TOTALS_SQL),
])
def test_spread_tables_give_the_same_rows(spark, odd, monkeypatch, job, sql):
    monkeypatch.setattr(spreading, "SMALL_TABLE_ROWS", 10)
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 50)
    assert_matches(job(spark, odd), sql, odd)


def test_open_orders_are_found_without_sorting_whole_tables(spark, monkeypatch, capsys):
    monkeypatch.setattr(spreading, "SMALL_TABLE_ROWS", 1)
    # Orders made up for the test: invoiced, with lines, without lines, and without a number.
    orders = spark.createDataFrame([(1, 5), (2, 6), (3, None), (None, 7)], "order_id long, total int")
    lines = spark.createDataFrame([(1, 10), (2, 20), (2, 1), (4, 30), (None, 40)], "order_id long, amount int")
    money = F.col("total").cast("decimal(18,2)").alias("total"), F.col("amount").cast("decimal(18,2)").alias("amount")
    invoices = spark.createDataFrame([(1,), (None,)], "order_id long")
    found = billing.open_orders(orders.select("order_id", money[0]), lines.select("order_id", money[1]), invoices)
    assert {tuple(row) for row in found.collect()} == {(2, 6, 21), (3, None, None), (None, 7, None)}
    found.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan
    assert "Join" not in plan and "Sort" not in plan
