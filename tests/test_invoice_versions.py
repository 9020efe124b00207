"""The stream of invoice versions: any order, repeats, and a restart.  All invoices are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

from trencher.operators import spreading
from trencher.streaming import invoice_versions

SCHEMA = "invoice_id long, version int, issued_at timestamp_ntz, payment_status string, gross decimal(18,2), discount decimal(18,2), surcharge decimal(18,2)"
FIRST, SECOND = dt.datetime(2026, 6, 30, 20), dt.datetime(2026, 7, 1, 12)


def test_days_follow_the_highest_versions(spark, scratch_dir):
    batches = [
        # An edit ahead of its invoice, and a day that is only unpaid.
        [(1, 2, FIRST, "paid", 100, 10, None), (2, 1, SECOND, "unpaid", 50, None, None)],
        [(1, 1, FIRST, "paid", 100, None, 5), (1, 2, FIRST, "paid", 100, 10, None), (3, 1, FIRST, "paid", 7, None, None)],
        [(3, 3, FIRST, "cancelled", 7, None, None), (3, 2, FIRST, "paid", 9, None, None)],
    ]
    expected = [
        {FIRST: (1, 0, 90), SECOND: (0, 0, 0)},
        {FIRST: (2, 112, 97), SECOND: (0, 0, 0)},
        {FIRST: (1, 112, 90), SECOND: (0, 0, 0)},
    ]
    sink = f"{scratch_dir}/sink"
    assert invoice_versions.current_days(spark, sink).count() == 0
    for batch, days in zip(batches, expected):
        rows = [(*row[:4], *[None if amount is None else Decimal(amount) for amount in row[4:]]) for row in batch]
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(f"{scratch_dir}/source")
        # Each run starts anew from the checkpoint.
        source = spark.readStream.schema(SCHEMA).parquet(f"{scratch_dir}/source")
        invoice_versions.stream_invoice_edits(spark, source, sink, f"{scratch_dir}/checkpoint").awaitTermination()
        got = {r.day: (r.invoice_count, r.delivered_revenue, r.revenue, r.correction) for r in invoice_versions.current_days(spark, sink).collect()}
        assert got == {at.date(): (n, before, now, now - before) for at, (n, before, now) in days.items()}


def test_large_batches_are_dealt_over_many_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(spreading, "SMALL_TABLE_ROWS", 10)
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 50)
    rows = [(i, 1, FIRST, "paid", Decimal(2), None, None) for i in range(200)]
    spark.createDataFrame(rows + rows, SCHEMA).write.parquet(f"{scratch_dir}/source")
    source = spark.readStream.schema(SCHEMA).parquet(f"{scratch_dir}/source")
    sink = f"{scratch_dir}/sink"
    invoice_versions.stream_invoice_edits(spark, source, sink, f"{scratch_dir}/checkpoint").awaitTermination()
    # Each task writes one file for the month.
    assert len(list(Path(sink, "versions").rglob("*.parquet"))) > 4
    assert [tuple(day) for day in invoice_versions.current_days(spark, sink).collect()] == [(FIRST.date(), 200, 400, 400, 0)]
