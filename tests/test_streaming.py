"""Streams equal their batch twins, including across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from trencher.operators import lifecycle, occupancy, revenue
from trencher.sources import schemas
from trencher.sources.tables import load_table
from trencher.streaming import jobs as streams

AS_OF = dt.datetime(2026, 7, 1)
AT = dt.datetime(2026, 7, 1, 19)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_revenue_stream_equals_batch(spark, sf01, scratch_dir):
    got = streams.run_daily_revenue(spark, sf01, out=scratch_dir)
    want = revenue.paid_revenue_by_issue_date(load_table(spark, sf01, "invoices"))
    assert rows(got) == rows(want.select("day", "invoice_count", "revenue"))


def test_no_show_stream_equals_sweep(spark, sf01, scratch_dir):
    got = streams.run_no_shows(spark, sf01, AS_OF, out=scratch_dir)
    swept = lifecycle.expire_no_shows(load_table(spark, sf01, "bookings"), AS_OF)
    want = load_table(spark, sf01, "bookings").join(swept.filter("expired").select("booking_id"), "booking_id")
    want = want.select("booking_id", "table_id", "starts_at", (F.col("starts_at") + F.expr("INTERVAL 10 MINUTES")).alias("expire_at"))
    assert got.count() == got.select("booking_id").distinct().count()
    assert rows(got) == rows(want)


def test_table_status_stream_equals_batch(spark, sf01, scratch_dir):
    got = streams.run_table_status(spark, sf01, AT, out=scratch_dir)
    want = occupancy.live_table_status(*[load_table(spark, sf01, n) for n in ("dining_tables", "bookings")], AT)
    assert rows(got) == rows(want.select("table_id", "live_status"))


def _chunked_copy(spark, src_root, name, dst_root, chunks, first, by=None):
    """Deliver the first ``first`` of ``chunks`` files of a table into ``dst_root``.

    With ``by``, files follow that column's order (a feed arriving in time
    order); otherwise rows are dealt round-robin, so every file spans the
    whole table.
    """
    df = load_table(spark, src_root, name)
    if by:
        chunk = F.least(F.floor(F.percent_rank().over(Window.orderBy(by, "_row")) * chunks), F.lit(chunks - 1))
        df = df.withColumn("_row", F.monotonically_increasing_id()).withColumn("_chunk", chunk)
    else:
        df = df.withColumn("_chunk", F.monotonically_increasing_id() % chunks)
    df = df.drop("_row")
    folder = os.path.join(dst_root, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    staged = os.path.join(dst_root, "_staged", name)
    if not os.path.exists(staged):
        df.write.partitionBy("_chunk").parquet(staged)
    for c in range(first):
        part_dir = os.path.join(staged, f"_chunk={c}")
        for f in os.listdir(part_dir):
            if f.endswith(".parquet"):
                target = os.path.join(folder, f"chunk{c}-{f}")
                if not os.path.exists(target):
                    shutil.copy(os.path.join(part_dir, f), target)


def test_daily_revenue_survives_restart(spark, sf01, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    sink, ck = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ck")
    _chunked_copy(spark, sf01, "invoices", src, 4, 2)
    streams.stream_daily_revenue(spark, streams.read_stream(spark, src, "invoices"), sink, ck).awaitTermination()
    partial = streams.latest_version(spark, sink, streams.DAILY_SCHEMA).count()
    _chunked_copy(spark, sf01, "invoices", src, 4, 4)
    streams.stream_daily_revenue(spark, streams.read_stream(spark, src, "invoices"), sink, ck).awaitTermination()
    streams.stream_daily_revenue(spark, streams.read_stream(spark, src, "invoices"), sink, ck).awaitTermination()
    got = streams.latest_version(spark, sink, streams.DAILY_SCHEMA)
    want = revenue.paid_revenue_by_issue_date(load_table(spark, sf01, "invoices"))
    assert partial > 0 and rows(got) == rows(want.select("day", "invoice_count", "revenue"))


def test_no_shows_survive_restart_without_duplicates(spark, sf01, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    sink, ck = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ck")
    clock = os.path.join(scratch_dir, "clock")
    os.makedirs(clock)

    def source():
        return streams.read_stream(spark, src, "bookings").unionByName(
            spark.readStream.schema(schemas.BOOKINGS).option("recursiveFileLookup", "true").parquet(clock)
        )

    _chunked_copy(spark, sf01, "bookings", src, 3, 1, by="updated_at")
    streams.stream_no_shows(spark, source(), sink, ck).awaitTermination()
    _chunked_copy(spark, sf01, "bookings", src, 3, 3, by="updated_at")
    streams.clock_tick(spark, AS_OF + streams.ARRIVAL_DELAY).write.parquet(os.path.join(clock, "t2"))
    streams.stream_no_shows(spark, source(), sink, ck).awaitTermination()
    streams.stream_no_shows(spark, source(), sink, ck).awaitTermination()
    got = spark.read.parquet(sink)
    swept = lifecycle.expire_no_shows(load_table(spark, sf01, "bookings"), AS_OF)
    assert got.count() == got.select("booking_id").distinct().count()
    assert sorted(r.booking_id for r in got.collect()) == sorted(
        r.booking_id for r in swept.filter("expired").collect()
    )


def test_streams_match_reference_sql(spark, odd, scratch_dir):
    from tests.oracle import assert_matches
    from trencher.plans import jobs

    assert_matches(jobs.stream_no_shows(spark, odd, out=os.path.join(scratch_dir, "a")), streams.STREAM_NO_SHOWS_SQL, odd)
    assert_matches(jobs.stream_daily_revenue(spark, odd, out=os.path.join(scratch_dir, "b")), streams.STREAM_DAILY_REVENUE_SQL, odd)
    assert_matches(jobs.stream_table_status(spark, odd, out=os.path.join(scratch_dir, "c")), streams.STREAM_TABLE_STATUS_SQL, odd)


def test_table_status_stream_follows_moved_bookings(spark, sf01, scratch_dir):
    from trencher.operators import changes

    bookings = load_table(spark, sf01, "bookings")
    tables = load_table(spark, sf01, "dining_tables")
    src = os.path.join(scratch_dir, "src", "bookings.parquet")
    bookings.write.parquet(os.path.join(src, "a"))
    # Later changes: every tenth booking moves to the evening of AT, pending, one hour later.
    moved = bookings.filter(F.col("booking_id") % 10 == 0).withColumns({
        "starts_at": F.lit("2026-07-01 19:15:00").cast("timestamp_ntz"),
        "status": F.lit("pending"),
        "updated_at": F.col("updated_at") + F.expr("INTERVAL 1 HOUR"),
    })
    sink, ck = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ck")

    def run():
        source = spark.readStream.schema(schemas.BOOKINGS).option("recursiveFileLookup", "true").parquet(src)
        streams.stream_table_status(spark, source, tables, AT, sink, ck).awaitTermination()

    run()
    moved.write.parquet(os.path.join(src, "b"))
    run()
    run()
    latest = spark.read.parquet(os.path.join(sink, "latest_bookings"))
    assert latest.count() == latest.select("booking_id").distinct().count() == bookings.count()
    got = streams.latest_version(spark, os.path.join(sink, "table_status"),
                                 spark.createDataFrame([], "table_id long, live_status string").schema)
    merged = changes.merge_latest(bookings, moved, "booking_id", "updated_at").drop("is_new")
    want = occupancy.live_table_status(tables, merged, AT).select("table_id", "live_status")
    assert rows(got) == rows(want)


def test_daily_revenue_stream_follows_invoice_edits(spark, sf01, scratch_dir):
    invoices = load_table(spark, sf01, "invoices")
    src = os.path.join(scratch_dir, "src", "invoices.parquet")
    invoices.write.parquet(os.path.join(src, "a"))
    # Later versions: every seventh invoice flips between paid and unpaid, every eleventh moves a day later.
    edits = invoices.filter((F.col("invoice_id") % 7 == 0) | (F.col("invoice_id") % 11 == 0)).withColumns({
        "payment_status": F.when(F.col("invoice_id") % 7 != 0, F.col("payment_status"))
        .when(F.col("payment_status") == "paid", F.lit("unpaid")).otherwise(F.lit("paid")),
        "issued_at": F.when(F.col("invoice_id") % 11 == 0, F.col("issued_at") + F.expr("INTERVAL 1 DAY"))
        .otherwise(F.col("issued_at")),
    })
    sink, ck = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ck")

    def run():
        source = spark.readStream.schema(schemas.INVOICES).option("recursiveFileLookup", "true").parquet(src)
        streams.stream_daily_revenue_with_edits(spark, source, sink, ck).awaitTermination()

    run()
    edits.write.parquet(os.path.join(src, "b"))
    run()
    run()
    got = streams.latest_version(spark, os.path.join(sink, "daily_revenue"), streams.DAILY_SCHEMA)
    final = invoices.join(edits.select("invoice_id"), "invoice_id", "left_anti").unionByName(edits)
    want = revenue.paid_revenue_by_issue_date(final)
    assert rows(got) == rows(want.select("day", "invoice_count", "revenue"))


def test_no_show_stream_counts_rows_that_arrive_late(spark, scratch_dir, sf01):
    bookings = load_table(spark, sf01, "bookings")
    src, sink, clock = (os.path.join(scratch_dir, name) for name in ("src", "sink", "clock"))
    newest_first = bookings.orderBy(F.desc("updated_at")).repartitionByRange(4, F.desc("updated_at"))
    newest_first.write.parquet(src)
    streams.clock_tick(spark, AS_OF + streams.ARRIVAL_DELAY).write.parquet(clock)

    source = spark.readStream.schema(schemas.BOOKINGS).option("maxFilesPerTrigger", 1).parquet("file://" + src)
    ticks = spark.readStream.schema(schemas.BOOKINGS).parquet(clock)
    streams.stream_no_shows(spark, source.unionByName(ticks), sink, os.path.join(scratch_dir, "ck")).awaitTermination()
    swept = lifecycle.expire_no_shows(bookings, AS_OF).filter("expired")
    assert rows(spark.read.parquet(sink).select("booking_id")) == rows(swept.select("booking_id"))


def test_due_no_shows_follow_the_latest_state_of_each_booking(spark):
    start = AS_OF - dt.timedelta(minutes=10)
    early, late = start - dt.timedelta(days=2), start - dt.timedelta(days=1)
    moment = dt.timedelta(microseconds=1)
    log = [
        (1, 5, "pending", start - moment, early, 0),
        (2, 5, "pending", start, early, 0),
        (3, 5, "pending", early, early, 0), (3, 5, "confirmed", early, late, 0),
        (4, 5, "confirmed", early, early, 1), (4, None, "pending", early, late, 0),
        (5, 5, "pending", early, early, 0), (5, 5, "pending", AS_OF, late, 1),
        (6, 5, "confirmed", early, early, 0), (6, 5, "pending", early, early, 1),
    ]
    due = streams.due_no_shows(spark.createDataFrame(log, f"{streams.NO_SHOW_CHANGES}, {streams.EPOCH_COLUMN} long"), AS_OF)
    grace = streams.NO_SHOW_GRACE
    assert sorted(due.collect()) == [(1, 5, start - moment, AS_OF - moment), (4, None, early, early + grace), (6, 5, early, early + grace)]


def test_emptied_month_leaves_no_row_behind(spark, scratch_dir):
    sink = "file://" + os.path.join(scratch_dir, "latest")
    schema = "booking_id long, table_id long, status string, starts_at timestamp_ntz, updated_at timestamp_ntz"
    for month in (7, 8):
        at = dt.datetime(2026, month, 3, 19)
        streams.merge_booking_batch(spark, spark.createDataFrame([(1, 1, "pending", at, at)], schema), sink)
    left = spark.read.parquet(sink).where("booking_id IS NOT NULL").collect()
    assert [row.starts_at.month for row in left] == [8]
