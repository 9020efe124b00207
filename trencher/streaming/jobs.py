"""Structured Streaming forms of the time-driven jobs.

* :func:`stream_no_shows` keeps a log of booking changes and emits a
  cancellation once event time passes the start plus the grace period,
  exactly once per booking.
* :func:`stream_daily_revenue` keeps paid revenue per issue date in a
  streaming aggregate and upserts the touched days into a versioned sink.
* :func:`stream_table_status` merges booking changes into a versioned
  latest-booking table and recomputes the live floor status per batch.

Each equals its batch twin on the same finite input.  Progress and state
live in the checkpoint folder, and every sink write is keyed by the batch
id, so a restarted query neither loses nor duplicates rows.

Timestamps are wall-clock ``timestamp_ntz`` throughout, free of the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trencher.functions import expressions as X
from trencher.operators import changes, occupancy
from trencher.sources import schemas
from trencher.sources.tables import load_table, new_output_folder, path_status, shared_folder, table_path

NO_SHOW_GRACE = dt.timedelta(minutes=10)
# How far booking changes may arrive out of event-time order and still count.
ARRIVAL_DELAY = dt.timedelta(days=1)
EPOCH_COLUMN = "batch_id"


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one table's files; new files under the data-set folder arrive as new rows.

    A table stored as a folder is streamed as that folder.  A table stored as
    one ``<name>.parquet`` file next to other tables is streamed from the
    data-set folder with a file-name filter, which also picks up later files
    named ``<name>*.parquet`` dropped beside it.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if path_status(spark, path) == "file":
        return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(root)
    return reader.parquet(path)


# No-shows -------------------------------------------------------------------

NO_SHOW_OUTPUT = "booking_id long, table_id long, starts_at timestamp_ntz, expire_at timestamp_ntz"
NO_SHOW_CHANGES = "booking_id long, table_id long, status string, starts_at timestamp_ntz, updated_at timestamp_ntz"


def due_no_shows(changes_log: DataFrame, now: dt.datetime, grace: dt.timedelta = NO_SHOW_GRACE) -> DataFrame:
    """Bookings of ``changes_log`` whose latest state is pending with ``grace`` after their start over at ``now``.

    Of states with the same ``updated_at`` the one from the later batch counts.  Only bookings
    that were due in some state are compared with their other states.
    """
    expire_at = F.col("starts_at") + F.lit(grace)
    due = (F.col("status") == "pending") & (expire_at < X.ts(now))
    candidates = changes_log.filter(due).select("booking_id").distinct()
    latest = F.max_by(F.struct("table_id", "status", "starts_at"), F.struct("updated_at", EPOCH_COLUMN))
    states = changes_log.join(candidates, "booking_id", "left_semi").groupBy("booking_id").agg(latest.alias("_latest"))
    return states.select("booking_id", "_latest.*").filter(due).select(
        "booking_id", "table_id", "starts_at", expire_at.alias("expire_at")
    )


def stream_no_shows(
    spark: SparkSession,
    source: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    delay: dt.timedelta = ARRIVAL_DELAY,
    grace: dt.timedelta = NO_SHOW_GRACE,
):
    """Start the stream that cancels bookings still pending ``grace`` after their start, each once.

    Each row of ``source`` is the latest state of its booking as of ``updated_at``.
    Rows with a NULL booking id are clock ticks: they alone move time forward, so no
    booking row comes too late.  Time trails the newest tick by ``delay``.

    Batches are appended to a log of changes in the checkpoint folder, and the
    bookings that are due are found with joins over that log.  A batch that is run again
    replaces its own part of the log and of the Parquet sink.
    """
    log = f"{checkpoint.rstrip('/')}/changes"
    shared_folder(spark)

    def cancel(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.select("booking_id", "table_id", "status", "starts_at", "updated_at"), log, batch_id)
        spark.catalog.refreshByPath(log)
        stored = spark.read.schema(f"{NO_SHOW_CHANGES}, {EPOCH_COLUMN} long").parquet(log)
        tick = stored.filter(F.col("booking_id").isNull()).agg(F.max("updated_at")).first()[0]
        if tick is None:
            return
        found = due_no_shows(stored.filter(F.col("booking_id").isNotNull()), tick - delay, grace)
        if path_status(spark, sink) is not None:
            emitted = spark.read.schema(f"{NO_SHOW_OUTPUT}, {EPOCH_COLUMN} long").parquet(sink)
            found = found.join(emitted.filter(F.col(EPOCH_COLUMN) < batch_id), "booking_id", "left_anti")
        write_version(found, sink, batch_id)
        spark.catalog.refreshByPath(sink)

    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(cancel)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def clock_tick(spark: SparkSession, at) -> DataFrame:
    """A bookings-shaped row with no booking that moves event time to ``at``."""
    row = dict.fromkeys(schemas.BOOKINGS.fieldNames())
    row["updated_at"] = X.as_datetime(at)
    return spark.createDataFrame([tuple(row[f] for f in schemas.BOOKINGS.fieldNames())], schemas.BOOKINGS)


# Versioned sinks --------------------------------------------------------------


def write_version(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write ``df`` as version ``batch_id`` of a sink, replacing only that version.

    A batch re-run after a failure rewrites its own version with the same
    rows, so the sink stays exactly-once.
    """
    (
        df.withColumn(EPOCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EPOCH_COLUMN)
        .parquet(sink)
    )


def latest_version(spark: SparkSession, sink: str, schema, below: int | None = None) -> DataFrame | None:
    """The newest version of a versioned sink, or None before the first batch.

    With ``below``, only versions before that one count, as a batch that is run again must not read its own.
    """
    if path_status(spark, sink) is None:
        return None
    versioned = T.StructType([*schema.fields, T.StructField(EPOCH_COLUMN, T.LongType())])
    all_versions = spark.read.schema(versioned).parquet(sink)
    if below is not None:
        all_versions = all_versions.filter(F.col(EPOCH_COLUMN) < below)
    newest = all_versions.agg(F.max(EPOCH_COLUMN)).first()[0]
    if newest is None:
        return None
    return all_versions.filter(F.col(EPOCH_COLUMN) == newest).drop(EPOCH_COLUMN)


# Daily revenue ------------------------------------------------------------------

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("invoice_count", T.LongType()),
        T.StructField("revenue", T.DecimalType(38, 2)),
    ]
)


def daily_revenue_updates(invoices: DataFrame) -> DataFrame:
    """Streaming paid revenue per issue date, emitting each touched day's new totals.

    The state is one row per calendar date, bounded by the calendar however
    many invoices arrive, so it needs no watermark and rows arriving any
    number of days late are still counted.
    """
    return (
        invoices.filter(F.col("payment_status") == X.PAID)
        .groupBy(F.to_date("issued_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("invoice_count"), F.sum(X.net()).cast("decimal(38,2)").alias("revenue"))
    )


def stream_daily_revenue(
    spark: SparkSession, source: DataFrame, sink: str, checkpoint: str, available_now: bool = True
):
    """Start the daily revenue stream, upserting changed days into a versioned sink."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        current = latest_version(spark, sink, DAILY_SCHEMA)
        if current is None:
            merged = batch
        else:
            merged = current.join(batch.select("day"), "day", "left_anti").unionByName(batch)
        write_version(merged, sink, batch_id)

    writer = (
        daily_revenue_updates(source)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


ISSUE_MONTH = X.month_column("issued_at")
INVOICE_COLUMNS = ["invoice_id", "order_id", "gross", "discount", "surcharge", "payment_status", "issued_at"]


def stream_daily_revenue_with_edits(
    spark: SparkSession, source: DataFrame, sink: str, checkpoint: str, available_now: bool = True
):
    """Daily paid revenue over a stream that may carry new versions of invoices.

    Each batch merges its rows into a latest-invoice table partitioned by
    issue month (a row from a later batch replaces the stored one; copies
    within a batch collapse to one), then recomputes only the days the batch
    touched, including the old day of an invoice whose issue time moved, and
    upserts them into the versioned daily table.
    """
    latest_sink, daily_sink = f"{sink}/latest_invoices", f"{sink}/daily_revenue"
    schema = T.StructType(
        [*[schemas.INVOICES[c] for c in INVOICE_COLUMNS], T.StructField("_batch", T.LongType()),
         T.StructField(ISSUE_MONTH, T.DateType())]
    )
    shared_folder(spark)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = changes.dedupe_by_key(batch.select(*INVOICE_COLUMNS), "invoice_id").withColumns(
            {"_batch": F.lit(batch_id).cast("long"), ISSUE_MONTH: F.trunc(F.to_date("issued_at"), "month")}
        )
        current = read_months(spark, schema, "invoice_id", latest_sink)
        before = current.join(rows.select("invoice_id"), "invoice_id", "left_semi")
        # Read everything needed from the stored table before it is rewritten:
        # the touched days and months are a few calendar values.
        days = [
            r[0]
            for r in rows.select(F.to_date("issued_at").alias("day"))
            .union(before.select(F.to_date("issued_at").alias("day")))
            .distinct()
            .collect()
        ]
        months = sorted({d.replace(day=1) for d in days if d is not None})
        scope = current.filter(F.col(ISSUE_MONTH).isin(months)) if months else current.limit(0)
        merged = changes.merge_latest(scope, rows, "invoice_id", "_batch").drop("is_new").checkpoint(eager=True)
        write_months(merged, months, ISSUE_MONTH, latest_sink)
        latest = read_months(spark, schema, "invoice_id", latest_sink)
        touched_days = spark.createDataFrame([(d,) for d in days], "day date")
        fresh = (
            latest.filter(F.to_date("issued_at").isin(days) & (F.col("payment_status") == X.PAID))
            .groupBy(F.to_date("issued_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("invoice_count"), F.sum(X.net()).cast("decimal(38,2)").alias("revenue"))
        )
        previous = latest_version(spark, daily_sink, DAILY_SCHEMA)
        kept = previous.join(touched_days, "day", "left_anti") if previous is not None else None
        out = fresh if kept is None else kept.unionByName(fresh)
        write_version(out.checkpoint(eager=True), daily_sink, batch_id)

    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Live table status ------------------------------------------------------------

LATEST_COLUMNS = ["booking_id", "table_id", "status", "starts_at", "updated_at"]
START_MONTH = X.month_column("starts_at")


def _latest_schema() -> T.StructType:
    return T.StructType([schemas.BOOKINGS[c] for c in LATEST_COLUMNS])


def write_months(rows: DataFrame, months: list, month_column: str, sink: str) -> None:
    """Replace the partitions of ``months`` by ``rows``.

    A month that has lost its last row would keep its old files, so it gets one
    row of nulls, which :func:`read_months` leaves out.
    """
    left = {row[0] for row in rows.select(month_column).distinct().collect()}
    marks = rows.sparkSession.createDataFrame([(month,) for month in months if month not in left], f"{month_column} date")
    (
        rows.unionByName(marks, allowMissingColumns=True)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(month_column)
        .parquet(sink)
    )
    # Later reads in this session must list the rewritten folders afresh.
    rows.sparkSession.catalog.refreshByPath(sink)


def read_months(spark: SparkSession, schema: T.StructType, key: str, sink: str) -> DataFrame:
    """The table written by :func:`write_months`, empty before the first write."""
    if path_status(spark, sink) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink).where(F.col(key).isNotNull())


def merge_booking_batch(spark: SparkSession, batch: DataFrame, latest_sink: str) -> None:
    """Merge a batch of booking rows into the latest-booking table, month by month.

    The table is partitioned by start month.  Only the months the batch
    touches are rewritten: the months of the new rows and the months where
    the changed bookings sat before (a booking whose start moved leaves its
    old month).  The merge is idempotent per booking, so re-running a batch
    after a failure converges to the same table.
    """
    rows = batch.select(*LATEST_COLUMNS).withColumn(START_MONTH, F.trunc(F.to_date("starts_at"), "month"))
    schema = T.StructType([*_latest_schema().fields, T.StructField(START_MONTH, T.DateType())])
    current = read_months(spark, schema, "booking_id", latest_sink)
    before = current.join(rows.select("booking_id"), "booking_id", "left_semi").select(START_MONTH)
    months = [r[0] for r in rows.select(START_MONTH).union(before).distinct().collect()]
    current = current.filter(F.col(START_MONTH).isin(months)) if months else current.limit(0)
    merged = changes.merge_latest(current, rows, "booking_id", "updated_at").drop("is_new")
    # Materialise before writing: the rewrite replaces folders this plan reads.
    write_months(merged.checkpoint(eager=True), months, START_MONTH, latest_sink)


def stream_table_status(
    spark: SparkSession,
    source: DataFrame,
    dining_tables: DataFrame,
    at,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start the live-status stream.

    Each batch merges its booking rows into the month-partitioned
    latest-booking table, then recomputes every table's live status at
    ``at`` from the months around ``at`` only, written as a new version of
    the status table.
    """
    latest_sink, status_sink = f"{sink}/latest_bookings", f"{sink}/table_status"
    schema = T.StructType([*_latest_schema().fields, T.StructField(START_MONTH, T.DateType())])
    shared_folder(spark)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_booking_batch(spark, batch, latest_sink)
        latest = read_months(spark, schema, "booking_id", latest_sink)
        status = occupancy.live_table_status(dining_tables, latest, at).select("table_id", "live_status")
        write_version(status, status_sink, batch_id)

    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Runs over a data set ------------------------------------------------------------


def run_no_shows(spark: SparkSession, root: str, as_of, out: str | None = None) -> DataFrame:
    """Read the bookings as a stream until event time reaches ``as_of``; return all cancellations.

    A clock tick at ``as_of`` plus the arrival delay is streamed beside the
    bookings, so event time reaches ``as_of`` once the files are read.
    """
    out = out or new_output_folder(spark, "no-show-stream")
    clock = f"{out}/clock"
    clock_tick(spark, X.as_datetime(as_of) + ARRIVAL_DELAY).write.mode("errorifexists").parquet(clock)
    source = read_stream(spark, root, "bookings").unionByName(
        spark.readStream.schema(schemas.BOOKINGS).parquet(clock)
    )
    stream_no_shows(spark, source, f"{out}/cancellations", f"{out}/checkpoint").awaitTermination()
    return spark.read.schema(NO_SHOW_OUTPUT).parquet(f"{out}/cancellations").drop(EPOCH_COLUMN)


def run_daily_revenue(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read the invoices as a stream and return the final daily revenue table."""
    out = out or new_output_folder(spark, "daily-revenue-stream")
    source = read_stream(spark, root, "invoices")
    stream_daily_revenue(spark, source, f"{out}/daily_revenue", f"{out}/checkpoint").awaitTermination()
    return latest_version(spark, f"{out}/daily_revenue", DAILY_SCHEMA)


def run_table_status(spark: SparkSession, root: str, at, out: str | None = None) -> DataFrame:
    """Read the bookings as a stream and return every table's live status at ``at``."""
    out = out or new_output_folder(spark, "table-status-stream")
    tables = load_table(spark, root, "dining_tables")
    source = read_stream(spark, root, "bookings")
    stream_table_status(spark, source, tables, at, f"{out}/sink", f"{out}/checkpoint").awaitTermination()
    status_schema = T.StructType([T.StructField("table_id", T.LongType()), T.StructField("live_status", T.StringType())])
    return latest_version(spark, f"{out}/sink/table_status", status_schema)


# Reference SQL (DuckDB, tables registered as views): the final tables equal
# their batch twins at the default times.
STREAM_NO_SHOWS_SQL = """
SELECT booking_id, table_id, starts_at, starts_at + INTERVAL 10 MINUTE AS expire_at
FROM bookings
WHERE status = 'pending' AND starts_at + INTERVAL 10 MINUTE < TIMESTAMP '2026-07-01 00:00:00'
"""

STREAM_DAILY_REVENUE_SQL = """
SELECT CAST(issued_at AS DATE) AS day, count(*) AS invoice_count,
       CAST(sum(gross - coalesce(discount, 0) + coalesce(surcharge, 0)) AS DECIMAL(38,2)) AS revenue
FROM invoices WHERE payment_status = 'paid'
GROUP BY 1
"""

STREAM_TABLE_STATUS_SQL = """
SELECT t.table_id,
       CASE WHEN t.status IN ('locked', 'maintenance') THEN t.status
            WHEN EXISTS (SELECT 1 FROM bookings b WHERE b.table_id = t.table_id AND b.status = 'confirmed'
                           AND b.starts_at - INTERVAL 30 MINUTE <= TIMESTAMP '2026-07-01 19:00:00'
                           AND TIMESTAMP '2026-07-01 19:00:00' < b.starts_at + INTERVAL 2 HOUR) THEN 'occupied'
            WHEN EXISTS (SELECT 1 FROM bookings b WHERE b.table_id = t.table_id AND b.status = 'pending'
                           AND b.starts_at - INTERVAL 30 MINUTE <= TIMESTAMP '2026-07-01 19:00:00'
                           AND TIMESTAMP '2026-07-01 19:00:00' < b.starts_at + INTERVAL 2 HOUR) THEN 'reserved'
            ELSE 'free' END AS live_status
FROM dining_tables t
"""
