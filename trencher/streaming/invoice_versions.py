"""Daily revenue over a stream of invoice versions, with the correction that later edits brought.

Versions may arrive repeatedly and in any order.  Each batch is appended to a log
that is stored by issue month; nothing in it is ever rewritten.  Only the days that
the batch touches are then computed anew from the log, so a day's figures depend
on the versions that have arrived and not on their order.

A batch that is run again after a failure replaces its own part of the log and its
own version of the daily table.  An invoice keeps its issue time in all versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trencher.functions import expressions as X
from trencher.operators.spreading import spread_by_key
from trencher.sources.tables import shared_folder
from trencher.streaming.jobs import EPOCH_COLUMN, latest_version, write_version

VERSIONS = "invoice_id long, version int, day date, paid decimal(38,2)"
DAILY = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("invoice_count", T.LongType()),
    *[T.StructField(name, T.DecimalType(38, 2)) for name in ("delivered_revenue", "revenue", "correction")],
])
MONTH = "month"


def daily_corrections(versions: DataFrame) -> DataFrame:
    """Per day of ``versions`` (see ``VERSIONS``) its paid invoices and revenue, as first delivered and as they are now.

    ``paid`` is null for a version that is not paid.
    """
    latest = versions.groupBy("day", "invoice_id").agg(
        F.max_by("paid", "version").alias("latest"), F.max(F.when(F.col("version") == 1, F.col("paid"))).alias("delivered")
    )
    total = {name: F.coalesce(F.sum(column), F.lit(0)).cast("decimal(38,2)") for name, column in (("delivered_revenue", "delivered"), ("revenue", "latest"))}
    days = latest.groupBy("day").agg(F.count("latest").alias("invoice_count"), *[column.alias(name) for name, column in total.items()])
    return days.withColumn("correction", (F.col("revenue") - F.col("delivered_revenue")).cast("decimal(38,2)"))


def stream_invoice_edits(spark: SparkSession, source: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Start the stream over ``source``, invoices with a ``version``; the newest table is ``daily_revenue`` below ``sink``."""
    log, daily = f"{sink}/versions", f"{sink}/daily_revenue"
    shared_folder(spark)

    def apply(batch: DataFrame, batch_id: int) -> None:
        day = F.to_date("issued_at")
        paid = F.when(F.col("payment_status") == X.PAID, X.net()).cast("decimal(38,2)")
        rows = batch.select("invoice_id", "version", day.alias("day"), paid.alias("paid"), F.trunc(day, "month").alias(MONTH))
        rows = spread_by_key(rows, "invoice_id", least=1).distinct()
        rows.withColumn(EPOCH_COLUMN, F.lit(batch_id).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(EPOCH_COLUMN, MONTH).parquet(log)
        spark.catalog.refreshByPath(log)
        stored = spark.read.schema(f"{VERSIONS}, {EPOCH_COLUMN} long, {MONTH} date").parquet(log)
        touched = stored.filter(F.col(EPOCH_COLUMN) == batch_id).select("day", MONTH).distinct()
        # A few calendar values, which prune the log's folders.
        months: list[dt.date] = [row[0] for row in touched.select(MONTH).distinct().collect()]
        again = stored.filter(F.col(MONTH).isin(months)).join(F.broadcast(touched.select("day")), "day", "left_semi")
        fresh = daily_corrections(spread_by_key(again, "invoice_id"))
        before = latest_version(spark, daily, DAILY, below=batch_id)
        kept = fresh if before is None else before.join(touched, "day", "left_anti").unionByName(fresh)
        write_version(kept, daily, batch_id)

    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_days(spark: SparkSession, sink: str) -> DataFrame:
    """The newest daily table that :func:`stream_invoice_edits` has written below ``sink``; empty before the first batch."""
    days = latest_version(spark, f"{sink}/daily_revenue", DAILY)
    return spark.createDataFrame([], DAILY) if days is None else days
