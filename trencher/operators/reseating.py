"""Double bookings resolved by moving the later ones to free tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trencher.functions import expressions as X
from trencher.operators.intervals import epoch_micros
from trencher.operators.lifecycle import first_come
from trencher.sources.tables import shared_folder


def resolve_double_bookings(bookings: DataFrame, dining_tables: DataFrame, since: dt.datetime, slot: dt.timedelta = X.SLOT) -> DataFrame:
    """Each waiting booking from ``since`` on with the table it keeps, moves to, or null if no table is left.

    Bookings are served in the order in which they were made.  First each keeps its
    table unless an earlier one has it at that time.  Then the others get the smallest
    free table of their area that seats them.

    Bookings of an area that are less than a slot apart chain together, and each chain is
    settled on its own.  Of bookings alike in area, start and party, no more can
    move than the area has tables, so the calendar and the tables bound a chain however many bookings compete.
    """
    shared_folder(bookings.sparkSession)
    coming = bookings.filter(F.col("status").isin(*X.WAITING_BOOKING) & (F.col("starts_at") >= X.ts(since))).select(
        "booking_id", "table_id", "party_size", "starts_at", F.struct("created_at", "booking_id").alias("seq")
    )
    keeps = first_come(coming, slot).select("seq.booking_id", F.lit(True).alias("_keeps"))
    seated = (
        coming.join(keeps, "booking_id", "left")
        .join(dining_tables.select("table_id", "area_id"), "table_id", "left")
        .withColumns({"_keeps": F.col("_keeps").isNotNull(), "_start": epoch_micros("starts_at")})
        .checkpoint()
    )
    open_tables = (
        dining_tables.filter(~F.coalesce(F.col("status").isin(*X.BLOCKED_TABLE), F.lit(False)))
        .groupBy("area_id")
        .agg(F.array_sort(F.collect_list(F.struct("seats", "table_id"))).alias("_tables"))
    )
    most = open_tables.agg(F.max(F.size("_tables"))).first()[0] or 0
    alike = Window.partitionBy("area_id", "starts_at", "party_size").orderBy("seq")
    hopeful = seated.filter("NOT _keeps AND area_id IS NOT NULL").withColumn("_turn", F.row_number().over(alike)).filter(F.col("_turn") <= most)
    moved = _settle(seated.filter("_keeps AND area_id IS NOT NULL"), hopeful.drop("_turn"), open_tables, slot)
    result = F.when(F.col("_keeps"), "kept").when(F.col("_moved_to").isNotNull(), "moved").otherwise("unplaced")
    return seated.join(moved, "booking_id", "left").select(
        "booking_id", F.col("table_id").alias("old_table_id"),
        F.when(F.col("_keeps"), F.col("table_id")).otherwise(F.col("_moved_to")).alias("new_table_id"), result.alias("result"),
    )


def _settle(keeping: DataFrame, waiting: DataFrame, open_tables: DataFrame, slot: dt.timedelta) -> DataFrame:
    """``booking_id`` and ``_moved_to`` of the ``waiting`` bookings that find a table beside those ``keeping`` theirs."""
    width = F.lit(slot // dt.timedelta(microseconds=1))
    held = F.struct("table_id", "_start", F.lit(None).cast("bigint").alias("booking_id"))
    asked = F.struct("seq", "_start", "party_size")
    in_time = Window.partitionBy("area_id").orderBy("_start")
    apart = F.col("_start") - F.lag("_start").over(in_time) >= width
    chains = (
        keeping.unionByName(waiting)
        .groupBy("area_id", "_start")
        .agg(F.collect_list(F.when(F.col("_keeps"), held)).alias("_held"), F.collect_list(F.when(~F.col("_keeps"), asked)).alias("_asked"))
        .withColumn("_chain", F.count_if(apart).over(in_time))
        .groupBy("area_id", "_chain")
        .agg(F.flatten(F.collect_list("_held")).alias("_held"), F.array_sort(F.flatten(F.collect_list("_asked"))).alias("_asked"))
        .filter(F.size("_asked") > 0)
        .join(open_tables, "area_id")
    )

    def seat(held: Column, guest: Column) -> Column:
        def free(table: Column) -> Column:
            taken = F.exists(held, lambda h: (h["table_id"] == table["table_id"]) & (F.abs(h["_start"] - guest["_start"]) < width))
            return (table["seats"] >= guest["party_size"]) & ~taken

        best = F.slice(F.filter("_tables", free), 1, 1)
        return F.concat(held, F.transform(best, lambda table: F.struct(
            table["table_id"].alias("table_id"), guest["_start"].alias("_start"), guest["seq"]["booking_id"].alias("booking_id")
        )))

    settled = chains.select(F.explode(F.aggregate("_asked", F.col("_held"), seat)).alias("_held"))
    return settled.filter("_held.booking_id IS NOT NULL").select("_held.booking_id", F.col("_held.table_id").alias("_moved_to"))


def moved_bookings(bookings: DataFrame, resolved: DataFrame) -> DataFrame:
    """``bookings`` with the new tables of ``resolved``; those that found none stay as they are."""
    moves = resolved.filter("result = 'moved'").select("booking_id", "new_table_id")
    return bookings.join(moves, "booking_id", "left").withColumn("table_id", F.coalesce("new_table_id", "table_id")).select(*bookings.columns)
