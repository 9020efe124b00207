"""Staff commands that set the status of dining tables, applied in order.

A command rests on a version of its table: one that it names, or the one its
device last saw there.  It is refused if the table has changed since.  So each
decision depends on the ones before it, and the commands of a table are folded
in ``seq`` order with two values: how many were accepted and which was the last.

A device that sends two commands in a row has seen everything, whatever came
before.  At such commands the fold is cut into stretches that are decided
apart, which spreads the commands of a busy table over many tasks.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trencher.functions import expressions as X
from trencher.operators.intervals import _micros, epoch_micros, range_join
from trencher.operators.lifecycle import _apply_to_bookings, _conform
from trencher.sources import schemas


class TableCommandResult(NamedTuple):
    report: DataFrame
    dining_tables: DataFrame
    bookings: DataFrame
    audit: DataFrame


def accepted_commands(commands: DataFrame) -> DataFrame:
    """``seq`` and ``accepted`` of each command (table_id, seq, settable, given, stored, device).

    ``given`` is the version a command names.  Without one, a command with a
    ``device`` rests on what that device last saw, and one without a device on nothing.
    """
    device = Window.partitionBy("table_id", "device").orderBy("seq")
    in_order = Window.partitionBy("table_id").orderBy("seq")
    rows = commands.withColumn("_at", F.row_number().over(in_order))
    rows = rows.withColumn("_seen", F.when(F.col("device").isNull(), F.col("_at")).otherwise(F.coalesce(F.lag("_at").over(device), F.lit(0))))
    # Sure of being up to date, and settable: nothing before it matters, unless versions are named.
    sure = F.col("settable") & (F.col("_seen") >= F.col("_at") - 1)
    named = F.max(F.col("given").isNotNull()).over(Window.partitionBy("table_id"))
    rows = rows.withColumn("_stretch", F.when(named, F.lit(0)).otherwise(F.count_if(sure).over(in_order)))
    entry = F.struct("_at", "seq", "settable", (F.col("given") - F.col("stored")).alias("given"), "_seen")
    stretches = rows.groupBy("table_id", "_stretch").agg(F.array_sort(F.collect_list(entry)).alias("_rows"))

    def step(state, row):
        current = F.coalesce(row["given"] == state["count"], row["_seen"] >= state["last"])
        ok = row["settable"] & current
        return F.struct(
            F.when(ok, row["_at"]).otherwise(state["last"]).alias("last"),
            (state["count"] + ok.cast("int")).alias("count"),
            F.array_append(state["accepted"], ok).alias("accepted"),
        )

    start = F.struct(F.lit(0).alias("last"), F.lit(0).alias("count"), F.array().cast("array<boolean>").alias("accepted"))
    decided = stretches.select(F.arrays_zip(F.col("_rows.seq").alias("seq"), F.aggregate("_rows", start, step)["accepted"].alias("accepted")).alias("_out"))
    return decided.select(F.inline("_out"))


def completed_bookings(frees: DataFrame, bookings: DataFrame, slot: dt.timedelta = X.SLOT, hold: dt.timedelta = X.HOLD_BEFORE) -> DataFrame:
    """``seq`` and ``completed_booking_id``: the booking that each freeing of a table (seq, table_id, at) ends.

    It is the earliest waiting booking that holds the table at that time and that no earlier command has ended.
    Freeings too far apart to meet the same booking are settled independently.
    """
    waiting = bookings.filter(F.col("status").isin(*X.WAITING_BOOKING)).select(
        "table_id", F.col("booking_id").alias("_booking"), F.col("starts_at").alias("_starts")
    )
    held = range_join(frees, waiting, "at", "_starts", -slot, hold, False, True, how="inner")
    choices = held.groupBy("table_id", "seq", "at").agg(F.array_sort(F.collect_list(F.struct("_starts", "_booking"))).alias("_choices"))
    in_time = Window.partitionBy("table_id").orderBy("at", "seq")
    apart = epoch_micros("at") - epoch_micros(F.lag("at").over(in_time)) > _micros(slot + hold)
    groups = choices.withColumn("_group", F.count_if(apart).over(in_time)).groupBy("table_id", "_group").agg(
        F.array_sort(F.collect_list(F.struct("seq", F.col("_choices._booking").alias("choices")))).alias("_rows")
    )
    ended = F.aggregate(
        "_rows",
        F.array().cast("array<bigint>"),
        lambda taken, row: F.array_append(taken, F.get(F.filter(row["choices"], lambda b: ~F.coalesce(F.array_contains(taken, b), F.lit(False))), F.lit(0))),
    )
    return groups.select(F.inline(F.arrays_zip(F.col("_rows.seq").alias("seq"), ended.alias("completed_booking_id"))))


def set_table_status(
    dining_tables: DataFrame,
    bookings: DataFrame,
    commands: DataFrame,
    slot: dt.timedelta = X.SLOT,
    hold: dt.timedelta = X.HOLD_BEFORE,
) -> TableCommandResult:
    """Apply commands (seq, at, table_id, status, version, employee_id and perhaps device) in ``seq`` order.

    Refusals, first match wins: ``unknown_table``, ``stale_version`` (see above) and
    ``bad_status`` (target not free, locked or maintenance).  Accepted commands
    set the status and raise the version.  Freeing a table completes the
    earliest waiting booking that holds it then and stamps its note.  The
    report has one row per command with the table's status and version after it.
    There is one audit row per accepted command.
    """
    stored = dining_tables.select("table_id", F.col("status").alias("_stored"), F.col("version").alias("_version"))
    device = F.col("device") if "device" in commands.columns else F.lit(None).cast("bigint")
    rows = commands.select(
        "seq", "at", "table_id", F.col("status").alias("_target"), F.col("version").alias("_given"), "employee_id", device.alias("device")
    ).join(stored, "table_id", "left")
    settable = F.coalesce(F.col("_target").isin(*X.SETTABLE_TABLE_STATUSES), F.lit(False))
    known = rows.filter(F.col("_stored").isNotNull())
    decided = accepted_commands(known.select(
        "table_id", "seq", settable.alias("settable"), F.col("_given").alias("given"), F.col("_version").alias("stored"), "device"
    ))
    in_order = Window.partitionBy("table_id").orderBy("seq")
    so_far, before = in_order.rowsBetween(Window.unboundedPreceding, 0), in_order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.join(decided, "seq", "left").withColumn("accepted", F.coalesce("accepted", F.lit(False)))
    rows = rows.withColumns({
        "_count": F.count_if("accepted").over(so_far),
        "_status": F.coalesce(F.last(F.when(F.col("accepted"), F.col("_target")), ignorenulls=True).over(so_far), F.col("_stored")),
        "_status_before": F.coalesce(F.last(F.when(F.col("accepted"), F.col("_target")), ignorenulls=True).over(before), F.col("_stored")),
        "_last": F.lead("seq").over(in_order).isNull(),
    })
    # A settable command is refused only for its version.  Others are stale if their version is not the current one.
    current = F.coalesce(F.col("_given") == F.col("_version") + F.col("_count"), F.lit(True))
    if "device" in commands.columns:
        seen = F.lag("_count").over(Window.partitionBy("table_id", "device").orderBy("seq"))
        current = current & (F.col("device").isNull() | (F.coalesce(seen, F.lit(0)) == F.col("_count")) | F.col("_given").isNotNull())
    reason = (
        F.when(F.col("accepted"), F.lit(None).cast("string"))
        .when(F.col("_stored").isNull(), F.lit("unknown_table"))
        .when(settable | ~current, F.lit("stale_version"))
        .otherwise(F.lit("bad_status"))
    )
    rows = rows.withColumn("reason", reason)
    frees = rows.filter(F.col("accepted") & (F.col("_target") == "free")).select("seq", "table_id", "at")
    rows = rows.join(completed_bookings(frees, bookings, slot, hold), "seq", "left")
    version = (F.col("_version") + F.col("_count")).cast("int")
    report = rows.select(
        "seq", "table_id", "accepted", "reason", F.col("_status").alias("new_status"), version.alias("new_version"), "completed_booking_id"
    )

    after = rows.filter("_last").select("table_id", F.col("_status").alias("_new_status"), version.alias("_new_version"))
    tables = dining_tables.join(after, "table_id", "left").withColumns(
        {"status": F.coalesce("_new_status", "status"), "version": F.coalesce("_new_version", "version")}
    )
    completed = rows.filter(F.col("completed_booking_id").isNotNull()).select(F.col("completed_booking_id").alias("booking_id"), "at")
    stamp = F.format_string(X.FREED_NOTE_SUFFIX, F.date_format("at", "dd/MM/yyyy HH:mm"))
    new_bookings = _apply_to_bookings(
        bookings,
        completed.join(bookings.select("booking_id", F.col("note").alias("_old_note")), "booking_id"),
        {"status": F.lit("completed"), "note": F.concat(F.coalesce(F.col("_old_note"), F.lit("")), stamp), "updated_at": F.col("at")},
    )
    audit = _conform(
        rows.filter("accepted").select(
            "employee_id",
            F.lit("table").alias("entity"),
            F.col("table_id").alias("entity_id"),
            F.lit("update_status").alias("action"),
            F.format_string(X.AUDIT_STATUS_DETAIL, F.col("_status_before"), F.col("_target")).alias("detail"),
            "at",
        ),
        schemas.AUDIT_LOG,
    )
    return TableCommandResult(report, _conform(tables, dining_tables.schema), new_bookings, audit)
