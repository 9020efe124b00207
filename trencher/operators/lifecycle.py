"""Booking lifecycle as batch changes: ``(snapshot, commands) -> new snapshot``.

Every job reads one input snapshot and returns new snapshots plus a report
and log rows, as DataFrames; nothing is updated in place.  Each command is
checked against the input snapshot.  Only admission depends on the decisions
before it (:func:`admit_bookings`), as do table commands (``table_commands``).
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from trencher.functions import expressions as X
from trencher.operators.intervals import _micros, epoch_micros, range_join
from trencher.operators.paging import ids_above
from trencher.sources import schemas

NO_SHOW_GRACE = dt.timedelta(minutes=10)
PURGE_AFTER = dt.timedelta(minutes=30)
CANCEL_LEAD = dt.timedelta(hours=1)


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order with its types; missing ones become NULL."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def history_rows(df: DataFrame, base_id: int) -> DataFrame:
    """Conform new history rows, one per command, with ids above ``base_id``.

    The id follows the command's unique ``seq``, so reruns write the same
    ids and no global numbering is needed.
    """
    return _conform(ids_above(df, "seq", base_id, "history_id"), schemas.BOOKING_HISTORY)


# Expiry and purge -----------------------------------------------------------


def expire_no_shows(bookings: DataFrame, as_of, policy: str = "sweep", grace: dt.timedelta = NO_SHOW_GRACE) -> DataFrame:
    """New bookings snapshot with pending no-shows cancelled, plus an ``expired`` flag.

    ``sweep`` (the scheduled job) cancels when ``starts_at + grace < as_of``,
    replaces the note and stamps ``cancelled_at`` and ``updated_at``.
    ``on_read`` cancels when ``starts_at < as_of``, appends to the note and
    sets no times.  Neither writes history.  Running again changes nothing.
    """
    at = X.ts(X.as_datetime(as_of))
    pending = F.col("status") == "pending"
    if policy == "sweep":
        expired = pending & (F.col("starts_at") + F.expr(f"INTERVAL {int(grace.total_seconds())} SECONDS") < at)
        changes = {
            "status": F.lit("cancelled"),
            "note": F.lit(X.NO_SHOW_NOTE),
            "cancelled_at": at,
            "updated_at": at,
        }
    elif policy == "on_read":
        expired = pending & (F.col("starts_at") < at)
        blank = F.col("note").isNull() | (F.col("note") == "")
        changes = {
            "status": F.lit("cancelled"),
            "note": F.when(blank, F.lit(X.ON_READ_EXPIRY_NOTE)).otherwise(
                F.concat(F.col("note"), F.lit(f" ({X.ON_READ_EXPIRY_NOTE})"))
            ),
        }
    else:
        raise ValueError(f"unknown expiry policy: {policy}")
    flagged = bookings.withColumn("expired", F.coalesce(expired, F.lit(False)))
    return flagged.withColumns({k: F.when(F.col("expired"), v).otherwise(F.col(k)) for k, v in changes.items()})


class PurgeResult(NamedTuple):
    bookings: DataFrame
    history: DataFrame
    purged: DataFrame


def purge_cancelled(bookings: DataFrame, booking_history: DataFrame, as_of) -> PurgeResult:
    """Drop cancelled bookings whose purge time has passed, and their history rows."""
    due = (F.col("status") == "cancelled") & F.col("purge_at").isNotNull() & (F.col("purge_at") <= X.ts(X.as_datetime(as_of)))
    gone = bookings.filter(due).select("booking_id")
    counts = (
        booking_history.join(gone, "booking_id", "left_semi")
        .groupBy("booking_id")
        .agg(F.count_distinct("history_id").alias("history_rows"))
    )
    purged = gone.join(counts, "booking_id", "left").select(
        "booking_id", F.coalesce("history_rows", F.lit(0)).cast("bigint").alias("history_rows")
    )
    return PurgeResult(
        bookings.filter(~F.coalesce(due, F.lit(False))),
        booking_history.join(gone, "booking_id", "left_anti"),
        purged,
    )


# Admission ------------------------------------------------------------------


class AdmissionResult(NamedTuple):
    decisions: DataFrame
    bookings: DataFrame
    history: DataFrame
    dining_tables: DataFrame
    rejected: DataFrame


def first_come(candidates: DataFrame, slot: dt.timedelta) -> DataFrame:
    """``seq`` of the candidates (seq, table_id, starts_at) that get their slot, decided in ``seq`` order.

    Of requests for the same start only the earliest can win: if it is refused,
    so are the others.  So candidates shrink to one per table and start time before
    they are shuffled.  Starts less than a slot apart chain together; each chain
    is folded on its own, and its length is bounded by the calendar.
    """
    width = F.lit(_micros(slot))
    first = candidates.groupBy("table_id", "starts_at").agg(F.min("seq").alias("seq")).withColumn("_start", epoch_micros("starts_at"))
    in_time = Window.partitionBy("table_id").orderBy("_start")
    apart = F.col("_start") - F.lag("_start").over(in_time) >= width
    chains = (
        first.withColumn("_chain", F.count_if(apart).over(in_time))
        .groupBy("table_id", "_chain")
        .agg(F.array_sort(F.collect_list(F.struct("seq", "_start"))).alias("_requests"))
    )

    def admit(accepted: Column, request: Column) -> Column:
        taken = F.exists(accepted, lambda other: F.abs(other["_start"] - request["_start"]) < width)
        return F.when(taken, accepted).otherwise(F.array_append(accepted, request))

    nobody = F.array().cast(chains.schema["_requests"].dataType)
    return chains.select(F.explode(F.aggregate("_requests", nobody, admit)).alias("_won")).select("_won.seq")


def decide_admission(
    requests: DataFrame,
    bookings: DataFrame,
    dining_tables: DataFrame,
    next_booking_id: int = 0,
    slot: dt.timedelta = X.SLOT,
) -> DataFrame:
    """Decide booking requests in ``seq`` order: every request with ``accepted`` and ``reason``.

    Checks, first failure wins: ``past`` (start before arrival), ``unknown_table``,
    ``too_many_guests`` (party above seats) and ``conflict`` (an active stored
    booking, or a request accepted earlier in this run, less than one slot
    away on the same table).  A rejected request never blocks later ones, and
    a blocked table status does not reject.

    Static checks and conflicts with stored bookings are joins; what is left is decided by ``first_come``.

    Every request also gets a random ``token``.  It is drawn when the result is
    computed, so write the decisions once and go on from what was written.
    """
    req = requests.join(dining_tables.select("table_id", F.col("seats").alias("_seats")), "table_id", "left")
    static = (
        F.when(F.col("starts_at") < F.col("at"), F.lit("past"))
        .when(F.col("_seats").isNull(), F.lit("unknown_table"))
        .when(F.col("party_size") > F.col("_seats"), F.lit("too_many_guests"))
    )
    req = req.withColumn("_static", static)
    stored = bookings.filter(F.col("status").isin(*X.ACTIVE_BOOKING)).select(
        "table_id", F.col("starts_at").alias("_stored_s")
    )
    passing = req.filter(F.col("_static").isNull()).select("seq", "table_id", "starts_at")
    candidates = range_join(passing, stored, "starts_at", "_stored_s", -slot, slot, how="left_anti")
    won = first_come(candidates, slot).withColumn("_ok", F.lit(True))
    decided = req.join(won, "seq", "left")
    reason = F.coalesce(F.col("_static"), F.when(F.col("_ok").isNull(), F.lit("conflict")))
    if "booking_id" not in decided.columns:
        decided = decided.withColumn("booking_id", F.lit(None).cast("bigint"))
    decided = decided.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    decided = decided.withColumn("booking_id", F.coalesce(F.col("booking_id"), F.lit(next_booking_id) + F.col("seq")))
    return decided.select(
        "seq", "at", "booking_id", "customer_id", "guest_name", "guest_phone", "guest_email", "table_id",
        "party_size", "starts_at", "note", "accepted", "reason", F.expr("uuid()").alias("token"),
    )


def admission_outputs(
    decided: DataFrame, bookings: DataFrame, dining_tables: DataFrame, next_history_id: int = 0
) -> AdmissionResult:
    """Snapshots implied by decided requests (the output of :func:`decide_admission`).

    Accepted requests become pending online bookings with a token and a
    cancel deadline one hour before the start, each with one created history
    row; their tables become reserved.  Rejected requests keep their reason.
    Pass the decisions read back from storage so the fold runs only once.
    """
    decisions = decided.select("seq", "booking_id", "table_id", "starts_at", "accepted", "reason")
    accepted = decided.filter("accepted")
    new_bookings = _conform(
        accepted.withColumns(
            {
                "status": F.lit("pending"),
                "channel": F.lit("online"),
                "created_at": F.col("at"),
                "updated_at": F.col("at"),
                "cancel_deadline": F.col("starts_at") - F.expr("INTERVAL 1 HOUR"),
            }
        ),
        schemas.BOOKINGS,
    )
    history = history_rows(
        accepted.select(
            "booking_id",
            F.col("at").alias("occurred_at"),
            F.lit("created").alias("action"),
            F.format_string(X.CREATE_DETAIL, F.col("party_size")).alias("detail"),
            F.lit(None).cast("bigint").alias("employee_id"),
            "seq",
        ),
        next_history_id,
    )
    reserved = accepted.select("table_id").distinct().withColumn("_reserved", F.lit(True))
    tables = dining_tables.join(reserved, "table_id", "left").withColumn(
        "status", F.when(F.col("_reserved"), F.lit("reserved")).otherwise(F.col("status"))
    )
    rejected = decided.filter(~F.col("accepted")).select(
        "seq", "at", "booking_id", "table_id", "party_size", "starts_at", "reason"
    )
    return AdmissionResult(
        decisions,
        bookings.unionByName(new_bookings),
        history,
        _conform(tables, schemas.DINING_TABLES),
        rejected,
    )


def admit_bookings(
    requests: DataFrame,
    bookings: DataFrame,
    dining_tables: DataFrame,
    next_booking_id: int = 0,
    next_history_id: int = 0,
    slot: dt.timedelta = X.SLOT,
) -> AdmissionResult:
    """Decide the requests and derive every snapshot from the decisions."""
    decided = decide_admission(requests, bookings, dining_tables, next_booking_id, slot)
    return admission_outputs(decided, bookings, dining_tables, next_history_id)


# Staff commands -------------------------------------------------------------


class CommandResult(NamedTuple):
    report: DataFrame
    bookings: DataFrame
    history: DataFrame
    table_ids: DataFrame


def _apply_to_bookings(bookings: DataFrame, applied: DataFrame, changes: dict[str, Column]) -> DataFrame:
    """Overwrite columns of bookings named in ``applied`` (one row per booking id)."""
    marked = applied.select("booking_id", *[v.alias(f"_new_{k}") for k, v in changes.items()]).withColumn(
        "_hit", F.lit(True)
    )
    out = bookings.join(marked, "booking_id", "left")
    out = out.withColumns(
        {k: F.when(F.col("_hit"), F.col(f"_new_{k}")).otherwise(F.col(k)) for k in changes}
    )
    return _conform(out, bookings.schema)


def _set_table_status(dining_tables: DataFrame, table_ids: DataFrame, status: str) -> DataFrame:
    hit = table_ids.select("table_id").distinct().withColumn("_hit", F.lit(True))
    out = dining_tables.join(hit, "table_id", "left").withColumn(
        "status", F.when(F.col("_hit"), F.lit(status)).otherwise(F.col("status"))
    )
    return _conform(out, dining_tables.schema)


def _one_per_booking(df: DataFrame) -> DataFrame:
    """The last applied command per booking, by seq (partial aggregate, no window)."""
    cols = [c for c in df.columns if c != "booking_id"]
    best = df.groupBy("booking_id").agg(F.max_by(F.struct(*cols), F.col("seq")).alias("_c"))
    return best.select("booking_id", "_c.*")


def confirm_bookings(bookings: DataFrame, commands: DataFrame, next_history_id: int = 0) -> CommandResult:
    """Confirm pending bookings; their tables become occupied and a history row is logged."""
    cur = bookings.select("booking_id", F.col("status").alias("_status"), "table_id")
    rows = commands.select("seq", "at", "booking_id", "employee_id").join(cur, "booking_id", "left")
    ok = F.coalesce(F.col("_status") == "pending", F.lit(False))
    rows = rows.withColumn("applied", ok)
    report = rows.select(
        "booking_id",
        "applied",
        F.when(F.col("applied"), F.lit("confirmed")).otherwise(F.col("_status")).alias("new_status"),
        F.when(F.col("applied"), F.lit(None).cast("string")).otherwise(F.lit("not_pending")).alias("reason"),
        "table_id",
    )
    applied = _one_per_booking(rows.filter("applied").select("booking_id", "seq", "at"))
    new_bookings = _apply_to_bookings(bookings, applied, {"status": F.lit("confirmed"), "updated_at": F.col("at")})
    history = history_rows(
        rows.filter("applied").select(
            "booking_id",
            F.col("at").alias("occurred_at"),
            F.lit("confirmed").alias("action"),
            F.lit(X.CONFIRM_DETAIL).alias("detail"),
            "employee_id",
            "seq",
        ),
        next_history_id,
    )
    return CommandResult(report, new_bookings, history, rows.filter("applied").select("table_id"))


def cancel_bookings(
    bookings: DataFrame,
    commands: DataFrame,
    next_history_id: int = 0,
    slot: dt.timedelta = X.SLOT,
    hold: dt.timedelta = X.HOLD_BEFORE,
) -> CommandResult:
    """Cancel pending or confirmed bookings by id or by guest token.

    Token cancellations are refused after the booking's cancel deadline
    (equal is allowed); id cancellations have no deadline.  A cancelled
    booking's table is freed unless another pending or confirmed booking
    holds it at that time (``s - hold <= at < s + slot``).
    """
    cur = bookings.select(
        "booking_id", "token", "table_id", F.col("status").alias("_status"), "cancel_deadline"
    )
    by_token = commands.filter(F.col("token").isNotNull()).select(
        "seq", "at", "token", "employee_id", "reason"
    ).join(cur, "token", "left").withColumn("by_token", F.lit(True))
    by_id = commands.filter(F.col("token").isNull()).select(
        "seq", "at", "booking_id", "employee_id", "reason"
    ).join(cur.drop("token"), "booking_id", "left").withColumn("by_token", F.lit(False))
    rows = by_token.select(*by_id.columns).unionByName(by_id).withColumnRenamed("reason", "_given_reason")
    refusal = (
        F.when(~F.coalesce(F.col("_status").isin(*X.WAITING_BOOKING), F.lit(False)), F.lit("not_cancellable"))
        .when(
            F.col("by_token") & F.col("cancel_deadline").isNotNull() & (F.col("at") > F.col("cancel_deadline")),
            F.lit("past_deadline"),
        )
    )
    rows = rows.withColumn("reason", refusal).withColumn("applied", F.col("reason").isNull())
    purge_at = F.col("at") + F.expr(f"INTERVAL {int(PURGE_AFTER.total_seconds())} SECONDS")

    applied = rows.filter("applied")
    holders = bookings.filter(F.col("status").isin(*X.WAITING_BOOKING)).select(
        "table_id", F.col("booking_id").alias("_other"), F.col("starts_at").alias("_s")
    )
    held = range_join(
        applied.select("seq", "booking_id", "table_id", "at"), holders, "at", "_s", -slot, hold, False, True, how="inner"
    ).filter(F.col("_other") != F.col("booking_id"))
    held = held.select("seq").distinct().withColumn("_held", F.lit(True))
    rows = rows.join(held, "seq", "left").withColumn(
        "table_freed", F.col("applied") & F.col("_held").isNull()
    )
    report = rows.select(
        "booking_id",
        "by_token",
        "applied",
        "reason",
        F.when(F.col("applied"), F.col("at")).alias("cancelled_at"),
        F.when(F.col("applied"), purge_at).alias("purge_at"),
        "table_freed",
    )
    last = _one_per_booking(applied.select("booking_id", "seq", "at", "_given_reason"))
    new_bookings = _apply_to_bookings(
        bookings,
        last,
        {
            "status": F.lit("cancelled"),
            "note": F.coalesce(F.col("_given_reason"), F.lit(X.CANCEL_NOTE)),
            "cancelled_at": F.col("at"),
            "purge_at": purge_at,
            "updated_at": F.col("at"),
        },
    )
    history = history_rows(
        applied.select(
            "booking_id",
            F.col("at").alias("occurred_at"),
            F.lit("cancelled").alias("action"),
            F.lit(X.CANCEL_DETAIL).alias("detail"),
            "employee_id",
            "seq",
        ),
        next_history_id,
    )
    freed = rows.filter("table_freed").select("table_id")
    return CommandResult(report, new_bookings, history, freed)


def occupy_tables(dining_tables: DataFrame, table_ids: DataFrame) -> DataFrame:
    return _set_table_status(dining_tables, table_ids, "occupied")


def free_tables(dining_tables: DataFrame, table_ids: DataFrame) -> DataFrame:
    return _set_table_status(dining_tables, table_ids, "free")
