"""A stream of booking commands applied per table in event-time order.

Commands are ``create``, ``confirm``, ``cancel`` and ``free``.  They are
grouped by table; each table's state holds its open (pending or confirmed)
bookings and the commands that have arrived but are not yet behind the
watermark.  Once the watermark passes a command's time, the buffered
commands up to it are applied in ``(at, seq)`` order, so arrival order
inside a micro-batch never changes a decision.  Clock ticks alone move event
time; a command that arrives behind the watermark is applied at once, so every
command gets its decision.

Decisions follow the batch jobs: a create is refused as ``past``,
``unknown_table``, ``too_many_guests`` or ``conflict`` (an open booking less
than one slot away); a confirm needs a pending booking; a cancel needs a
pending or confirmed one; a free completes the earliest booking holding the
table at that time (``s - hold <= at < s + slot``).  A booking stays in state
until a command closes it.
"""

from __future__ import annotations

import bisect
import datetime as dt
import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from trencher.functions import expressions as X
from trencher.operators.intervals import epoch_micros

LIFECYCLE_OUTPUT = (
    "seq long, at timestamp_ntz, table_id long, action string, booking_id long, accepted boolean, "
    "reason string, history_action string, completed_booking_id long"
)
LIFECYCLE_STATE = "open string, buffer string"


def _us(delta: dt.timedelta) -> int:
    return int(delta / dt.timedelta(microseconds=1))


def apply_commands(open_bookings: dict, commands: list[dict], slot_us: int, hold_us: int) -> list[dict]:
    """Apply commands (sorted by at, seq) to one table's open bookings; return decisions.

    ``open_bookings`` maps booking id to ``[starts_at_us, status]`` and is
    updated in place.  Times are microseconds of wall-clock time.
    """
    out = []
    starts = sorted((o[0], b) for b, o in open_bookings.items())

    def close(booking_id):
        del starts[bisect.bisect_left(starts, (open_bookings.pop(booking_id)[0], booking_id))]

    def first_after(at):
        """The earliest open booking that starts after ``at``."""
        i = bisect.bisect_right(starts, (at, float("inf")))
        return starts[i] if i < len(starts) else (float("inf"), None)

    for c in commands:
        action, booking_id, at = c["action"], c["booking_id"], c["at_us"]
        decision = {"seq": c["seq"], "booking_id": booking_id, "accepted": False, "reason": None,
                    "history_action": None, "completed_booking_id": None}
        if action == "create":
            s = c["starts_us"]
            if s is None or s < at:
                decision["reason"] = "past"
            elif c["seats"] is None:
                decision["reason"] = "unknown_table"
            elif c["party_size"] is not None and c["party_size"] > c["seats"]:
                decision["reason"] = "too_many_guests"
            elif first_after(s - slot_us)[0] < s + slot_us:
                decision["reason"] = "conflict"
            else:
                if booking_id in open_bookings:
                    close(booking_id)
                bisect.insort(starts, (s, booking_id))
                open_bookings[booking_id] = [s, "pending"]
                decision.update(accepted=True, history_action="created")
        elif action == "confirm":
            if open_bookings.get(booking_id, [None, None])[1] == "pending":
                open_bookings[booking_id][1] = "confirmed"
                decision.update(accepted=True, history_action="confirmed")
            else:
                decision["reason"] = "not_pending"
        elif action == "cancel":
            if booking_id in open_bookings:
                close(booking_id)
                decision.update(accepted=True, history_action="cancelled")
            else:
                decision["reason"] = "not_cancellable"
        elif action == "free":
            start, done = first_after(at - slot_us)
            decision["accepted"] = True
            if start - hold_us <= at:
                close(done)
                decision["completed_booking_id"] = done
        else:
            decision["reason"] = "bad_action"
        out.append(decision)
    return out


def _state_fn(slot_us: int, hold_us: int):
    def fn(key, pdfs, state):
        table_id = key[0]
        if pd.isna(table_id):
            for _ in pdfs:
                pass
            return
        if state.exists:
            open_json, buffer_json = state.get
            open_bookings = {int(k): v for k, v in json.loads(open_json).items()}
            buffer = json.loads(buffer_json)
        else:
            open_bookings, buffer = {}, []
        if not state.hasTimedOut:
            for pdf in pdfs:
                for row in pdf.itertuples(index=False):
                    buffer.append({
                        "seq": int(row.seq), "at_us": int(row.at_us), "action": row.action,
                        "booking_id": None if pd.isna(row.booking_id) else int(row.booking_id),
                        "starts_us": None if pd.isna(row.starts_us) else int(row.starts_us),
                        "party_size": None if pd.isna(row.party_size) else int(row.party_size),
                        "seats": None if pd.isna(row.seats) else int(row.seats),
                    })
        watermark_us = state.getCurrentWatermarkMs() * 1000
        buffer.sort(key=lambda c: (c["at_us"], c["seq"]))
        cut = bisect.bisect_right([c["at_us"] for c in buffer], watermark_us)
        ready, buffer = buffer[:cut], buffer[cut:]
        decisions = apply_commands(open_bookings, ready, slot_us, hold_us)
        state.update((json.dumps({str(k): v for k, v in open_bookings.items()}), json.dumps(buffer)))
        if buffer:
            state.setTimeoutTimestamp(max(buffer[0]["at_us"] // 1000, state.getCurrentWatermarkMs() + 1))
        if decisions:
            by_seq = {c["seq"]: c for c in ready}
            frame = pd.DataFrame(decisions)
            frame["at"] = [pd.Timestamp(by_seq[s]["at_us"], unit="us") for s in frame["seq"]]
            frame["table_id"] = int(table_id)
            frame["action"] = [by_seq[s]["action"] for s in frame["seq"]]
            yield frame[["seq", "at", "table_id", "action", "booking_id", "accepted", "reason", "history_action",
                         "completed_booking_id"]]

    return fn


def lifecycle_stream(
    commands: DataFrame,
    dining_tables: DataFrame,
    delay: dt.timedelta = dt.timedelta(days=1),
    slot: dt.timedelta = X.SLOT,
    hold: dt.timedelta = X.HOLD_BEFORE,
) -> DataFrame:
    """Decisions for a stream of booking commands, one row per command.

    ``commands`` has ``seq``, ``at``, ``action``, ``table_id``,
    ``booking_id``, ``starts_at`` and ``party_size``; a row with no table is
    a clock tick, and only ticks move event time: the watermark trails the
    newest one by ``delay``.  Table seats come from a
    stream-static join with ``dining_tables``.
    """
    seats = dining_tables.select("table_id", "seats")
    events = (
        commands.join(seats, "table_id", "left")
        .select(
            "seq", "table_id", "action", "booking_id", "party_size", "seats",
            epoch_micros("at").alias("at_us"), epoch_micros("starts_at").alias("starts_us"),
            F.when(F.col("table_id").isNull(), F.timestamp_micros(epoch_micros("at"))).alias("_et"),
        )
        .withWatermark("_et", f"{int(delay.total_seconds())} seconds")
    )
    return events.groupBy("table_id").applyInPandasWithState(
        _state_fn(_us(slot), _us(hold)),
        LIFECYCLE_OUTPUT,
        LIFECYCLE_STATE,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def run_lifecycle(
    commands: DataFrame, dining_tables: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
    delay: dt.timedelta = dt.timedelta(days=1),
):
    """Start the lifecycle stream into an append-only Parquet sink (exactly-once file sink)."""
    writer = (
        lifecycle_stream(commands, dining_tables, delay=delay)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
