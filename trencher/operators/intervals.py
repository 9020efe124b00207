"""Interval logic on two-hour bookings: overlaps, free slots, availability,
status at probe times and the nearest booking.

Range joins
-----------
Joining on ``table_id`` alone compares every booking of a table with every
probe of that table, which is quadratic in a busy table's history.  Instead
time is cut into fixed buckets (one slot wide).  Each left row (a probe or a
booking) sits in exactly one bucket; each right row is copied into the few
buckets from which a left row could reach it.  The equi-join on
``(table_id, bucket)`` then meets every qualifying pair exactly once, and the
exact bound is applied as a residual.  The bucket key spreads one table's
rows over its whole time line, and AQE splits any bucket that is still hot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trencher.functions import expressions as X

EPOCH = "1970-01-01 00:00:00"
MICROS = 1_000_000


def epoch_micros(column: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, with no zone involved.

    Built from the calendar date and the time-of-day fields, so the value
    never passes through the session time zone (``timestamp_diff`` on
    ``timestamp_ntz`` would, and a daylight-saving switch would skew it).
    """
    c = F.col(column) if isinstance(column, str) else column
    days = F.datediff(F.to_date(c), F.lit(EPOCH[:10]).cast("date")).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), c)  # decimal seconds with microseconds
    return (
        days * F.lit(86_400 * MICROS)
        + F.hour(c).cast("bigint") * F.lit(3_600 * MICROS)
        + F.minute(c).cast("bigint") * F.lit(60 * MICROS)
        + (seconds * F.lit(MICROS)).cast("bigint")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds for wall-clock timestamps, zone-free."""
    return epoch_micros(end) - epoch_micros(start)


def _micros(delta: dt.timedelta) -> int:
    return int(delta / dt.timedelta(microseconds=1))


def bucket_of(column: Column | str, width: dt.timedelta = X.SLOT) -> Column:
    return F.floor(epoch_micros(column) / F.lit(_micros(width))).cast("bigint")


def range_join(
    left: DataFrame,
    right: DataFrame,
    left_time: str,
    right_time: str,
    lower: dt.timedelta,
    upper: dt.timedelta,
    lower_closed: bool = False,
    upper_closed: bool = False,
    how: str = "inner",
    key: str = "table_id",
    width: dt.timedelta = X.SLOT,
) -> DataFrame:
    """Pairs on equal ``key`` where ``right_time - left_time`` lies between the bounds.

    ``how`` may be inner, left, left_semi or left_anti; left rows are never
    copied, so semi and anti joins keep their meaning.  Right columns must not
    clash with left ones except for ``key``.
    """
    w = _micros(width)
    lo, hi = _micros(lower), _micros(upper)
    r_us = epoch_micros(right_time)
    right_b = right.withColumn(
        "_bucket",
        F.explode(
            F.sequence(
                F.floor((r_us - F.lit(hi)) / F.lit(w)).cast("bigint"),
                F.floor((r_us - F.lit(lo)) / F.lit(w)).cast("bigint"),
            )
        ),
    ).withColumnRenamed(key, "_rkey")
    left_b = left.withColumn("_lbucket", bucket_of(left_time, width))
    diff = micros_between(left_time, right_time)
    low_ok = diff >= F.lit(lo) if lower_closed else diff > F.lit(lo)
    high_ok = diff <= F.lit(hi) if upper_closed else diff < F.lit(hi)
    cond = (left_b[key] == right_b["_rkey"]) & (left_b["_lbucket"] == right_b["_bucket"]) & low_ok & high_ok
    joined = left_b.join(right_b, cond, how)
    drop = ["_lbucket"] + ([] if how in ("left_semi", "left_anti") else ["_bucket", "_rkey"])
    return joined.drop(*drop)


def active(bookings: DataFrame, statuses=X.ACTIVE_BOOKING) -> DataFrame:
    return bookings.filter(F.col("status").isin(*statuses))


def active_near(probes: DataFrame, bookings: DataFrame, before: dt.timedelta, after: dt.timedelta) -> DataFrame:
    """Active bookings that start from ``before`` the first probe to ``after`` the last.

    The two probe times are read first, so the range is a constant that the
    scan uses to skip the rest of the bookings' history.
    """
    first, last = probes.agg(F.min("probe_at"), F.max("probe_at")).first()
    if first is None:
        return bookings.limit(0)
    return active(X.filter_range(bookings, "starts_at", first - before, last + after, True))


def booking_overlaps(bookings: DataFrame, slot: dt.timedelta = X.SLOT) -> DataFrame:
    """Every unordered pair of active bookings on one table whose slots overlap.

    Back-to-back bookings (exactly one slot apart) do not overlap.
    """
    act = active(bookings).select("booking_id", "table_id", "starts_at")
    a = act.select(F.col("booking_id").alias("booking_id_a"), "table_id", F.col("starts_at").alias("starts_at_a"))
    b = act.select(F.col("booking_id").alias("booking_id_b"), "table_id", F.col("starts_at").alias("starts_at_b"))
    pairs = range_join(a, b, "starts_at_a", "starts_at_b", -slot, slot, how="inner", width=slot)
    pairs = pairs.filter(F.col("booking_id_a") < F.col("booking_id_b"))
    gap = F.floor(F.abs(micros_between("starts_at_a", "starts_at_b")) / F.lit(60 * MICROS))
    return pairs.select(
        "table_id", "booking_id_a", "booking_id_b", "starts_at_a", "starts_at_b", gap.cast("bigint").alias("gap_minutes")
    )


def slot_is_free(probes: DataFrame, bookings: DataFrame, slot: dt.timedelta = X.SLOT) -> DataFrame:
    """Per (table_id, probe_at): no active booking within one slot either side, bounds closed."""
    keys = probes.select("table_id", "probe_at").distinct()
    act = active_near(probes, bookings, slot, slot).select("table_id", F.col("starts_at").alias("_s"))
    taken = range_join(keys, act, "probe_at", "_s", -slot, slot, True, True, how="left_semi")
    flagged = taken.withColumn("_taken", F.lit(True))
    return keys.join(flagged, ["table_id", "probe_at"], "left").select(
        "table_id", "probe_at", F.col("_taken").isNull().alias("is_free")
    )


def available_tables(
    probes: DataFrame, dining_tables: DataFrame, areas: DataFrame, bookings: DataFrame, slot: dt.timedelta = X.SLOT
) -> DataFrame:
    """For each probe (probe_at, optional party_size, optional area_id): bookable tables.

    A table qualifies with enough seats, a stored status that does not block
    it, and no active booking less than one slot away (touching slots are
    allowed).  Probes are first matched to the distinct seat counts, a handful
    of values, and then equi-joined to the tables holding that many seats, so
    probes never meet tables they cannot seat.
    """
    open_tables = dining_tables.filter(~F.col("status").isin(*X.BLOCKED_TABLE)).select(
        "table_id", "table_name", "seats", F.col("area_id").alias("t_area")
    )
    seat_values = open_tables.select(F.col("seats").alias("_seats")).distinct()
    wanted = probes.select("probe_at", "party_size", F.col("area_id").alias("p_area")).distinct()
    # Distinct seat counts are a handful of values, so this theta join is bounded.
    fits = F.col("party_size").isNull() | (F.col("_seats") >= F.col("party_size"))
    wanted = wanted.join(F.broadcast(seat_values), fits, "inner")
    cand = wanted.join(open_tables, F.col("_seats") == F.col("seats"), "inner").filter(
        F.col("p_area").isNull() | (F.col("p_area") == F.col("t_area"))
    )
    act = active_near(probes, bookings, slot, slot).select("table_id", F.col("starts_at").alias("_s"))
    free = range_join(cand, act, "probe_at", "_s", -slot, slot, how="left_anti")
    return free.join(areas.select(F.col("area_id").alias("t_area"), "area_name"), "t_area", "left").select(
        "probe_at", "table_id", "table_name", "seats", F.col("t_area").alias("area_id"), "area_name"
    )


def table_status_at(
    probes: DataFrame,
    dining_tables: DataFrame,
    bookings: DataFrame,
    slot: dt.timedelta = X.SLOT,
    hold: dt.timedelta = X.HOLD_BEFORE,
) -> DataFrame:
    """Status at each probe, bookings ranked above blocks.

    Occupied when an in-use booking has ``s <= t < s + slot``; reserved when a
    pending or confirmed one has ``s - hold <= t < s + slot``; then a stored
    block; else free.
    """
    keys = probes.select("table_id", "probe_at").distinct()
    act = active_near(probes, bookings, slot, hold).select("table_id", F.col("starts_at").alias("_s"), F.col("status").alias("_st"))
    # t in [s - hold, s + slot)  <=>  s - t in (-slot, hold]
    pairs = range_join(keys, act, "probe_at", "_s", -slot, hold, False, True, how="inner")
    in_use = (F.col("_st") == "in_use") & (F.col("_s") <= F.col("probe_at"))
    waiting = F.col("_st").isin(*X.WAITING_BOOKING)
    flags = pairs.groupBy("table_id", "probe_at").agg(
        F.bool_or(in_use).alias("_occ"), F.bool_or(waiting).alias("_res")
    )
    stored = dining_tables.select("table_id", F.col("status").alias("stored_status"))
    rows = keys.join(flags, ["table_id", "probe_at"], "left").join(stored, "table_id", "left")
    status = (
        F.when(F.col("_occ"), F.lit("occupied"))
        .when(F.col("_res"), F.lit("reserved"))
        .when(F.col("stored_status").isin(*X.BLOCKED_TABLE), F.col("stored_status"))
        .otherwise(F.lit("free"))
    )
    return rows.select("table_id", "probe_at", "stored_status", status.alias("status"))


def booking_at(
    probes: DataFrame,
    bookings: DataFrame,
    before: dt.timedelta = X.SLOT,
    after: dt.timedelta = dt.timedelta(hours=4),
) -> DataFrame:
    """Per probe: the earliest active booking with ``t - before < s <= t + after``, minutes until it."""
    keys = probes.select("table_id", "probe_at").distinct()
    act = active_near(probes, bookings, before, after).select("table_id", F.col("booking_id").alias("_b"), F.col("starts_at").alias("_s"))
    pairs = range_join(keys, act, "probe_at", "_s", -before, after, False, True, how="inner")
    first = pairs.groupBy("table_id", "probe_at").agg(F.min(F.struct("_s", "_b")).alias("_m"))
    rows = keys.join(first, ["table_id", "probe_at"], "left")
    minutes = micros_between(F.col("probe_at"), F.col("_m._s")).cast("double") / F.lit(60.0 * MICROS)
    return rows.select(
        "table_id", "probe_at", F.col("_m._b").alias("booking_id"), F.col("_m._s").alias("starts_at"),
        minutes.alias("minutes_until"),
    )


# Reference SQL (DuckDB, tables registered as views).
_ACTIVE = "b.status IN ('pending', 'confirmed', 'in_use')"

BOOKING_OVERLAPS_SQL = f"""
SELECT a.table_id, a.booking_id AS booking_id_a, b.booking_id AS booking_id_b,
       a.starts_at AS starts_at_a, b.starts_at AS starts_at_b,
       CAST(floor(abs(epoch(b.starts_at) - epoch(a.starts_at)) / 60) AS BIGINT) AS gap_minutes
FROM bookings a JOIN bookings b
  ON a.table_id = b.table_id AND a.booking_id < b.booking_id
 AND abs(epoch(b.starts_at) - epoch(a.starts_at)) < 7200
WHERE a.status IN ('pending', 'confirmed', 'in_use') AND {_ACTIVE}
"""
