"""Live floor state at one instant: table status, next booking, floor plan,
and which customers and tables bookings still depend on.

At a single instant only bookings starting in a narrow window can matter, so
each view starts with a range filter on ``starts_at`` that the Parquet scan
pushes down, then reduces the survivors to one row per table with a partial
aggregate before joining the venue.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trencher.functions import expressions as X


def _window_flags(bookings: DataFrame, at: dt.datetime, slot=X.SLOT, hold=X.HOLD_BEFORE) -> DataFrame:
    """Per table: is a confirmed / pending booking holding it at ``at``?

    Holding means ``s - hold <= at < s + slot``, i.e. ``at - slot < s <= at + hold``.
    """
    at = X.as_datetime(at)
    # at - slot < starts_at <= at + hold, as a pruned range on the raw column.
    window = X.filter_range(bookings, "starts_at", at - slot + dt.timedelta(microseconds=1), at + hold, True)
    near = window.filter(F.col("status").isin(*X.WAITING_BOOKING))
    return near.groupBy("table_id").agg(
        F.bool_or(F.col("status") == "confirmed").alias("_confirmed"),
        F.bool_or(F.col("status") == "pending").alias("_pending"),
    )


def live_table_status(dining_tables: DataFrame, bookings: DataFrame, at) -> DataFrame:
    """Each table's live status: blocked first, then occupied (confirmed), reserved (pending), free."""
    flags = _window_flags(bookings, at)
    rows = dining_tables.select("table_id", "area_id", F.col("status").alias("stored_status")).join(
        flags, "table_id", "left"
    )
    live = (
        F.when(F.col("stored_status").isin(*X.BLOCKED_TABLE), F.col("stored_status"))
        .when(F.coalesce("_confirmed", F.lit(False)), F.lit("occupied"))
        .when(F.coalesce("_pending", F.lit(False)), F.lit("reserved"))
        .otherwise(F.lit("free"))
    )
    return rows.select("table_id", "area_id", "stored_status", live.alias("live_status"))


def live_status_counts(dining_tables: DataFrame, bookings: DataFrame, at) -> DataFrame:
    """One row: all tables, and tables free, reserved and occupied by live status."""
    s = F.col("live_status")
    return live_table_status(dining_tables, bookings, at).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(s == "free").alias("free"),
        F.count_if(s == "reserved").alias("reserved"),
        F.count_if(s == "occupied").alias("occupied"),
    )


def next_booking(dining_tables: DataFrame, bookings: DataFrame, at, slot=X.SLOT) -> DataFrame:
    """Per table, the earliest pending or confirmed booking not yet ended at ``at``.

    A forward as-of join: the minimum of ``(starts_at, booking_id, ...)``
    per table, computed with a partial aggregate, so a table with a long
    future book ships one row per map task to the final stage.
    """
    at = X.as_datetime(at)
    upcoming = bookings.filter(
        F.col("status").isin(*X.WAITING_BOOKING) & (F.col("starts_at") >= X.ts(at - slot))
    )
    first = upcoming.groupBy("table_id").agg(
        F.min(F.struct("starts_at", "booking_id", "guest_name", "party_size", "status")).alias("_n")
    )
    return dining_tables.select("table_id").join(first, "table_id", "left").select(
        "table_id",
        F.col("_n.booking_id").alias("booking_id"),
        F.col("_n.guest_name").alias("guest_name"),
        F.col("_n.starts_at").alias("starts_at"),
        F.col("_n.party_size").alias("party_size"),
        F.col("_n.status").alias("status"),
    )


def floor_plan(areas: DataFrame, dining_tables: DataFrame, bookings: DataFrame, at) -> DataFrame:
    """Every area with its tables' live status and next booking, tables by name then id."""
    live = live_table_status(dining_tables, bookings, at).select("table_id", "live_status")
    nxt = next_booking(dining_tables, bookings, at).select(
        "table_id", F.col("booking_id").alias("next_booking_id"), F.col("starts_at").alias("next_starts_at")
    )
    tables = dining_tables.select("table_id", "area_id", "table_name", "seats").join(live, "table_id", "left").join(
        nxt, "table_id", "left"
    )
    item = F.struct("table_id", "table_name", "seats", "live_status", "next_booking_id", "next_starts_at")
    per_area = tables.groupBy("area_id").agg(
        X.ordered_collect([F.col("table_name"), F.col("table_id")], item).alias("tables")
    )
    empty = F.array().cast(per_area.schema["tables"].dataType)
    out = areas.select("area_id", "area_name").join(per_area, "area_id", "left").withColumn(
        "tables", F.coalesce("tables", empty)
    )
    return out.select("area_id", "area_name", F.size("tables").cast("bigint").alias("table_count"), "tables")


def delete_blockers(customers: DataFrame, dining_tables: DataFrame, bookings: DataFrame, today) -> DataFrame:
    """Customers and tables that bookings still depend on, under both delete guards.

    ``active_booking``: referenced by a pending, confirmed or in-use booking.
    ``confirmed_from_today``: a table with a confirmed booking starting today or later.
    """
    start_of_day = X.ts(dt.datetime.combine(X.as_date(today), dt.time()))
    act = bookings.filter(F.col("status").isin(*X.ACTIVE_BOOKING))
    cust = (
        customers.select(F.col("customer_id").alias("entity_id"))
        .join(act.select(F.col("customer_id").alias("entity_id")), "entity_id", "left_semi")
        .select(F.lit("customer").alias("entity"), "entity_id", F.lit("active_booking").alias("rule"))
    )
    tables = dining_tables.select(F.col("table_id").alias("entity_id"))
    tab_active = tables.join(act.select(F.col("table_id").alias("entity_id")), "entity_id", "left_semi").select(
        F.lit("table").alias("entity"), "entity_id", F.lit("active_booking").alias("rule")
    )
    confirmed = bookings.filter((F.col("status") == "confirmed") & (F.col("starts_at") >= start_of_day))
    tab_confirmed = tables.join(
        confirmed.select(F.col("table_id").alias("entity_id")), "entity_id", "left_semi"
    ).select(F.lit("table").alias("entity"), "entity_id", F.lit("confirmed_from_today").alias("rule"))
    return cust.unionByName(tab_active).unionByName(tab_confirmed).distinct()


def delete_unblocked(
    parents: DataFrame, requests: DataFrame, blockers: DataFrame, entity: str, key: str, rule: str = "active_booking"
) -> tuple[DataFrame, DataFrame]:
    """Hard-delete requested customers or tables unless a delete guard blocks them.

    ``blockers`` is the output of :func:`delete_blockers`; ``rule`` picks the
    guard (``active_booking`` or ``confirmed_from_today``).  Returns the
    report (key, deleted, reason) and the remaining rows.
    """
    blocked = blockers.filter((F.col("entity") == entity) & (F.col("rule") == rule)).select(
        F.col("entity_id").alias(key), F.lit(True).alias("_blocked")
    )
    asked = requests.select(key).distinct().join(parents.select(key), key, "left_semi")
    report = asked.join(blocked, key, "left").select(
        key,
        F.col("_blocked").isNull().alias("deleted"),
        F.when(F.col("_blocked"), F.lit(rule)).alias("reason"),
    )
    remaining = parents.join(report.filter("deleted").select(key), key, "left_anti")
    return report, remaining


def peak_occupancy(bookings: DataFrame, dining_tables: DataFrame) -> DataFrame:
    """Per area and day the most tables held by bookings at one moment, and when that first happened.

    A booking holds its table for one slot, up to the start of the next
    booking on that table, so a table counts once.  What enters and leaves is
    summed per moment before the running count, which therefore handles one
    row per moment of a day, however many bookings there are.
    """
    tables = dining_tables.select("table_id", "area_id")
    held = bookings.filter(F.col("status") != "cancelled").select("table_id", "starts_at").distinct().join(tables, "table_id")
    stops = F.col("starts_at") + F.expr(f"INTERVAL {int(X.SLOT.total_seconds())} SECONDS")
    days = F.sequence(F.to_date("starts_at"), F.to_date(stops - F.expr("INTERVAL 1 MICROSECOND")))
    midnight = F.col("day").cast("timestamp_ntz")
    pieces = held.withColumn("stops_at", stops).withColumn("day", F.explode(days)).select(
        "area_id",
        "table_id",
        "day",
        F.greatest(F.col("starts_at"), midnight).alias("begin"),
        F.least(F.col("stops_at"), midnight + F.expr("INTERVAL 1 DAY")).alias("end"),
    )
    next_begin = F.lead("begin").over(Window.partitionBy("table_id", "day").orderBy("begin", "end"))
    single = pieces.withColumn("end", F.least("end", next_begin))
    moves = F.explode(F.array(F.struct(F.col("begin").alias("at"), F.lit(1).alias("n")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("n"))))
    moments = single.select("area_id", "day", moves.alias("move")).groupBy("area_id", "day", "move.at").agg(F.sum("move.n").alias("n"))
    count = F.sum("n").over(Window.partitionBy("area_id", "day").orderBy("at"))
    peaks = moments.select("area_id", "day", "at", count.alias("held")).groupBy("area_id", "day").agg(
        F.min(F.struct((-F.col("held")).alias("n"), "at")).alias("peak")
    )
    sizes = dining_tables.groupBy("area_id").agg(F.count(F.lit(1)).alias("table_count"))
    return peaks.join(sizes, "area_id").select(
        "area_id", "day", (-F.col("peak.n")).alias("peak_tables"), F.col("peak.at").alias("peak_at"), "table_count"
    )


# Reference SQL (DuckDB, tables registered as views) at 2026-07-01 19:00.
_AT = "TIMESTAMP '2026-07-01 19:00:00'"

LIVE_TABLE_STATUS_SQL = f"""
SELECT t.table_id, t.area_id, t.status AS stored_status,
       CASE WHEN t.status IN ('locked', 'maintenance') THEN t.status
            WHEN EXISTS (SELECT 1 FROM bookings b WHERE b.table_id = t.table_id AND b.status = 'confirmed'
                           AND b.starts_at - INTERVAL 30 MINUTE <= {_AT} AND {_AT} < b.starts_at + INTERVAL 2 HOUR)
              THEN 'occupied'
            WHEN EXISTS (SELECT 1 FROM bookings b WHERE b.table_id = t.table_id AND b.status = 'pending'
                           AND b.starts_at - INTERVAL 30 MINUTE <= {_AT} AND {_AT} < b.starts_at + INTERVAL 2 HOUR)
              THEN 'reserved'
            ELSE 'free' END AS live_status
FROM dining_tables t
"""

LIVE_STATUS_COUNTS_SQL = f"""
SELECT count(*) AS total,
       count(*) FILTER (WHERE live_status = 'free') AS free,
       count(*) FILTER (WHERE live_status = 'reserved') AS reserved,
       count(*) FILTER (WHERE live_status = 'occupied') AS occupied
FROM ({LIVE_TABLE_STATUS_SQL})
"""

NEXT_BOOKING_SQL = f"""
WITH c AS (
  SELECT b.*, row_number() OVER (PARTITION BY b.table_id ORDER BY b.starts_at, b.booking_id) AS rn
  FROM bookings b
  WHERE b.status IN ('pending', 'confirmed') AND b.starts_at + INTERVAL 2 HOUR >= {_AT})
SELECT t.table_id, c.booking_id, c.guest_name, c.starts_at, c.party_size, c.status
FROM dining_tables t LEFT JOIN c ON c.table_id = t.table_id AND c.rn = 1
"""

FLOOR_PLAN_SQL = f"""
WITH live AS ({LIVE_TABLE_STATUS_SQL}),
nxt AS ({NEXT_BOOKING_SQL}),
items AS (
  SELECT t.area_id, t.table_id, t.table_name, t.seats, l.live_status, n.booking_id AS next_booking_id,
         n.starts_at AS next_starts_at
  FROM dining_tables t JOIN live l ON l.table_id = t.table_id JOIN nxt n ON n.table_id = t.table_id),
lists AS (
  SELECT area_id,
         list(struct_pack(table_id := table_id, table_name := table_name, seats := seats,
                          live_status := live_status, next_booking_id := next_booking_id,
                          next_starts_at := next_starts_at)
              ORDER BY table_name COLLATE "C", table_id) AS tables
  FROM items GROUP BY area_id)
SELECT a.area_id, a.area_name, CAST(len(coalesce(l.tables, [])) AS BIGINT) AS table_count,
       coalesce(l.tables, []) AS tables
FROM areas a LEFT JOIN lists l ON l.area_id = a.area_id
"""

DELETE_BLOCKERS_SQL = """
SELECT DISTINCT 'customer' AS entity, c.customer_id AS entity_id, 'active_booking' AS rule
FROM customers c JOIN bookings b ON b.customer_id = c.customer_id
WHERE b.status IN ('pending', 'confirmed', 'in_use')
UNION
SELECT DISTINCT 'table', t.table_id, 'active_booking'
FROM dining_tables t JOIN bookings b ON b.table_id = t.table_id
WHERE b.status IN ('pending', 'confirmed', 'in_use')
UNION
SELECT DISTINCT 'table', t.table_id, 'confirmed_from_today'
FROM dining_tables t JOIN bookings b ON b.table_id = t.table_id
WHERE b.status = 'confirmed' AND b.starts_at >= TIMESTAMP '2026-06-30 00:00:00'
"""

PEAK_OCCUPANCY_SQL = """
WITH held AS (
  SELECT t.area_id, b.table_id, b.starts_at AS s, b.starts_at + INTERVAL 2 HOUR AS e
  FROM bookings b JOIN dining_tables t ON t.table_id = b.table_id WHERE b.status <> 'cancelled'),
moments AS (
  SELECT DISTINCT area_id, s AS moment FROM held
  UNION
  SELECT area_id, date_trunc('day', e) FROM held WHERE date_trunc('day', e) > s AND date_trunc('day', e) < e),
counted AS (
  SELECT m.area_id, CAST(m.moment AS DATE) AS day, m.moment, count(DISTINCT h.table_id) AS n
  FROM moments m JOIN held h ON h.area_id = m.area_id AND h.s <= m.moment AND m.moment < h.e
  GROUP BY m.area_id, m.moment),
ranked AS (SELECT *, row_number() OVER (PARTITION BY area_id, day ORDER BY n DESC, moment) AS r FROM counted)
SELECT area_id, day, n AS peak_tables, moment AS peak_at,
       (SELECT count(*) FROM dining_tables t WHERE t.area_id = ranked.area_id) AS table_count
FROM ranked WHERE r = 1
"""
