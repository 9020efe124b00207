"""Generic batch changes to a keyed snapshot: insert new keys, patch fields,
upsert the latest version, delete with cascade, soft delete, and the
booking-history log's dedup and append.

Every operation is a join against the key plus a per-key aggregate; none
needs the snapshot's rows in any order or in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trencher.functions import expressions as X


def dedupe_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key; among differing rows of a key the smallest row wins.

    ``min(struct(...))`` is a partial aggregate, so many copies of one key
    collapse on the map side before the shuffle.
    """
    others = [c for c in df.columns if c != key]
    if not others:
        return df.distinct()
    return df.groupBy(key).agg(F.min(F.struct(*others)).alias("_r")).select(key, "_r.*")


def insert_missing(target: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Incoming rows whose key is absent from ``target``, one per key.

    Appending the result to ``target`` and running again yields nothing.
    """
    fresh = rows.select(*target.columns).join(target.select(key), key, "left_anti")
    return dedupe_by_key(fresh, key)


def append_missing(target: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """The new table: every existing row unchanged plus new keys once."""
    return target.unionByName(insert_missing(target, rows, key))


def patch_rows(snapshot: DataFrame, changes: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Apply keyed partial updates where listed fields overwrite, even with NULL.

    ``changes`` has ``key``, ``seq``, ``set_fields`` (the fields a change
    lists) and one column per field.  For each field the value of the
    latest change (by ``seq``) that lists it wins; unlisted fields keep
    their stored value.
    """
    aggs = []
    for f in fields:
        listed = F.array_contains(F.col("set_fields"), F.lit(f))
        aggs.append(F.max_by(F.struct(F.col(f).alias("v")), F.when(listed, F.col("seq"))).alias(f"_v_{f}"))
        aggs.append(F.bool_or(listed).alias(f"_t_{f}"))
    latest = changes.groupBy(key).agg(*aggs)
    out = snapshot.join(latest, key, "left")
    return out.withColumns(
        {f: F.when(F.coalesce(F.col(f"_t_{f}"), F.lit(False)), F.col(f"_v_{f}.v")).otherwise(F.col(f)) for f in fields}
    ).select(*snapshot.columns)


def merge_latest(snapshot: DataFrame, feed: DataFrame, key: str, version: str) -> DataFrame:
    """Upsert ``feed`` into ``snapshot``: per key the greatest ``version`` wins,
    a feed row beating a stored row of equal version.  Adds ``is_new``.

    Reapplying the same feed changes nothing.  The winner per key is a
    ``max_by`` partial aggregate, so a key with many versions never gathers
    them in one place.
    """
    cols = snapshot.columns
    stored = snapshot.select(*cols, F.lit(0).alias("_src"), F.lit(False).alias("_feed_only"))
    incoming = feed.select(*cols, F.lit(1).alias("_src"), F.lit(True).alias("_feed_only"))
    both = stored.unionByName(incoming)
    others = [c for c in cols if c != key]
    # Ties on (version, source) fall back to the row's content, so reruns agree.
    rank = F.struct(F.col(version), F.col("_src"), *[F.col(c) for c in others if c != version])
    best = both.groupBy(key).agg(
        F.max_by(F.struct(*others), rank).alias("_w"),
        F.bool_and("_feed_only").alias("is_new"),
    )
    return best.select(key, "_w.*", "is_new").select(*cols, "is_new")


def delete_with_children(
    parents: DataFrame,
    children: DataFrame,
    requests: DataFrame,
    key: str,
    blockers: DataFrame,
    blocked_reason: str = "has_invoice",
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Hard-delete requested parents and their children, refusing blocked parents.

    Returns (report, remaining parents, remaining children).  The report has
    one row per requested key: ``deleted``, ``reason`` and the number of
    child rows removed.
    """
    req = requests.select(key).distinct()
    blocked = req.join(blockers.select(key).distinct(), key, "left_semi").withColumn("_blocked", F.lit(True))
    child_counts = children.join(req, key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    report = (
        req.join(parents.select(key), key, "left_semi")
        .join(blocked, key, "left")
        .join(child_counts, key, "left")
        .select(
            key,
            F.col("_blocked").isNull().alias("deleted"),
            F.when(F.col("_blocked"), F.lit(blocked_reason)).alias("reason"),
            F.when(F.col("_blocked"), F.lit(0)).otherwise(F.coalesce("_n", F.lit(0))).cast("bigint").alias("lines_removed"),
        )
    )
    gone = report.filter("deleted").select(key)
    return report, parents.join(gone, key, "left_anti"), children.join(gone, key, "left_anti")


def soft_delete_customers(customers: DataFrame, bookings: DataFrame, requests: DataFrame, at) -> tuple[DataFrame, DataFrame]:
    """Mark requested customers deleted unless they hold an active booking.

    Returns (report, new customers snapshot).  A refused customer keeps its
    flags and update time; an accepted one is marked deleted with
    ``updated_at = at``, also when it already was.
    """
    stamp = X.ts(X.as_datetime(at))
    req = requests.select("customer_id").distinct()
    holders = bookings.filter(F.col("status").isin(*X.ACTIVE_BOOKING)).select("customer_id")
    blocked = req.join(holders, "customer_id", "left_semi").withColumn("_blocked", F.lit(True))
    decided = req.join(blocked, "customer_id", "left").withColumn("deleted", F.col("_blocked").isNull())
    accepted = decided.filter("deleted").select("customer_id", F.lit(True).alias("_hit"))
    snapshot = customers.join(accepted, "customer_id", "left").withColumns(
        {
            "is_deleted": F.when(F.col("_hit"), F.lit(True)).otherwise(F.col("is_deleted")),
            "updated_at": F.when(F.col("_hit"), stamp).otherwise(F.col("updated_at")),
        }
    ).select(*customers.columns)
    report = decided.join(snapshot.select("customer_id", "is_deleted", "updated_at"), "customer_id", "inner").select(
        "customer_id",
        "deleted",
        F.when(F.col("deleted"), F.lit(None).cast("string")).otherwise(F.lit("active_booking")).alias("reason"),
        "is_deleted",
        "updated_at",
    )
    return report, snapshot


def append_rows(target: DataFrame, rows: DataFrame, key: str, next_id: int, defaults: dict[str, Column]) -> DataFrame:
    """New rows with ids ``next_id + seq`` and defaults for unset columns."""
    out = rows.withColumn(key, (F.lit(next_id) + F.col("seq")).cast("bigint"))
    for name, value in defaults.items():
        if name not in out.columns:
            out = out.withColumn(name, value)
    cols = []
    for f in target.schema.fields:
        c = F.col(f.name) if f.name in out.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return out.select(*cols)


def replace_children(
    children: DataFrame,
    parents: DataFrame,
    parent_key: str,
    list_column: str,
    defaults: dict[str, Column] | None = None,
    absent_clears: bool = False,
) -> DataFrame:
    """Replace each listed parent's whole child list.

    ``parents`` has ``parent_key`` and ``list_column``, an array of child
    structs.  A parent with a list gets exactly those children (fields left
    NULL take ``defaults``); an empty list clears it.  A parent whose list is
    NULL keeps its children, or loses them when ``absent_clears`` (role
    permissions behave that way, set items do not).  Other parents are
    untouched.
    """
    listed = parents.filter(F.col(list_column).isNotNull()) if not absent_clears else parents
    replaced = listed.select(parent_key).distinct()
    kept = children.join(replaced, parent_key, "left_anti")
    new = listed.select(parent_key, F.explode(list_column).alias("_c")).select(parent_key, "_c.*")
    for name, value in (defaults or {}).items():
        if name in new.columns:
            new = new.withColumn(name, F.coalesce(F.col(name), value))
        else:
            new = new.withColumn(name, value)
    new = new.select(*[F.col(f.name).cast(f.dataType) for f in children.schema.fields])
    return kept.unionByName(new)


def clean_history(booking_history: DataFrame) -> DataFrame:
    """One row per history id, numbered per booking by (occurred_at, history_id).

    Copies collapse map-side before the shuffle; the numbering window is
    per booking, whose log is a handful of rows.
    """
    distinct = dedupe_by_key(booking_history, "history_id")
    w = Window.partitionBy("booking_id").orderBy("occurred_at", "history_id")
    return distinct.withColumn("step_no", F.row_number().over(w).cast("int")).withColumn(
        "is_first", F.col("step_no") == 1
    ).select(*booking_history.columns, "step_no", "is_first")


def max_key(df: DataFrame, key: str) -> int:
    """The largest key, 0 for an empty table; one scalar reaches the driver."""
    value = df.agg(F.max(key)).first()[0]
    return int(value or 0)


# Reference SQL (DuckDB, tables registered as views).
CLEAN_BOOKING_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM booking_history)
SELECT history_id, booking_id, occurred_at, action, detail, employee_id,
       CAST(row_number() OVER (PARTITION BY booking_id ORDER BY occurred_at, history_id) AS INTEGER) AS step_no,
       row_number() OVER (PARTITION BY booking_id ORDER BY occurred_at, history_id) = 1 AS is_first
FROM d
"""
