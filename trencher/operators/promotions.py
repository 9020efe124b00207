"""Promotions: which run on a day, what they apply to, and what they would cost.

A promotion carries its scopes as a list of (object_type, object_id).  The
catalogue of promotions is small; invoices and order lines are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trencher.functions import expressions as X


def runs_on(day: Column) -> Column:
    """Whether an active promotion is valid on ``day``; both dates are included, a null date is open."""
    begun = F.col("starts_on").isNull() | (F.col("starts_on") <= day)
    ended = F.col("ends_on").isNotNull() & (F.col("ends_on") < day)
    return F.col("is_active") & begun & ~ended


def active_promotions(promotions: DataFrame, as_of) -> DataFrame:
    """Active promotions valid on ``as_of``, by end date with open ends last, then id."""
    return promotions.filter(runs_on(X.day(X.as_date(as_of)))).orderBy(F.col("ends_on").asc_nulls_last(), F.col("promotion_id"))


def promotions_with_scopes(promotions: DataFrame) -> DataFrame:
    """Every promotion with its distinct scopes in order, latest end date first and open ends before all.

    Id 0 stands for everything and is shown as null.
    """
    stored = F.array_sort(F.array_compact(F.array_distinct("scopes")))
    shown = F.transform(stored, lambda s: F.struct(s["object_type"].alias("object_type"), F.nullif(s["object_id"], F.lit(0)).alias("object_id")))
    order = Window.orderBy(F.col("ends_on").desc_nulls_first(), F.col("promotion_id"))
    return promotions.select(
        "promotion_id", "promotion_name", "kind", "value", "starts_on", "ends_on", "conditions", "is_active",
        F.coalesce(shown, F.array().cast("array<struct<object_type:string,object_id:bigint>>")).alias("scopes"),
        F.row_number().over(order).cast("bigint").alias("position"),
    )


def promotion_impact(promotions: DataFrame, invoices: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Per promotion the paid invoices it covers, their gross and the discount it would give on them.

    Promotions for everything meet the invoices by day: the days on which each
    runs are found first, so invoices are never compared with all promotions.
    Promotions for some sets start from the lines that sell these sets.
    """
    terms = promotions.select("promotion_id", "kind", "value", "starts_on", "ends_on", "is_active", "scopes").filter("is_active")
    for_all = F.coalesce(F.exists("scopes", lambda s: F.coalesce(s["object_type"] == "all", F.lit(False))), F.lit(False))
    paid = invoices.filter(F.col("payment_status") == X.PAID).select("order_id", "invoice_id", "gross", F.to_date("issued_at").alias("day"))

    # One row per calendar day and promotion running on it.
    days = paid.select("day").distinct()
    running = days.join(F.broadcast(terms.filter(for_all)), runs_on(F.col("day")), "inner")
    everywhere = paid.join(running.select("day", "promotion_id", "kind", "value"), "day")

    named = terms.filter(~for_all).withColumn("scope", F.explode("scopes")).filter("scope.object_type = 'set'")
    named = named.select(F.col("scope.object_id").alias("set_id"), "promotion_id").distinct()
    orders = order_lines.select("order_id", "set_id").join(F.broadcast(named), "set_id").select("order_id", "promotion_id").distinct()
    some = paid.join(orders, "order_id").join(F.broadcast(terms), "promotion_id").filter(runs_on(F.col("day")))

    discount = (
        F.when(F.col("kind") == "percentage", F.least(F.col("gross") * F.col("value") * F.lit("0.01").cast("decimal(2,2)"), F.col("gross")))
        .when(F.col("kind") == "fixed", F.least("value", "gross"))
        .otherwise(F.lit(0))
    )
    columns = "promotion_id", "gross", discount.cast("decimal(28,6)").alias("discount")
    totals = everywhere.select(*columns).unionByName(some.select(*columns)).groupBy("promotion_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("gross").alias("gross"), F.sum("discount").alias("discount")
    )
    return promotions.select("promotion_id", "promotion_name").join(totals, "promotion_id", "left").select(
        "promotion_id",
        "promotion_name",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("invoice_count"),
        F.coalesce(F.col("gross").cast("decimal(38,2)"), F.lit(0)).cast("decimal(38,2)").alias("gross_total"),
        F.coalesce(F.col("discount").cast("decimal(38,6)"), F.lit(0)).cast("decimal(38,6)").alias("discount_total"),
    )


#: The forms that stored conditions may take, as Spark names the type of a parsed JSON value.
_MIN_TOTAL = r"min_total: (BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))"
_WEEKDAYS = r"weekdays: ARRAY<(BIGINT|VOID)>"
READABLE = rf"^OBJECT<({_MIN_TOTAL}|{_WEEKDAYS}|{_MIN_TOTAL}, {_WEEKDAYS})?>$"


def with_conditions(promotions: DataFrame) -> DataFrame:
    """``promotions`` with their stored conditions read: ``readable``, ``min_total`` and ``weekdays``.

    Conditions are free text that mostly holds a JSON object: the least total of an
    invoice, and the days of the week (1 Monday to 7 Sunday).  Blank ones set no
    condition.  Text in any other form, or with further keys, is not readable.
    """
    text = F.trim(F.regexp_replace("conditions", r"\s+", " "))
    parsed = F.when(text.endswith("}"), F.try_parse_json(text))
    days = F.try_variant_get(parsed, "$.weekdays", "array<int>")
    in_week = F.coalesce(F.forall(days, lambda day: day.isNotNull() & day.between(1, 7)), F.lit(True))
    blank = F.coalesce(text == "", F.lit(True))
    return promotions.withColumns({
        "readable": blank | F.coalesce(F.schema_of_variant(parsed).rlike(READABLE) & in_week, F.lit(False)),
        # A number too great for money is a condition that no invoice meets.
        "min_total": F.when(
            F.schema_of_variant(parsed).contains("min_total"),
            F.coalesce(F.try_variant_get(parsed, "$.min_total", "decimal(38,6)"), F.lit("9" * 32).cast("decimal(38,6)")),
        ),
        "weekdays": days,
    })


def discount_on(gross: Column, kind: Column, value: Column) -> Column:
    """What a promotion takes off ``gross``: a share of it or an amount, never more than all."""
    share = F.least(gross * value * F.lit("0.01").cast("decimal(2,2)"), gross)
    return F.when(kind == "percentage", share).when(kind == "fixed", F.least(value, gross)).otherwise(F.lit(0)).cast("decimal(38,6)")


def best_promotions(promotions: DataFrame, invoices: DataFrame, order_lines: DataFrame) -> DataFrame:
    """For every invoice the promotion that saves the guest most, and its discount; ties go to the smallest id.

    The promotions running on each day are listed first, a short list per calendar
    day.  Every invoice takes the list of its day and the sets of its order and
    picks the best in place, so invoices are never multiplied by promotions.
    """
    terms = with_conditions(promotions).filter(F.col("is_active") & F.col("readable") & F.col("kind").isin("percentage", "fixed"))
    kept = F.filter(F.coalesce("scopes", F.array()), lambda s: F.coalesce(s["object_type"] == "set", F.lit(False)))
    terms = terms.select(
        "promotion_id", "kind", "value", "min_total", "weekdays", "starts_on", "ends_on", "is_active",
        F.coalesce(F.exists("scopes", lambda s: F.coalesce(s["object_type"] == "all", F.lit(False))), F.lit(False)).alias("for_all"),
        F.transform(kept, lambda s: s["object_id"]).alias("sets"),
    )
    billed = invoices.select("invoice_id", "order_id", "gross", F.to_date("issued_at").alias("day"))
    due = runs_on(F.col("day")) & F.coalesce(F.array_contains("weekdays", F.weekday("day") + 1), F.col("weekdays").isNull())
    offer = F.struct("promotion_id", "kind", "value", "min_total", "for_all", "sets")
    offers = billed.select("day").distinct().join(F.broadcast(terms), due).groupBy("day").agg(F.collect_list(offer).alias("offers"))

    scoped = terms.select(F.explode("sets").alias("set_id")).distinct()
    sold = order_lines.select("order_id", "set_id").join(F.broadcast(scoped), "set_id", "left_semi")
    sold = sold.groupBy("order_id").agg(F.collect_set("set_id").alias("sold"))
    rows = billed.join(offers, "day", "left").join(sold, "order_id", "left")

    def fits(o: Column) -> Column:
        in_scope = o["for_all"] | F.coalesce(F.arrays_overlap(o["sets"], "sold"), F.lit(False))
        return in_scope & (o["min_total"].isNull() | (F.col("gross") >= o["min_total"]))

    saving = F.transform(
        F.filter("offers", fits),
        lambda o: F.struct((-discount_on(F.col("gross"), o["kind"], o["value"])).alias("less"), o["promotion_id"].alias("promotion_id")),
    )
    best = F.array_min(F.filter(saving, lambda s: s["less"] < 0))
    return rows.select("invoice_id", best.alias("best")).select(
        "invoice_id", "best.promotion_id", F.coalesce(-F.col("best.less"), F.lit(0)).cast("decimal(38,6)").alias("discount")
    )


# Reference SQL (DuckDB, tables registered as views).
PROMOTIONS_WITH_SCOPES_SQL = """
WITH scoped AS (
  SELECT promotion_id,
         list(struct_pack(object_type := object_type, object_id := nullif(object_id, 0))
              ORDER BY object_type NULLS FIRST, object_id NULLS FIRST) AS scopes
  FROM (SELECT DISTINCT promotion_id, s.object_type, s.object_id
        FROM (SELECT promotion_id, unnest(scopes) AS s FROM promotions))
  GROUP BY promotion_id)
SELECT p.promotion_id, promotion_name, kind, value, starts_on, ends_on, conditions, is_active,
       coalesce(scoped.scopes, []) AS scopes,
       row_number() OVER (ORDER BY ends_on DESC NULLS FIRST, p.promotion_id) AS position
FROM promotions p LEFT JOIN scoped USING (promotion_id)
"""

PROMOTION_IMPACT_SQL = """
WITH scoped AS (SELECT promotion_id, unnest(scopes) AS s FROM promotions),
sold AS (SELECT DISTINCT order_id, set_id FROM order_lines WHERE set_id IS NOT NULL),
covered AS (
  SELECT DISTINCT p.promotion_id, p.kind, p.value, i.invoice_id, i.gross
  FROM promotions p
  JOIN scoped USING (promotion_id)
  JOIN invoices i ON i.payment_status = 'paid'
   AND CAST(i.issued_at AS DATE) >= coalesce(p.starts_on, DATE '0001-01-01')
   AND CAST(i.issued_at AS DATE) <= coalesce(p.ends_on, DATE '9999-12-31')
  LEFT JOIN sold ON sold.order_id = i.order_id AND sold.set_id = s.object_id
  WHERE p.is_active AND (s.object_type = 'all' OR s.object_type = 'set' AND sold.set_id IS NOT NULL))
SELECT p.promotion_id, p.promotion_name, count(c.invoice_id) AS invoice_count,
       CAST(coalesce(sum(c.gross), 0) AS DECIMAL(38,2)) AS gross_total,
       CAST(coalesce(sum(CASE c.kind
         WHEN 'percentage' THEN least(CAST(c.gross * c.value AS DECIMAL(36,4)) * CAST(0.01 AS DECIMAL(2,2)), c.gross)
         WHEN 'fixed' THEN least(c.value, c.gross) ELSE 0 END), 0) AS DECIMAL(38,6)) AS discount_total
FROM promotions p LEFT JOIN covered c USING (promotion_id)
GROUP BY p.promotion_id, p.promotion_name
"""

BEST_PROMOTIONS_SQL = """
WITH stored AS (
  SELECT *, CASE WHEN trim(coalesce(conditions, '')) = '' THEN '{}' WHEN json_valid(conditions) THEN conditions END AS c
  FROM promotions),
readable AS (
  SELECT *, CAST(c ->> '$.min_total' AS DECIMAL(18,2)) AS least_total,
         CAST(c -> '$.weekdays' AS INTEGER[]) AS days
  FROM stored
  WHERE json_type(c) = 'OBJECT' AND len(list_filter(json_keys(c), lambda k: k NOT IN ('min_total', 'weekdays'))) = 0),
scoped AS (SELECT *, unnest(scopes) AS s FROM readable WHERE is_active),
sold AS (SELECT DISTINCT order_id, set_id FROM order_lines WHERE set_id IS NOT NULL),
savings AS (
  SELECT i.invoice_id, p.promotion_id,
         CASE p.kind WHEN 'percentage' THEN least(CAST(i.gross * p.value AS DECIMAL(36,4)) * CAST(0.01 AS DECIMAL(2,2)), i.gross)
                     WHEN 'fixed' THEN least(p.value, i.gross) ELSE 0 END AS discount
  FROM invoices i JOIN scoped p
    ON (p.starts_on IS NULL OR p.starts_on <= CAST(i.issued_at AS DATE))
   AND (p.ends_on IS NULL OR p.ends_on >= CAST(i.issued_at AS DATE))
   AND (p.least_total IS NULL OR i.gross >= p.least_total)
   AND (p.days IS NULL OR list_contains(p.days, isodow(i.issued_at)))
  LEFT JOIN sold ON sold.order_id = i.order_id AND sold.set_id = p.s.object_id
  WHERE p.s.object_type = 'all' OR p.s.object_type = 'set' AND sold.set_id IS NOT NULL),
best AS (
  SELECT invoice_id, promotion_id, discount FROM savings WHERE discount > 0
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY discount DESC, promotion_id) = 1)
SELECT i.invoice_id, b.promotion_id, CAST(coalesce(b.discount, 0) AS DECIMAL(38,6)) AS discount
FROM invoices i LEFT JOIN best b USING (invoice_id)
"""
