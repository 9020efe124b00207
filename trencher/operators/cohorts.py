"""How many of the customers won in a month come back later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trencher.functions import expressions as X

VISITED = ("completed", "in_use")


def customer_retention(bookings: DataFrame, until: dt.datetime) -> DataFrame:
    """Returning customers of each first-visit month, for every month from then on that began before ``until``.

    A visit is a booking of a registered customer whose guests came.  Visits shrink to one
    row per customer and month before first visits are looked up, so the calendar bounds
    what one customer brings to a task.
    """
    month = F.trunc(F.to_date("starts_at"), "month")
    monthly = (
        bookings.filter(F.col("customer_id").isNotNull() & F.col("status").isin(*VISITED) & (F.col("starts_at") < X.ts(until)))
        .groupBy("customer_id", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    cells = (
        monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("returned"), F.sum("visits").alias("visits"))
    )
    cohorts = cells.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("returned", "visits")))).alias("seen")
    )
    last = X.day((until - dt.timedelta(microseconds=1)).date().replace(day=1))
    months = F.sequence("cohort_month", last, F.expr("INTERVAL 1 MONTH"))
    size = F.col("seen")[F.col("cohort_month")]["returned"]
    dense = cohorts.select("cohort_month", size.alias("cohort_size"), "seen", F.posexplode(months).alias("months_since", "month"))
    found = F.try_element_at("seen", F.col("month"))
    returned = F.coalesce(found["returned"], F.lit(0))
    return dense.select(
        "cohort_month", "months_since", "cohort_size", returned.alias("returned"),
        F.coalesce(found["visits"], F.lit(0)).alias("visits"), (returned / F.col("cohort_size")).alias("share"),
    )


# Reference SQL (DuckDB, tables registered as views).
CUSTOMER_RETENTION_SQL = """
WITH visits AS (
  SELECT customer_id, CAST(date_trunc('month', starts_at) AS DATE) AS month FROM bookings
  WHERE customer_id IS NOT NULL AND status IN ('completed', 'in_use') AND starts_at < TIMESTAMP '2026-07-01 00:00:00'),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM visits GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1),
grid AS (SELECT cohort_month, cohort_size, CAST(unnest(generate_series(cohort_month, DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS month FROM sizes),
seen AS (SELECT cohort_month, month, count(DISTINCT customer_id) AS returned, count(*) AS visits FROM visits JOIN firsts USING (customer_id) GROUP BY 1, 2)
SELECT g.cohort_month, CAST(date_diff('month', g.cohort_month, g.month) AS INT) AS months_since, g.cohort_size,
       coalesce(s.returned, 0) AS returned, coalesce(s.visits, 0) AS visits, coalesce(s.returned, 0) / g.cohort_size AS share
FROM grid g LEFT JOIN seen s ON s.cohort_month = g.cohort_month AND s.month = g.month
"""
