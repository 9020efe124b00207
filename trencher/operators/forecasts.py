"""Daily revenue of each area, forecast from its level and the chain's week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trencher.functions import expressions as X

HORIZON_DAYS = 28
# A week counts half as much as one half a year later: areas change slowly, and single days vary much.
WEEKLY_DECAY = 0.5 ** (1 / 26)


def area_revenue_by_day(invoices: DataFrame, sales_orders: DataFrame, dining_tables: DataFrame) -> DataFrame:
    """Paid revenue by area and issue date; days without any are left out."""
    zero = F.lit(0)
    net = F.coalesce("gross", zero) - F.coalesce("discount", zero) + F.coalesce("surcharge", zero)
    paid = invoices.filter((F.col("payment_status") == X.PAID) & F.col("issued_at").isNotNull())
    placed = sales_orders.filter("table_id IS NOT NULL").select("order_id", "table_id").join(dining_tables.select("table_id", "area_id"), "table_id")
    return (
        paid.select("order_id", F.to_date("issued_at").alias("day"), net.alias("net"))
        .join(placed, "order_id")
        .groupBy("area_id", "day")
        .agg(F.sum("net").cast("decimal(38,2)").alias("revenue"))
    )


def forecast_days(areas: DataFrame, daily: DataFrame, first_day: dt.date, days: int = HORIZON_DAYS) -> DataFrame:
    """``area_id``, ``day`` and ``forecast`` for ``days`` days from ``first_day`` on, from earlier days of ``daily`` only.

    An area's level is its mean daily revenue since its first sale, recent weeks
    counting more.  The weekday pattern is that of all areas together, because one area's is mostly noise.
    """
    age = F.date_diff(X.day(first_day), F.col("day")) - 1
    past = daily.filter(F.col("day") < X.day(first_day)).select(
        "area_id", F.weekday("day").alias("weekday"), age.alias("age"),
        (F.col("revenue").cast("double") * F.pow(F.lit(WEEKLY_DECAY), F.floor(age / 7))).alias("weighed"),
    )
    # Sum of the weights of all days since the first sale, with or without revenue.
    weeks, rest = F.floor((F.max("age") + 1) / 7), F.pmod(F.max("age") + 1, F.lit(7))
    faded = F.pow(F.lit(WEEKLY_DECAY), weeks)
    levels = past.groupBy("area_id").agg((F.sum("weighed") / (7 * (1 - faded) / (1 - WEEKLY_DECAY) + rest * faded)).alias("level"))
    # Seven rows at most.
    week = {row.weekday: max(row.total, 0.0) for row in past.groupBy("weekday").agg(F.sum("weighed").alias("total")).collect()}
    total = sum(week.values())
    dates = [first_day + dt.timedelta(days=n) for n in range(days)]
    shape = [(d, 7 * week.get(d.weekday(), 0.0) / total if total else 1.0) for d in dates]
    pattern = F.array(*[F.struct(X.day(d).alias("day"), F.lit(factor).alias("factor")) for d, factor in shape])
    return (
        areas.select("area_id", F.explode(pattern).alias("_on"))
        .join(levels, "area_id", "left")
        .select("area_id", "_on.day", F.greatest(F.coalesce("level", F.lit(0.0)) * F.col("_on.factor"), F.lit(0.0)).alias("forecast"))
    )


def forecast_revenue(areas: DataFrame, daily: DataFrame, first_day: dt.date, days: int = HORIZON_DAYS) -> DataFrame:
    """Forecasts from ``first_day`` on, and those the method would have made ``days`` days earlier beside what came.

    ``daily`` is the table of :func:`area_revenue_by_day`; it is read several times, so pass it stored.
    """
    start = first_day - dt.timedelta(days=days)
    tried = (
        forecast_days(areas, daily, start, days)
        .join(daily.filter((F.col("day") >= X.day(start)) & (F.col("day") < X.day(first_day))), ["area_id", "day"], "left")
        .select("area_id", "day", "forecast", F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("actual"))
    )
    coming = forecast_days(areas, daily, first_day, days).withColumn("actual", F.lit(None).cast("decimal(38,2)"))
    return tried.unionByName(coming)
