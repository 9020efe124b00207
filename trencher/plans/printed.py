"""Reports as printed: numbered rows plus a grand-total row, and file exports.

The total row is a global aggregate over the report's rows (one row per
dish, table or month), unioned under the numbered rows.  It always exists,
with zeros on an empty report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trencher.functions import expressions as X
from trencher.operators import revenue, sales, venues
from trencher.operators.paging import number_rows
from trencher.sources.tables import export_report


def with_total_row(rows: DataFrame, sums: dict[str, str], columns: list[str]) -> DataFrame:
    """``rows`` (already carrying ``row_no``) plus one total row of column sums.

    ``sums`` maps each summed column to its output type; other columns are
    NULL on the total row.  Sums of an empty report are 0.
    """
    numbered = rows.withColumn("is_total", F.lit(False))
    totals = rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in sums.items()])
    fields = {f.name: f.dataType for f in numbered.schema.fields}
    total = totals.select(
        *[
            F.col(c).alias(c) if c in sums else (F.lit(True) if c == "is_total" else F.lit(None).cast(fields[c])).alias(c)
            for c in columns
        ]
    )
    return numbered.select(*[F.col(c).cast(total.schema[c].dataType) if c in sums else F.col(c) for c in columns]).unionByName(total)


def dish_report_with_totals(invoices, order_lines, dishes, dish_categories, first_day, last_day) -> DataFrame:
    """Dish revenue rows numbered by rank, unknown categories labelled, plus totals."""
    report = sales.revenue_by_dish(invoices, order_lines, dishes, dish_categories, first_day, last_day)
    rows = report.select(
        F.col("rank").alias("row_no"), "dish_id", "dish_name",
        F.coalesce("category_name", F.lit(X.UNKNOWN_LABEL)).alias("category_name"),
        "total_quantity", "total_revenue", "order_count", "avg_price",
    )
    columns = ["row_no", "is_total", "dish_id", "dish_name", "category_name", "total_quantity", "total_revenue",
               "order_count", "avg_price"]
    return with_total_row(
        rows, {"total_quantity": "bigint", "total_revenue": "decimal(38,2)", "order_count": "bigint"}, columns
    )


def table_report_with_totals(dining_tables, areas, sales_orders, invoices, first_day, last_day) -> DataFrame:
    """Table performance rows numbered by rank, missing areas labelled, plus totals."""
    report = venues.table_performance(dining_tables, areas, sales_orders, invoices, first_day, last_day)
    rows = report.select(
        F.col("rank").alias("row_no"), "table_id",
        F.coalesce("area_name", F.lit(X.UNKNOWN_AREA_LABEL)).alias("area_name"),
        "seats", "order_count", "revenue",
    )
    columns = ["row_no", "is_total", "table_id", "area_name", "seats", "order_count", "revenue"]
    return with_total_row(rows, {"order_count": "bigint", "revenue": "decimal(38,2)"}, columns)


def daily_report_with_totals(invoices: DataFrame, first_day, last_day) -> DataFrame:
    """Daily paid revenue detail numbered by date, plus a total row.

    The total's invoice and order counts are sums of the daily distinct
    counts, not fresh distinct counts over the whole period.
    """
    daily = revenue.daily_revenue_detail(invoices, first_day, last_day)
    rows = number_rows(daily, [F.col("day")], "row_no").withColumn("row_no", F.col("row_no").cast("int"))
    columns = ["row_no", "is_total", "day", "invoice_count", "order_count", "revenue"]
    return with_total_row(
        rows.select("row_no", "day", "invoice_count", "order_count", "revenue"),
        {"invoice_count": "bigint", "order_count": "bigint", "revenue": "decimal(38,2)"},
        columns,
    )


def set_report_with_totals(invoices, order_lines, buffet_sets, first_day, last_day) -> DataFrame:
    """Set revenue rows numbered by rank, plus totals."""
    report = sales.revenue_by_set(invoices, order_lines, buffet_sets, first_day, last_day)
    rows = report.select(
        F.col("rank").alias("row_no"), "set_id", "set_name", "total_quantity", "total_revenue", "order_count",
        "avg_price",
    )
    columns = ["row_no", "is_total", "set_id", "set_name", "total_quantity", "total_revenue", "order_count", "avg_price"]
    return with_total_row(
        rows, {"total_quantity": "bigint", "total_revenue": "decimal(38,2)", "order_count": "bigint"}, columns
    )


def monthly_revenue_document(invoices: DataFrame, year: int) -> DataFrame:
    """Twelve month rows of paid revenue (gaps as 0) numbered by month, plus totals."""
    months = revenue.dense_monthly_revenue(invoices, year)
    rows = months.select(F.col("month").alias("row_no"), "month", "invoice_count", "revenue")
    total = with_total_row(rows, {"invoice_count": "bigint", "revenue": "decimal(38,2)"},
                           ["row_no", "is_total", "month", "invoice_count", "revenue"])
    return total.select("row_no", "month", "invoice_count", "revenue")


def export_document(df: DataFrame, path: str) -> DataFrame:
    """Write the rows as JSON lines with NULL fields kept, and return them read back."""
    export_report(df.coalesce(1), path, "json")
    return df.sparkSession.read.schema(df.schema).json(path)


# Reference SQL (DuckDB, tables registered as views) for the reporting year.
DISH_REPORT_WITH_TOTALS_SQL = f"""
WITH r AS ({sales.DISH_REVENUE_SQL})
SELECT rank AS row_no, false AS is_total, dish_id, dish_name, coalesce(category_name, 'unknown') AS category_name,
       total_quantity, CAST(total_revenue AS DECIMAL(38,2)) AS total_revenue, order_count, avg_price
FROM r
UNION ALL
SELECT NULL, true, NULL, NULL, NULL, CAST(coalesce(sum(total_quantity), 0) AS BIGINT),
       CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(38,2)), CAST(coalesce(sum(order_count), 0) AS BIGINT), NULL
FROM r
"""

TABLE_REPORT_WITH_TOTALS_SQL = f"""
WITH r AS ({venues.TABLE_PERFORMANCE_SQL})
SELECT rank AS row_no, false AS is_total, table_id, coalesce(area_name, 'Không xác định') AS area_name, seats,
       order_count, CAST(revenue AS DECIMAL(38,2)) AS revenue
FROM r
UNION ALL
SELECT NULL, true, NULL, NULL, NULL, CAST(coalesce(sum(order_count), 0) AS BIGINT),
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2))
FROM r
"""

MONTHLY_REVENUE_DOCUMENT_SQL = """
WITH m AS (
  SELECT CAST(g.month AS INTEGER) AS month,
         CAST(count(DISTINCT i.invoice_id) AS BIGINT) AS invoice_count,
         CAST(coalesce(sum(i.gross - coalesce(i.discount, 0) + coalesce(i.surcharge, 0)), 0) AS DECIMAL(38,2)) AS revenue
  FROM range(1, 13) AS g(month)
  LEFT JOIN (SELECT DISTINCT * FROM invoices
             WHERE payment_status = 'paid' AND year(issued_at) = 2025) i ON month(i.issued_at) = g.month
  GROUP BY g.month)
SELECT month AS row_no, month, invoice_count, revenue FROM m
UNION ALL
SELECT NULL, NULL, CAST(sum(invoice_count) AS BIGINT), CAST(sum(revenue) AS DECIMAL(38,2)) FROM m
"""

DAILY_REPORT_WITH_TOTALS_SQL = f"""
WITH r AS ({revenue.DAILY_REVENUE_DETAIL_SQL})
SELECT CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS row_no, false AS is_total, day,
       invoice_count, order_count, revenue
FROM r
UNION ALL
SELECT NULL, true, NULL, CAST(coalesce(sum(invoice_count), 0) AS BIGINT), CAST(coalesce(sum(order_count), 0) AS BIGINT),
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2))
FROM r
"""

SET_REPORT_WITH_TOTALS_SQL = f"""
WITH r AS ({sales.SET_REVENUE_SQL})
SELECT rank AS row_no, false AS is_total, set_id, set_name, total_quantity,
       CAST(total_revenue AS DECIMAL(38,2)) AS total_revenue, order_count, avg_price
FROM r
UNION ALL
SELECT NULL, true, NULL, NULL, CAST(coalesce(sum(total_quantity), 0) AS BIGINT),
       CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(38,2)), CAST(coalesce(sum(order_count), 0) AS BIGINT), NULL
FROM r
"""
