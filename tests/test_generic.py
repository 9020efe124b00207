"""Generic helpers and document rendering."""

from __future__ import annotations

import datetime as dt
import html
import re
from decimal import Decimal

from pyspark.sql import functions as F

from trencher.functions import expressions as X
from trencher.operators import documents, generic
from trencher.sources import schemas


def test_find_rows_null_matches_nothing_and_limit_zero_means_all(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, None)], "k bigint, v string")
    assert generic.find_rows(df, {"v": None}).count() == 0
    assert [r.k for r in generic.find_rows(df, {"v": "a"}, [F.col("k").desc()], limit=0).collect()] == [2, 1]
    assert [r.k for r in generic.find_rows(df, {}, [F.col("k")], limit=1, offset=1).collect()] == [2]
    assert generic.count_where(df, {"v": "a"}).first().row_count == 2


def test_lookup_run_sql_and_backfill(spark):
    df = spark.createDataFrame([(1, None), (2, "bank")], "k bigint, payment_method string")
    keys = spark.createDataFrame([(2,), (2,), (5,)], "k bigint")
    assert [r.k for r in generic.lookup_by_keys(df, keys, "k").collect()] == [2]
    out = generic.run_sql(spark, "SELECT count(*) AS n FROM t WHERE k > :low", {"t": df}, {"low": 1})
    assert out.first().n == 1
    filled = generic.backfill_column(df, "payment_method", "cash", "string")
    assert sorted(r.payment_method for r in filled.collect()) == ["bank", "cash"]
    added = generic.backfill_column(df, "table_id", None, "bigint")
    assert added.schema["table_id"].dataType.simpleString() == "bigint"


def test_money_format(spark):
    row = spark.range(1).select(X.format_money(F.lit(Decimal("1234567.50"))).alias("m")).first()
    assert row.m == "1.234.567,5₫"


def test_rendered_invoice_round_trips(spark):
    # Made-up invoice for the test, with markup characters in the note and a name.
    inv = spark.createDataFrame([(7, 10, Decimal("200"), Decimal("0"), Decimal("5"), "paid", dt.datetime(2025, 2, 3), None, None, None)],
                                schemas.INVOICES)
    orders = spark.createDataFrame([(10, None, "<b>no ice</b> & hot", dt.datetime(2025, 2, 3), None, None)], schemas.SALES_ORDERS)
    lines = spark.createDataFrame([(1, 10, 1, None, 2, Decimal("100"), Decimal("200"))], schemas.ORDER_LINES)
    dishes = spark.createDataFrame([(1, "Trà <đá>", 1, Decimal("100"), "available", False, None, None)], schemas.DISHES)
    sets = spark.createDataFrame([], schemas.BUFFET_SETS)
    st = documents.invoice_statements(inv, orders, lines, dishes, sets)
    page = documents.render_invoices(st).first().html
    assert "<b>" not in page and html.unescape(re.search(r"Ghi chú: (.*?)</p>", page).group(1)) == "<b>no ice</b> & hot"
    assert "Trà &lt;đá&gt;" in page and "Giảm giá" not in page and "Phụ thu: 5₫" in page
    assert "Trạng thái: Đã thanh toán" in page and "Tổng cộng: 205₫" in page and page.startswith('<article class="invoice"><h1>HD7</h1>')


def test_every_invoice_and_order_gets_a_document(spark, sf01):
    from trencher.plans import jobs
    from trencher.sources.tables import load_table

    docs = jobs.invoice_documents(spark, sf01)
    assert docs.count() == load_table(spark, sf01, "invoices").count()
    assert docs.filter(~F.col("html").startswith('<article class="invoice">')).count() == 0
    tickets = jobs.kitchen_ticket_documents(spark, sf01)
    assert tickets.count() == load_table(spark, sf01, "sales_orders").count()


def test_format_time_styles(spark):
    row = spark.range(1).select(
        *[X.format_time(F.lit("2026-07-01 19:05:09").cast("timestamp_ntz"), s).alias(s) for s in X.TIME_STYLES]
    ).first()
    assert (row.iso, row.day_minute, row.date) == ("2026-07-01 19:05:09", "01/07/2026 19:05", "01/07/2026")
