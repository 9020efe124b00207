"""Compare a Spark result with reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "tiers dish_categories dishes buffet_sets set_menu promotions roles employees areas dining_tables customers bookings "
    "booking_history sales_orders order_lines invoices"
).split()


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f")
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "asDict"):
        return tuple((k, _norm(v)) for k, v in value.asDict().items())
    if isinstance(value, dict):
        return tuple((k, _norm(v)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _normalise(rows) -> list[tuple]:
    out = []
    for row in rows:
        out.append(tuple(_norm(v) for v in row))
    return sorted(out, key=repr)


def assert_matches(df, sql: str, root: str) -> int:
    """Assert equal column names and equal multisets of rows; return the row count."""
    names, expected = duck_rows(sql, root)
    assert df.columns == names, (df.columns, names)
    got = _normalise(df.collect())
    want = _normalise(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
    return len(got)


def schema_of(df) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
