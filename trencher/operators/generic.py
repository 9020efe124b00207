"""Small generic building blocks over any table: equality lookups, key
lookups, sorted listings, row counts, parameterised SQL and column backfills.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _equal_all(equals: Mapping[str, object]) -> Column:
    """AND of ``column = value``; a NULL value matches nothing, as in SQL."""
    cond = F.lit(True)
    for column, value in equals.items():
        cond = cond & (F.lit(False) if value is None else (F.col(column) == F.lit(value)))
    return cond


def find_rows(
    df: DataFrame,
    equals: Mapping[str, object] | None = None,
    order: list[Column] | None = None,
    limit: int = 0,
    offset: int = 0,
) -> DataFrame:
    """Rows matching every equality, optionally sorted and sliced; ``limit`` 0 means all.

    ``limit=1`` is a find-one.  Add the key to ``order`` for a repeatable
    slice.  Spark plans a sorted slice as a top-k, not a full sort.
    """
    out = df.filter(_equal_all(equals or {}))
    if order:
        out = out.orderBy(*order)
    if offset:
        out = out.offset(offset)
    if limit:
        out = out.limit(limit)
    return out


def count_where(df: DataFrame, equals: Mapping[str, object] | None = None) -> DataFrame:
    """One row: the number of rows matching every equality."""
    return df.filter(_equal_all(equals or {})).agg(F.count(F.lit(1)).alias("row_count"))


def lookup_by_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose key is among ``keys`` (a semi join; each row at most once)."""
    return df.join(keys.select(key), key, "left_semi")


def sorted_listing(df: DataFrame, name: str, key: str) -> DataFrame:
    """All rows by name, ties by key."""
    return df.orderBy(F.col(name).asc_nulls_last(), F.col(key).asc())


def run_sql(spark: SparkSession, text: str, views: Mapping[str, DataFrame], args: Mapping[str, object] | None = None) -> DataFrame:
    """Run parameterised SQL over the given DataFrames registered as temporary views.

    Parameters are bound by name (``:name``) by Spark, never pasted into the
    text.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=dict(args or {}))


def backfill_column(df: DataFrame, column: str, default: object, dtype: str) -> DataFrame:
    """Add ``column`` when absent and fill its NULLs with ``default`` (None keeps NULLs)."""
    value = F.lit(default).cast(dtype)
    if column not in df.columns:
        return df.withColumn(column, value)
    return df.withColumn(column, F.coalesce(F.col(column).cast(dtype), value))
