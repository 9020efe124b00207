"""Spreading large tables over enough tasks.

Spark merges small shuffle partitions by their compressed size.  Sorted or
repetitive keys compress so well that one task may then hold many millions of
rows in its sorts and hash tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Tables up to this many rows are left to Spark.
SMALL_TABLE_ROWS = 2_000_000
#: Rows of a large table for each task.
ROWS_PER_TASK = 500_000


def spread_by_key(df: DataFrame, key: str, beside: DataFrame | None = None, least: int | None = None) -> DataFrame:
    """``df`` dealt out by ``key`` to a number of tasks that grows with its rows, if they are many.

    With ``beside``, a larger table that ``df`` is joined with, that table's rows count.
    A join by the key keeps the number for both sides if ``df`` is its right side.  The
    key should have many values, none of them with a large part of the rows of ``df``.

    There are at least ``least`` tasks, by default as many as Spark's shuffles have.  A
    low number suits rows that are then written, as each task writes files of its own.
    """
    rows = (df if beside is None else beside).count()
    if rows <= SMALL_TABLE_ROWS:
        return df
    if least is None:
        least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, rows // ROWS_PER_TASK + 1), key)
