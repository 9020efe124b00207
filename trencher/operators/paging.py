"""Global positions and pages for listings of any size.

A window with no partition key moves every row into one task.  Instead the
listing is sorted (range-partitioned by the sort keys), each row takes its
index within its partition, and a per-partition offset is added.  Only the
partition counts, one row per partition, are combined in one place.

The sorted, indexed rows are checkpointed to the shared checkpoint folder
before counting, so the counts and the rows come from one materialisation:
a re-run of a lost task cannot reorder rows against the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trencher.sources.tables import shared_folder

_PID, _IDX = "_pid", "_idx"


def number_rows(df: DataFrame, order: list[Column], name: str = "position", with_total: str | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (a total order).

    With ``with_total``, also add that column holding the number of rows.
    """
    shared_folder(df.sparkSession)
    ordered = df.orderBy(*order)
    indexed = ordered.select(
        "*",
        F.spark_partition_id().alias(_PID),
        # monotonically_increasing_id is (partition << 33) + index in partition.
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)).alias(_IDX),
    ).checkpoint(eager=True)
    counts = indexed.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a tiny table, so the running sum and the
    # broadcast back to the rows are bounded by the partition count.
    running = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PID,
        F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(F.lit(1))).alias("_total"),
    )
    out = indexed.join(F.broadcast(offsets), _PID, "inner").withColumn(name, F.col("_offset") + F.col(_IDX) + 1)
    if with_total:
        out = out.withColumn(with_total, F.col("_total").cast("bigint"))
    return out.drop(_PID, _IDX, "_offset", "_total")


def page_of(position: Column, size: int) -> Column:
    """Page number of a 1-based position, ``ceil(position / size)``."""
    return F.floor((position - 1) / F.lit(size)).cast("bigint") + 1


def paginate(df: DataFrame, order: list[Column], size: int, page: int | None = None) -> DataFrame:
    """Positions, page numbers and the total; with ``page``, only that page's rows.

    Adds ``position``, ``page``, ``total_rows``, ``total_pages``, ``has_next``
    and ``has_prev``.
    """
    numbered = number_rows(df, order, "position", with_total="total_rows")
    total_pages = F.ceil(F.col("total_rows") / F.lit(size)).cast("bigint")
    out = (
        numbered.withColumn("page", page_of(F.col("position"), size))
        .withColumn("total_pages", total_pages)
        .withColumn("has_next", F.col("page") < F.col("total_pages"))
        .withColumn("has_prev", F.col("page") > 1)
    )
    if page is not None:
        out = out.filter(F.col("page") == page)
    return out


def ids_above(df: DataFrame, key: str, base: int, name: str) -> DataFrame:
    """New ids ``base + 1``, ``base + 2`` and so on, one per row in the order of the unique ``key``."""
    numbered = number_rows(df, [F.col(key)], "_n")
    return numbered.withColumn(name, (F.lit(base) + F.col("_n")).cast("bigint")).drop("_n")
