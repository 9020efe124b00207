"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows up to which a table may be broadcast; larger ones are joined by shuffle.
MOST_BROADCAST_ROWS = 500_000
#: Name of the column that tells rows apart where ids may not.
ROW_KEY = "_row_key"


def one_row_per_id(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with one row per id: of rows that repeat an id the least one, by text first, counts.

    Rows without an id cannot be named in a result and are left out.  Texts are
    shuffled only if an id does repeat.
    """
    docs = docs.where(F.col(id_column).isNotNull())
    if docs.groupBy(id_column).count().where("count > 1").isEmpty():
        return docs
    rest = sorted((name for name in docs.columns if name != id_column), key=lambda name: name != "text")
    least = docs.groupBy(id_column).agg(F.min(F.struct(*[F.col(f"`{name}`") for name in rest])).alias("row"))
    return least.select(id_column, "row.*").select(*[f"`{name}`" for name in docs.columns])


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with ``ROW_KEY``, unique for each row and in the order of doc_id, null last.

    It is the doc_id itself unless one is null or repeats; only then are rows sorted and written.
    """
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return docs.withColumn(ROW_KEY, F.col("doc_id"))
    rows = docs.withColumn(ROW_KEY, F.monotonically_increasing_id()).orderBy(F.col("doc_id").asc_nulls_last(), ROW_KEY)
    return stored(rows.withColumn(ROW_KEY, F.monotonically_increasing_id()), "keyed")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back, which cuts its lineage."""
    folder = df.sparkSession.conf.get("spark.checkpoint.dir").rstrip("/")
    path = f"{folder}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df``, a stored table, marked for broadcast if it has few enough rows."""
    return F.broadcast(df) if df.limit(MOST_BROADCAST_ROWS + 1).count() <= MOST_BROADCAST_ROWS else df
