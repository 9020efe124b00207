"""Text search through a stored index of three-letter pieces.

A search for ``%term%`` reads the index entries of the term's pieces, fetches the
rows that have them all, and tests those rows with the pattern itself.  So it
finds what a search over the whole table finds.  A term without three letters in
a row, wildcards aside, has no pieces and is searched in all rows.

Rows and entries lie in numbered folders: entries by their piece, rows by their key.
A search opens only the folders that it needs.
"""

from __future__ import annotations

import re
import zlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trencher.operators.listings import search_pattern

PIECE = 3
FOLDERS = 64
FOLDER = "folder"


class SearchIndex(NamedTuple):
    """Stored rows, their ``key``, the searched ``columns`` and the index entries (piece, key)."""

    rows: DataFrame
    entries: DataFrame
    key: str
    columns: list[str]


def _pieces(text: Column) -> Column:
    starts = F.when(F.char_length(text) >= PIECE, F.sequence(F.lit(1), F.char_length(text) - (PIECE - 1)))
    return F.coalesce(F.transform(starts, lambda at: F.substring(text, at, F.lit(PIECE))), F.array().cast("array<string>"))


def term_pieces(term: str) -> list[str]:
    """The pieces that every match of ``%term%`` must hold."""
    literal = re.split(r"[%_\\]", f"%{term}%".lower())
    return sorted({part[at : at + PIECE] for part in literal for at in range(len(part) - PIECE + 1)})


def write_search_index(rows: DataFrame, key: str, columns: list[str], path: str) -> SearchIndex:
    """Store ``rows`` and the index of their text ``columns`` under ``path``, a new folder; ``key`` is unique and never null."""
    folder = F.pmod(F.xxhash64(key), F.lit(FOLDERS)).cast("int")
    placed = rows.withColumn(FOLDER, folder).repartitionByRange(FOLDER, key).sortWithinPartitions(FOLDER, key)
    placed.write.mode("errorifexists").partitionBy(FOLDER).parquet(f"{path}/rows")
    pieces = F.array_distinct(F.concat(*[_pieces(F.lower(F.col(column))) for column in columns]))
    entries = rows.select(key, F.explode(pieces).alias("piece")).withColumn(FOLDER, (F.crc32("piece") % FOLDERS).cast("int"))
    # The key in the range splits pieces that very many rows hold.
    entries = entries.repartitionByRange(FOLDER, "piece", key).sortWithinPartitions(FOLDER, "piece", key)
    entries.write.mode("errorifexists").partitionBy(FOLDER).parquet(f"{path}/entries")
    return open_search_index(rows.sparkSession, rows.schema, key, columns, path)


def open_search_index(spark: SparkSession, schema: T.StructType, key: str, columns: list[str], path: str) -> SearchIndex:
    """An index written by :func:`write_search_index` for rows of ``schema``."""
    number = T.StructField(FOLDER, T.IntegerType())
    entry = T.StructType([T.StructField(key, schema[key].dataType), T.StructField("piece", T.StringType()), number])
    stored = spark.read.schema(T.StructType([*schema.fields, number])).parquet(f"{path}/rows")
    return SearchIndex(stored, spark.read.schema(entry).parquet(f"{path}/entries"), key, columns)


def search(index: SearchIndex, term: str) -> DataFrame:
    """The stored rows in which any indexed column matches ``%term%``, whatever the case; ``%`` and ``_`` are wildcards."""
    pieces = term_pieces(term)
    rows = index.rows
    if pieces:
        folders = sorted({zlib.crc32(piece.encode()) % FOLDERS for piece in pieces})
        holders = (
            index.entries.filter(F.col(FOLDER).isin(folders) & F.col("piece").isin(pieces))
            .groupBy(index.key)
            .agg(F.count(F.lit(1)).alias("_held"))
            .filter(F.col("_held") == len(pieces))
            .select(index.key, F.pmod(F.xxhash64(index.key), F.lit(FOLDERS)).cast("int").alias(FOLDER))
        )
        rows = rows.join(holders, [FOLDER, index.key], "left_semi")
    return search_pattern(rows, index.columns, term).drop(FOLDER)


# Reference SQL (DuckDB, tables registered as views).
INDEXED_CUSTOMER_SEARCH_SQL = """
SELECT customer_id, full_name, phone, email FROM customers
WHERE is_deleted = false AND (full_name ILIKE '%nguy_n%' OR phone ILIKE '%nguy_n%' OR email ILIKE '%nguy_n%')
"""
