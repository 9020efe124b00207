"""Exact deduplication by distributed radix partitioning, most significant bytes first.

Texts are equal if they are identical once each run of white space is one
space.  A text is read as a string of digits: its length, then its bytes in
digits that grow from round to round.  Each round splits every group by the
next digit; texts that stand alone leave, and groups whose texts have ended are
groups of copies.  Bytes are compared as they are, so no digest decides.

A digit is counted per group and task before the shuffle, so thousands of
copies arrive as a few rows.  Null and empty texts are equal to each other.
In reports, rows that repeat a doc_id count once (see ``one_row_per_id``);
``without_copies`` removes real copies only, whatever their ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trencher.llm.common import ROW_KEY, one_row_per_id, stored, with_row_keys

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Bytes of the digit that follows the length, and how much longer each later digit is.
FIRST_DIGIT, SECOND_DIGIT, GROWTH = 32, 4096, 16


def normalised(text: str = "text") -> F.Column:
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, " ")


def copies(docs: DataFrame) -> DataFrame:
    """Every document that has a copy: doc_id, keep_id (the group's smallest id), group_size."""
    texts = docs.select("doc_id", normalised().cast("binary").alias("rest")).withColumn("length", F.octet_length("rest"))
    digit = [F.col("length"), F.substring("rest", 1, FIRST_DIGIT).alias("digit")]
    groups = texts.groupBy(*digit).agg(F.min("doc_id").alias("group"), F.count("*").alias("size")).where("size > 1")
    # Ids first, then texts: only documents that are not alone carry their text on.
    together = texts.select("doc_id", *digit).join(groups, ["length", "digit"]).select("doc_id", "group", "size")
    left = stored(texts.join(together, "doc_id").withColumn("rest", F.expr(f"substring(rest, {FIRST_DIGIT + 1})")), "radix")
    ended, at, width = [], FIRST_DIGIT, SECOND_DIGIT
    while True:
        ended.append(left.where(F.col("length") <= at).select("doc_id", F.col("group").alias("keep_id"), F.col("size").alias("group_size")))
        left = left.where(F.col("length") > at)
        if left.isEmpty():
            break
        left = left.withColumn("digit", F.substring("rest", 1, width)).drop("size")
        groups = left.groupBy("group", "digit").agg(F.min("doc_id").alias("next"), F.count("*").alias("size")).where("size > 1")
        left = left.join(groups, ["group", "digit"]).select(
            "doc_id", F.col("next").alias("group"), "size", "length", F.expr(f"substring(rest, {width + 1})").alias("rest")
        )
        left, at, width = stored(left, "radix"), at + width, width * GROWTH
    found = ended[0]
    for part in ended[1:]:
        found = found.unionByName(part)
    return found


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: keep_id, group_size, kept and the digest of its normalised text."""
    docs = one_row_per_id(docs.select("doc_id", "text"))
    digests = docs.select("doc_id", F.sha2(normalised().cast("binary"), 256).alias("text_sha256"))
    keep = F.coalesce("keep_id", "doc_id")
    return digests.join(copies(docs), "doc_id", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (keep == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with only the smallest id of each group of equal texts."""
    rows = with_row_keys(docs)
    extra = copies(rows.select(F.col(ROW_KEY).alias("doc_id"), "text")).where("keep_id <> doc_id").select(F.col("doc_id").alias(ROW_KEY))
    return rows.join(extra, ROW_KEY, "left_anti").select(*[f"`{name}`" for name in docs.columns])


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of equal texts among all ``documents``."""
    return exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
