"""Benchmark decontamination: find test items that stand inside documents.

An item is contained in a document if at least 0.8 of its distinct shingles of
five words occur there.  Words are runs of letters and digits, lower-cased.

Documents are far longer than items, so the usual similarity of whole sketches
says little.  Items are split by size instead, and each gets as sketch its
smallest shingle hashes (MinHash), one more than an item of its size class may
miss.  A document that contains the item therefore holds at least one of them.
Documents found this way are compared with the item shingle by shingle.

Items and documents with fewer than five words (null and empty ones too) have no
shingle and match nothing.  In reports, repeated rows and ids are named once and
documents without an id are left out; ``without_benchmark`` judges every row by itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trencher.llm.common import ROW_KEY, broadcast_if_small, stored, with_row_keys

SHINGLE_WORDS, LEAST_SHARE = 5, 0.8


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def shingles(text_words: Column, of: Callable[[Column], Column]) -> Column:
    """``of`` applied to each run of five words; null if there is none.

    The words are bound to a variable, else they would be split anew for every run.
    """

    def runs(own: Column) -> Column:
        last = F.size(own) - (SHINGLE_WORDS - 1)
        return F.when(last >= 1, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: of(F.slice(own, i, SHINGLE_WORDS))))

    return F.get(F.transform(F.array(text_words), runs), F.lit(0))


def item_shingles(items: DataFrame) -> DataFrame:
    """Per item id its distinct shingles, as text."""
    split = items.where("item_id IS NOT NULL").select("item_id", words(F.col("text")).alias("words"))
    found = split.select("item_id", F.array_distinct(shingles(F.col("words"), lambda run: F.array_join(run, " "))).alias("item"))
    return found.where("item IS NOT NULL").dropDuplicates(["item_id", "item"])


def sketches(found: DataFrame) -> DataFrame:
    """The smallest shingle hashes of each item: enough for its size class."""
    size_class = F.pow(F.lit(2), F.ceil(F.log2(F.size("item"))))
    needed = F.floor(size_class * (1 - LEAST_SHARE) + 1e-9) + 1
    hashes = F.array_sort(F.transform("item", lambda shingle: F.xxhash64(F.split(shingle, " "))))
    return found.select("item_id", F.explode(F.slice(hashes, F.lit(1), needed.cast("int"))).alias("hash"))


def contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document and an item that it contains: doc_id, item_id, n_shingles, n_shared, containment."""
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    known = stored(item_shingles(items), "items")
    sketch = broadcast_if_small(stored(sketches(known), "sketches"))
    hashed = docs.select("doc_id", words(F.col("text")).alias("words")).select(
        "doc_id", F.explode(shingles(F.col("words"), lambda run: F.xxhash64(run))).alias("hash")
    )
    candidates = broadcast_if_small(stored(hashed.join(sketch, "hash").select("doc_id", "item_id").distinct(), "candidates"))
    pairs = docs.join(candidates, "doc_id").join(broadcast_if_small(known), "item_id")
    present = shingles(words(F.col("text")), lambda run: F.array_join(run, " "))
    shared = pairs.select("doc_id", "item_id", F.size("item").alias("n_shingles"), F.size(F.array_intersect("item", present)).alias("n_shared"))
    best = Window.partitionBy("doc_id", "item_id").orderBy(F.desc("n_shared"), "n_shingles")
    return (
        shared.withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
        .where(F.col("containment") >= LEAST_SHARE)
        .withColumn("rank", F.row_number().over(best))
        .where("rank = 1")
        .drop("rank")
    )


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain an item, whatever their ids."""
    rows = with_row_keys(docs)
    found = contained_items(rows.select(F.col(ROW_KEY).alias("doc_id"), "text"), items).select(F.col("doc_id").alias(ROW_KEY)).distinct()
    return rows.join(found, ROW_KEY, "left_anti").select(*[f"`{name}`" for name in docs.columns])


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every pair of a document and a ``benchmark`` item found inside it."""
    return contained_items(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
