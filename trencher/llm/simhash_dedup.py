"""Near-duplicate detection by SimHash fingerprints.

Each document gets a 64-bit fingerprint from its word shingles: a bit is set if
it is set in over half of the shingles' hashes.  Documents are linked if their
fingerprints differ in two bits at most.

* Equal fingerprints are one entry from the start.
* Two differing bits spoil two of a fingerprint's eight bytes at most, so linked
  fingerprints share six.  An inverted index lists fingerprints by the bytes at
  four positions, for six choices of positions, one of which any two spoilt
  bytes leave whole.  For pairs in a list the shared bytes are tallied, pairs
  with fewer than six are dropped, and the rest are compared bit by bit.
* Long lists would give too many pairs.  Their fingerprints are linked through
  those one bit away instead: two fingerprints are at most two bits apart
  exactly if they share such a neighbour or are neighbours.

Texts without words (null, empty, blank) have the fingerprint zero.  Texts with
fewer words than a shingle are one shingle.  In reports, rows that repeat a
doc_id count once (see ``one_row_per_id``); ``without_near_duplicates`` removes
real near copies only, whatever their ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from trencher.llm.common import ROW_KEY, one_row_per_id, stored, with_row_keys
from trencher.llm.components import components

SHINGLE_WORDS, SEED = 3, 42
#: Byte positions of the index: any two of the eight are outside one of these.
POSITIONS = (0, 1, 2, 3), (0, 1, 4, 5), (0, 1, 6, 7), (2, 3, 4, 5), (2, 3, 6, 7), (4, 5, 6, 7)
MOST_BITS, SHARED_BYTES = 2, 6
#: Fingerprints in a list up to which its pairs are formed.
LONGEST_LIST = 32


def simhash(text: str) -> int:
    """Fingerprint of a text, as a signed 64-bit number."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(SHINGLE_WORDS, len(words))
    starts = [0, *accumulate(len(word) + 1 for word in words)]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a : b - 1], SEED) for a, b in zip(starts, starts[size:])])
    ones = np.unpackbits(np.frombuffer(hashes, "u1").reshape(-1, 8), axis=1).sum(axis=0, dtype="i8")
    return int.from_bytes(np.packbits(ones * 2 > len(hashes) // 8).tobytes(), "big", signed=True)


@F.arrow_udf(LongType())
def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([simhash(text.as_py() or "") for text in batch], pa.int64())


def byte_at(value: Column, position: int) -> Column:
    return F.shiftrightunsigned(value, 8 * position).bitwiseAND(F.lit(255))


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join every two of the distinct ``prints`` (print, node) within ``MOST_BITS`` bits."""
    lists = [
        F.struct(F.lit(i).alias("choice"), sum(byte_at(F.col("print"), p) * F.lit(256**k) for k, p in enumerate(chosen)).alias("bytes"))
        for i, chosen in enumerate(POSITIONS)
    ]
    index = prints.withColumn("entry", F.explode(F.array(*lists))).select("print", "node", "entry.*")
    sized = index.withColumn("size", F.count("*").over(Window.partitionBy("choice", "bytes"))).where("size > 1")
    sized = stored(sized, "index")
    left = sized.where(F.col("size") <= LONGEST_LIST).select("choice", "bytes", F.col("print").alias("p"), F.col("node").alias("a"))
    right = sized.where(F.col("size") <= LONGEST_LIST).select("choice", "bytes", F.col("print").alias("q"), F.col("node").alias("b"))
    apart = F.col("p").bitwiseXOR(F.col("q"))
    shared = sum((byte_at(apart, position) == 0).cast("int") for position in range(8))
    pairs = left.join(right, ["choice", "bytes"]).where((F.col("a") < F.col("b")) & (shared >= SHARED_BYTES) & (F.bit_count(apart) <= MOST_BITS))
    crowded = sized.where(F.col("size") > LONGEST_LIST).select("print", "node").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)])
    near = crowded.select("node", F.explode(F.transform(flips, lambda bit: F.col("print").bitwiseXOR(bit))).alias("near"))
    # Every fingerprint is linked with the smallest one that shares the neighbour.
    hubs = near.groupBy("near").agg(F.min("node").alias("hub"), F.count("*").alias("size")).where("size > 1").drop("size")
    stars = near.join(hubs, "near").where("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b"))
    return pairs.select("a", "b").union(stars)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: its fingerprint (hexadecimal) and component_id, the smallest linked doc_id."""
    docs = one_row_per_id(docs.select("doc_id", "text"))
    prints = stored(docs.select("doc_id", fingerprint("text").alias("print")), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("node"))
    roots = components(close_fingerprints(distinct))
    groups = distinct.join(roots, "node", "left").select("print", F.coalesce("root", "node").alias("component_id"))
    return prints.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with only the smallest id of each group of near duplicates."""
    rows = with_row_keys(docs)
    extra = near_duplicates(rows.select(F.col(ROW_KEY).alias("doc_id"), "text")).where("component_id <> doc_id").select(F.col("doc_id").alias(ROW_KEY))
    return rows.join(extra, ROW_KEY, "left_anti").select(*[f"`{name}`" for name in docs.columns])


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near duplicates among all ``documents``."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
