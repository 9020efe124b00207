"""URL filter: host and path rules, and a list of blocked URLs.

Rules decide first: one fits its host and all subdomains if the path starts
with the rule's; the longest wins.  A URL without a rule is blocked if the list
names it, else allowed.  URLs are compared in a canonical form: without scheme,
``www.``, fragment, tracking parameters and final slash.

The list may be long and most URLs are not on it.  A blocked Bloom filter (one
cache line per URL) of bounded size goes to every task and passes the possible
hits; only these meet the list in an exact join, which removes false hits.

Null URLs and URLs without ``://`` have an empty host and path and are allowed.
Rows are judged one by one, so repeated rows stay.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"
TRACKING = r"(?<=[?&])(utm_[a-z]+|ref|fbclid|gclid)=[^&]*&?"
#: Words of 64 bits in a block; a URL sets one bit in each.
BLOCK_WORDS = 8
#: Bits per listed URL, and most blocks: 2**17 are 8 MB.  A fuller filter only sends more rows to the exact join.
BITS_PER_URL, MOST_BLOCKS = 16, 1 << 17


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def canonical(url: Column) -> Column:
    query = F.regexp_replace(F.regexp_extract(url, PARTS, 3), TRACKING, "")
    return F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), "/+$", ""), F.regexp_replace(query, "[?&]$", ""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]], value: int | None = None) -> Column:
    """Text of the longest rule (verdict, host, path) that fits, or its field ``value``; null if none does."""
    longest_first = sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))
    fits = [((host == name) | host.endswith("." + name)) & path.startswith(start) for _, name, start in longest_first]
    texts = [F.lit(rule[1] + rule[2] if value is None else rule[value]) for rule in longest_first]
    return F.coalesce(*[F.when(fit, text) for fit, text in zip(fits, texts)], F.lit(None).cast("string"))


def bloom_filter(listed: DataFrame) -> np.ndarray:
    """Blocked Bloom filter of the column ``address``: one row of words per block."""
    blocks = min(MOST_BLOCKS, 1 << max(4, int(listed.count() * BITS_PER_URL / 64 / BLOCK_WORDS).bit_length()))
    places = F.array(*[F.struct(F.lit(i).alias("word"), F.pmod(F.xxhash64(F.lit(i), "hash"), F.lit(64)).cast("int").alias("bit")) for i in range(BLOCK_WORDS)])
    bits = listed.select(F.xxhash64("address").alias("hash")).select(F.pmod("hash", F.lit(blocks)).alias("block"), F.explode(places).alias("place"))
    words = bits.groupBy("block", "place.word").agg(F.bit_or(F.expr("shiftleft(1L, place.bit)")).alias("bits")).toPandas()
    table = np.zeros((blocks, BLOCK_WORDS), "i8")
    table[words["block"], words["word"]] = words["bits"]
    return table


def may_be_listed(spark: SparkSession, address: Column, table: np.ndarray) -> Column:
    """False if ``address`` is certainly not in the filter."""
    shared = spark.sparkContext.broadcast(table)

    @F.arrow_udf(BooleanType())
    def probe(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for blocks, places in batches:
            bits = places.flatten().to_numpy().reshape(-1, BLOCK_WORDS)
            yield pa.array(((shared.value[blocks.to_numpy()] >> bits) & 1).all(axis=1))

    digest = F.xxhash64(address)
    places = F.array(*[F.pmod(F.xxhash64(F.lit(i), digest), F.lit(64)) for i in range(BLOCK_WORDS)])
    return probe(F.pmod(digest, F.lit(len(table))), places)


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]], listed: DataFrame) -> DataFrame:
    """Host, path, rule and verdict of each page; ``listed`` has the blocked URLs in a column ``url``."""
    spark = pages.sparkSession
    url = F.col("url")
    listed = listed.where("url IS NOT NULL").select(canonical(url).alias("address")).where("address <> ''").distinct()
    parsed = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), F.coalesce(canonical(url), F.lit("")).alias("address"))
    parsed = parsed.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules)).withColumn("ruled", rule_for(F.col("host"), F.col("path"), rules, 0))
    probed = parsed.withColumn("possible", F.col("rule").isNull() & may_be_listed(spark, F.col("address"), bloom_filter(listed)))
    hits = probed.where("possible").join(listed.withColumn("found", F.lit("block")), "address", "left")
    rest = probed.where("NOT possible").withColumn("found", F.lit(None).cast("string"))
    return hits.unionByName(rest).select("page_id", "host", "path", "rule", F.coalesce("ruled", "found", F.lit("allow")).alias("verdict"))
