"""Clean a document collection and turn it into tokens.

Toxic documents go first, then copies, near copies and documents that contain
benchmark items; what is left is encoded and decoded.  Each stage is written before the next
one reads it, so a lost executor never repeats an earlier stage.

Null texts count as empty ones.  Rows are kept or dropped by their text, so ids
may be null or repeat; only the last stage returns ids instead of texts.  Further
columns stay until then.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trencher.llm import byte_bpe, decontamination, exact_dedup, simhash_dedup, toxicity
from trencher.llm.common import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents not taken for toxic, by a model learnt from the labelled part of the data set."""
    known = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = toxicity.fit_documents(known, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.without_toxic(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_dedup.without_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document encoded and decoded again: doc_id, token_ids, decoded_sha256 (digest of the decoded bytes)."""
    decoded = byte_bpe.decode(F.col("token_ids"), byte_bpe.read_ranks())
    return byte_bpe.encode_documents(docs).withColumn("decoded", decoded).select("doc_id", "token_ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark),
    ("byte-level BPE", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
