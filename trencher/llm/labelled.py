"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trencher.llm.common import stored

#: A fit uses at most this many documents,
MAX_DOCUMENTS = 4_000
#: and at most this many characters of text in all.
MAX_CHARACTERS = 12_000_000


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the part that no classifier learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, keep: Column) -> DataFrame:
    """Labelled documents to learn from: ``label`` and the columns of ``docs``.

    The ids are drawn in an order given by their hash, so the sample does not
    depend on how the tables are stored, and both classes keep their share.  The few drawn ids are bounded by
    ``MAX_DOCUMENTS`` and are broadcast; only their texts leave the scan.
    """
    order = F.xxhash64(F.lit("sample"), "doc_id"), F.col("doc_id")
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & keep).select("doc_id", F.col(label).alias("label"))
    known = known.groupBy("doc_id").agg(F.max("label").alias("label"))
    drawn = known.orderBy(*order).limit(MAX_DOCUMENTS)
    sample = stored(docs.join(F.broadcast(drawn), "doc_id").withColumn("text", F.coalesce("text", F.lit(""))), "drawn")
    lengths = sample.groupBy("doc_id").agg(F.sum(F.length("text"))).orderBy(*order).collect()
    chosen = docs.sparkSession.createDataFrame([(lengths[i][0],) for i in within_budget([n for _, n in lengths])], sample.select("doc_id").schema)
    return sample.join(F.broadcast(chosen), "doc_id").orderBy(*order)


def within_budget(lengths: list[int], budget: int = MAX_CHARACTERS) -> list[int]:
    """Positions of the texts to take, in order: each that needs no more than half of what is left of ``budget``.

    So one very long text never takes the place of many others.
    """
    taken = []
    for i, length in enumerate(lengths):
        if 2 * length <= budget:
            taken.append(i)
            budget -= length
    return taken
