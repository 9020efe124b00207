"""Spelling variants: words one letter away from a much more frequent word.

Two words are near if one letter put in, left out or replaced turns one into the
other.  Such words agree in their first or in their last half, so each word is
looked up twice, read forwards and read backwards: its first half exactly, then
the rest with one error, in an FM-index of the words (``fm_index``).

The vocabulary is dealt to indexes by the half that has to agree, so a lookup
meets all its near words in one index.  Indexes hold a bounded number of
letters; where a half is shared by more, its words are dealt to several indexes
and looked up in each.

Null texts and texts without words give nothing; so does an empty table.  Further
columns do no harm.  Of near words equally frequent, the first in code-point order counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trencher.llm.common import broadcast_if_small, stored
from trencher.llm.fm_index import WordIndex

RUN = r"[A-Za-zÀ-ÿ]"
SHORTEST, FEWEST = 7, 2
#: How many times as frequent as a variant its form must be.
MORE_FREQUENT = 10
#: Letters that an index is meant to hold.
INDEX_LETTERS = 2_000_000


def word_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """doc_id and ``word`` for each run of at least ``shortest`` letters in ``docs``, A-Z in lower case."""
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    runs = F.regexp_extract_all("text", F.lit(f"({RUN}{{{shortest},}})"), F.lit(1))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", upper, upper.lower()))


def vocabulary(runs: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """Words of ``runs`` that are long and frequent enough, with their number ``n``."""
    return runs.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= fewest)


def near_words(words: DataFrame, index_letters: int = INDEX_LETTERS) -> DataFrame:
    """Every two near ``words`` (word, n), both ways round: word, near, near_n."""
    length = F.length("reading")
    # A word one letter shorter or longer may ask with a half of another length.
    halves = F.array_distinct(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda more: F.floor((length + more) / 2).cast("int")))
    entries = (
        words.withColumn("backwards", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn("reading", F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")))
        .select("backwards", "reading", "n", F.explode(halves).alias("exact"))
        .withColumn("half", F.substring(F.col("reading"), F.lit(1), F.col("exact")))
        .withColumn("asks", F.col("exact") == F.floor(length / 2))
    )
    sizes = entries.groupBy("backwards", "half").agg(F.sum(length).alias("letters"))
    sizes = stored(sizes, "halves")
    indexes = int(-(-(sizes.agg(F.sum("letters")).head()[0] or 1) // index_letters))
    crowded = sizes.where(F.col("letters") > index_letters).select("backwards", "half", F.ceil(F.col("letters") / index_letters).cast("int").alias("pieces"))
    entries = entries.join(broadcast_if_small(crowded), ["backwards", "half"], "left").withColumn("pieces", F.coalesce("pieces", F.lit(1)))
    own = F.pmod(F.xxhash64("reading"), F.col("pieces")).cast("int")
    dealt = entries.withColumn("piece", F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), F.col("pieces") - 1)).otherwise(F.array(own))))
    dealt = dealt.select("backwards", "half", "piece", "reading", "n", "exact", "asks", (F.col("piece") == own).alias("held"))
    found = dealt.repartition(indexes, "backwards", "half", "piece").mapInArrow(search_indexes, "word string, near string, near_n long")
    return found.distinct()


def search_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words among the entries of one task, which holds all words of its halves."""
    entries = pd.concat([batch.to_pandas() for batch in batches] or [pd.DataFrame({"backwards": []})])
    for backwards, part in entries.groupby("backwards"):
        held = part[part["held"]].drop_duplicates("reading")
        asking = part[part["asks"]].sort_values("reading")
        if held.empty or asking.empty:
            continue
        index = WordIndex(held["reading"].tolist())
        for at in range(0, len(asking), 50_000):
            some = asking.iloc[at : at + 50_000]
            asked, near = index.one_error(some["reading"].tolist(), some["exact"].to_numpy())
            turn = slice(None, None, -1 if backwards else 1)
            yield pa.RecordBatch.from_pydict({
                "word": pa.array([word[turn] for word in some["reading"].iloc[asked]], pa.string()),
                "near": pa.array([word[turn] for word in held["reading"].iloc[near]], pa.string()),
                "near_n": held["n"].to_numpy()[near],
            })


def roots(forms: DataFrame) -> DataFrame:
    """The last word of each chain in ``forms`` (word, form): word, root.

    Each round doubles the reach.  Chains are short, as every form is many times as frequent as the word before.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = reached.join(onward, "root", "left")
        if longer.where("further IS NOT NULL").isEmpty():
            return reached
        reached = stored(longer.select("word", F.coalesce("further", "root").alias("root")), "forms")


def spelling_variants(words: DataFrame, more_frequent: int = MORE_FREQUENT) -> DataFrame:
    """Each of ``words`` (word, n) with its number of near words, its form and the root that forms lead to.

    The form is the most frequent near word, if it is at least ``more_frequent`` times as frequent as the word.
    """
    words = stored(words.select("word", "n"), "vocabulary")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best"))
    best_n = -F.col("best.col1")
    formed = F.when(best_n >= F.col("n") * more_frequent, F.struct(F.col("best.near").alias("form"), best_n.alias("form_n")))
    table = stored(words.join(near, "word", "left").withColumn("formed", formed).select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "formed.*"), "near")
    found = table.join(roots(table.where("form IS NOT NULL")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
