"""Quality classifier: a factorisation machine on words and the structure of a text.

Features are hashed words, measures of the text's structure (share of capitals,
digits, marks, distinct words and lines, lengths) and the stored length.  The
machine weighs features and, through low-rank factors, their pairs; the sum over
pairs comes from the square of a sum, so scoring is linear in the features.

Null and empty texts have no words and neutral measures.  Rows are scored one
by one: repeated rows and further columns do no harm.  Without labels of both
classes nothing can be learnt, and every text gets the share of good labels.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trencher.llm.common import stored
from trencher.llm.labelled import held_out, training_sample

HASHED_WORDS, FACTORS, STEPS, STEP_SIZE = 1 << 10, 4, 120, 0.05
GOOD_FROM = 0.7
MEASURES = "capitals", "digits", "marks", "distinct_words", "distinct_lines", "word_length", "words_per_line", "size", "stored_size"


def with_features(docs: DataFrame) -> DataFrame:
    """``docs`` with its words and the measures, each between 0 and 1."""
    text = F.coalesce(F.col("text"), F.lit(""))
    stored_size = F.col("n_chars") if "n_chars" in docs.columns else F.lit(None)
    kept = [name for name in ("doc_id", "label") if name in docs.columns]
    split = docs.select(*kept, text.alias("text"), stored_size.cast("double").alias("n"), F.split(text, r"\s+").alias("words"), F.split(text, "\n").alias("lines"))
    length = F.greatest(F.length("text"), F.lit(1))
    share = lambda form: F.length(F.regexp_replace("text", form, "")) / length
    logarithm = lambda value: F.least(F.log1p(F.coalesce(value, F.lit(0))) / 12, F.lit(1.0))
    return split.select(
        *kept,
        "words",
        share(r"[^\p{Lu}]+").alias("capitals"),
        share(r"[^0-9]+").alias("digits"),
        share(r"[\p{L}\p{N}\s]+").alias("marks"),
        (F.size(F.array_distinct("words")) / F.size("words")).alias("distinct_words"),
        (F.size(F.array_distinct("lines")) / F.size("lines")).alias("distinct_lines"),
        F.least(F.length("text") / F.size("words") / 20, F.lit(1.0)).alias("word_length"),
        logarithm(F.size("words") / F.size("lines")).alias("words_per_line"),
        logarithm(F.length("text")).alias("size"),
        logarithm(F.col("n")).alias("stored_size"),
    )


def fit_documents(docs: DataFrame, labels: DataFrame) -> PipelineModel | float:
    """Learn from a bounded sample of the labelled documents that are not held out."""
    sample = training_sample(docs.select(*[name for name in ("doc_id", "text", "n_chars") if name in docs.columns]), labels, "quality", ~held_out(F.col("doc_id"), 4, 2))
    vectors = PipelineModel(
        [
            HashingTF(inputCol="words", outputCol="hashed", numFeatures=HASHED_WORDS),
            Normalizer(inputCol="hashed", outputCol="shares"),
            VectorAssembler(inputCols=["shares", *MEASURES], outputCol="features", handleInvalid="keep"),
        ]
    )
    rows = stored(vectors.transform(with_features(sample)).select("label", "features"), "quality-sample").coalesce(1)
    n, good = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if good in (0, n):
        return good / n if n else 0.0
    machine = FMClassifier(factorSize=FACTORS, maxIter=STEPS, stepSize=STEP_SIZE, regParam=1e-4, seed=1)
    return PipelineModel([*vectors.stages, machine.fit(rows)])


def quality_scores(docs: DataFrame, model: PipelineModel | float) -> DataFrame:
    """Per document held_out, score and predicted (1 for good)."""
    if isinstance(model, float):
        scored = docs.select("doc_id", F.lit(model).alias("score"))
    else:
        scored = model.transform(with_features(docs.drop("label"))).select("doc_id", vector_to_array("probability")[1].alias("score"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every text in ``documents``, learnt from ``labels``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return quality_scores(docs, fit_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
