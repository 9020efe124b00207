"""Whitening of embeddings: their strongest directions, uncorrelated and of variance one.

Entries are put on a grid of 1/64 first, so that vectors differing by less
than that are one.  Equal vectors are grouped; the covariance is fitted on the
distinct vectors, which count once each or as often as they occur.  Sums are
exact whole numbers, and vectors are centred before they are multiplied.  Each
distinct vector is whitened once, and rows get the result of theirs.

The covariance is summed up on the cluster; only one square matrix with a side as
long as a vector reaches the driver, which finds its eigenvectors.

Rows are left out if their vector is null, empty, holds null, infinite or
not-a-number entries, or has another length than most (of lengths equally
common the greatest counts).  Directions without variance are not
components: if all vectors are equal, or there are none, the result is empty.
Repeated and null ids are kept as they are; further columns do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trencher.llm.common import stored

STEPS, SHIFT = 64, 1_000_000
MOST_COMPONENTS = 16
#: A vector held by more than one row in this many is joined by broadcast; there are fewer such vectors than this.
COMMON_SHARE = 1000
#: From here on a sum of squares may not fit a 64-bit number.
BEYOND_LONG = 9.2e18


@dataclass(frozen=True)
class Moments:
    """Number, sums per dimension and covariance of weighted vectors."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray


def on_grid(vector: Column) -> Column:
    """Whole numbers for the entries of ``vector``."""
    return F.transform(vector, lambda entry: F.floor(entry.cast("double") * STEPS).cast("long") + SHIFT)


def grid_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and grid vector ``x`` of each row whose entries are all finite."""
    wrong = F.exists("embedding", lambda entry: entry.isNull() | F.isnan(entry) | (F.abs(entry) == float("inf")))
    return embeddings.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ~wrong).select("vec_id", on_grid(F.col("embedding")).alias("x"))


def matrix(lists: pa.Array) -> np.ndarray:
    """Rows of a list column whose lists are equally long."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def moments(vectors: DataFrame, column: str) -> Moments:
    """Moments of the vectors in ``column``, each counted ``weight`` times; two passes over ``vectors``."""
    vectors = vectors.select(F.col(column).alias("v"), "weight")
    entry = vectors.schema["v"].dataType.elementType.simpleString()

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, 0
        for batch in batches:
            weight = batch["weight"].to_numpy()
            n, sums = n + int(weight.sum()), sums + weight @ matrix(batch["v"])
        if n:
            yield pa.RecordBatch.from_pydict({"n": [n] * len(sums), "i": pa.array(range(len(sums)), pa.int32()), "total": sums})

    by_dimension = vectors.mapInArrow(totals, f"n long, i int, total {entry}").groupBy("i").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    rows = by_dimension.orderBy("i").collect()
    n, sums = rows[0].n, np.array([row.total for row in rows])
    mean = sums / n

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = matrix(batch["v"]) - mean
            scatter += (centred * batch["weight"].to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(mean)), pa.int32()), "products": list(scatter)})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, line in zip(batch["i"].to_pylist(), matrix(batch["products"])):
                lines[i] = lines.get(i, 0) + line
        if lines:
            yield pa.RecordBatch.from_pydict({"i": pa.array(lines, pa.int32()), "products": list(lines.values())})

    schema = "i int, products array<double>"
    lines = vectors.mapInArrow(products, schema).repartition("i").mapInArrow(added, schema).collect()
    return Moments(n, sums, np.array([line.products for line in sorted(lines)]) / n)


def components(covariance: np.ndarray, most: int = MOST_COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of ``covariance``, falling, and their unit eigenvectors as columns."""
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:most]
    order = order[values[order] > np.trace(covariance) * len(covariance) * np.finfo(float).eps]
    return values[order], vectors[:, order]


def whitened_vectors(distinct: DataFrame, fit: Moments, values: np.ndarray, directions: np.ndarray) -> DataFrame:
    """``distinct`` with ``whitened`` and ``deviation``: the exact sum over dimensions of (n x - S)^2, null beyond a long."""
    scaled, mean = directions / np.sqrt(values), fit.sums / fit.n

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"])
            apart = fit.n * x - fit.sums
            # Whole numbers wrap around, so a sum that fits is right even if a step on the way did not.
            deviation = pa.array((apart * apart).sum(axis=1), mask=np.square(apart.astype(float)).sum(axis=1) > BEYOND_LONG)
            white = (x - mean) @ scaled
            offsets = np.arange(len(x) + 1, dtype="<i4") * white.shape[1]
            lists = pa.ListArray.from_arrays(offsets, np.ascontiguousarray(white).ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, deviation, lists], [*batch.schema.names, "deviation", "whitened"])

    return distinct.mapInArrow(whiten, "x array<long>, copies long, weight long, deviation long, whitened array<double>")


def whiten(embeddings: DataFrame, most_components: int = MOST_COMPONENTS, weigh_copies: bool = False) -> DataFrame:
    """One row per usable row of ``embeddings`` (vec_id, embedding) and component.

    ``explained`` is the component's share of all variance; ``identity_error`` says
    how far the covariance of the whitened vectors is from the identity.  With
    ``weigh_copies`` the fit counts each vector as often as it occurs.
    """
    spark = embeddings.sparkSession
    rows = grid_vectors(embeddings)
    distinct = rows.groupBy("x").agg(F.count("*").alias("copies"))
    distinct = stored(distinct.withColumn("weight", F.col("copies") if weigh_copies else F.lit(1).cast("long")), "vectors")
    sizes = distinct.groupBy(F.size("x").alias("size")).agg(F.sum("copies").alias("rows")).orderBy(F.desc("rows"), F.desc("size")).head()
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if sizes is None:
        return spark.createDataFrame([], schema)
    distinct = distinct.where(F.size("x") == sizes.size)
    fit = moments(distinct, "x")
    values, directions = components(fit.covariance, most_components)
    if not len(values):
        return spark.createDataFrame([], schema)
    white = stored(whitened_vectors(distinct, fit, values, directions), "whitened")
    error = np.abs(moments(white, "whitened").covariance - np.eye(len(values))).max()
    explained = F.array(*[F.lit(float(share)) for share in values / np.trace(fit.covariance)])

    common = F.col("copies") * COMMON_SHARE > sizes.rows
    results = white.select("x", "copies", "deviation", "whitened")
    often = F.broadcast(results.where(common))
    found = rows.join(often, "x").unionByName(rows.join(often, "x", "left_anti").join(results.where(~common), "x"))
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``embeddings`` whitened."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
