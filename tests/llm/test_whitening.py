"""Whitening against a plain computation on all vectors at once."""

import numpy as np
import pytest

from trencher.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int, whitened string, n string"


@pytest.fixture()
def embeddings(spark):
    def build(vectors):
        return spark.createDataFrame([(i, v, 0, "clash", None) for i, v in enumerate(vectors)], SCHEMA)

    return build


def vectors(n=300, size=5):
    rng = np.random.default_rng(3)
    found = (rng.normal(size=(n, size)) @ rng.normal(size=(size, size)) * 0.3 + 1).astype("f4").tolist()
    # One vector makes up a third of all rows.
    return found + [found[0]] * (n // 2)


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_whitened_vectors_match_a_plain_computation(embeddings, weigh_copies):
    given = vectors()
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] + [0.0] * 4, [1.0, 2.0]]
    rows = whitening.whiten(embeddings(given + odd), 3, weigh_copies).toPandas()
    x = np.floor(np.array(given, "f8") * 64).astype("i8") + 1_000_000
    fit = x if weigh_copies else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:3], directions[:, ::-1][:, :3]
    assert len(rows) == len(given) * 3 and set(rows.n) == {n} and rows.identity_error.max() < 1e-9
    table = rows.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    white = (x - sums / n) @ directions / np.sqrt(values)
    assert np.allclose(table * np.sign(table[0]), white * np.sign(white[0]), atol=1e-8)
    assert np.allclose(rows.groupby("component").explained.first(), values / np.trace(covariance))
    exact = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(line, sums)) for i, line in enumerate(x)}
    assert dict(zip(rows.vec_id, rows.deviation)) == exact


def test_directions_without_variance_are_no_components(embeddings):
    flat = [[float(i), 2.0 * i, 1.0] for i in range(20)]
    assert {row.component for row in whitening.whiten(embeddings(flat)).collect()} == {1}


@pytest.mark.parametrize("given", [[], [None], [[1.0, 2.0]] * 3])
def test_nothing_to_whiten(embeddings, given):
    found = whitening.whiten(embeddings(given))
    assert found.count() == 0 and found.columns[:2] == ["vec_id", "component"]
