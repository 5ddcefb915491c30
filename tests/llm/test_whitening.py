"""Whitening against a plain eigendecomposition, also for odd and dependent vectors."""

from __future__ import annotations

import numpy as np
import pytest
from metroflow.llm import whitening

SCHEMA = "vec_id long, v array<float>, whitened string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "clash") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def made_up_vectors(n: int, width: int, offset: float) -> np.ndarray:
    draw = np.random.default_rng(3)
    return (draw.normal(size=(n, width)) @ np.diag(np.linspace(1, 9, width)) + offset).astype(np.float32)


@pytest.mark.parametrize("offset", [0.0, 5000.0])
def test_matches_an_eigendecomposition(spark, offset):
    x = made_up_vectors(500, 6, offset)
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0], []]
    df = whitening.usable_vectors(frame(spark, [*x.tolist(), *odd]), "v")
    assert df.count() == 500
    model = whitening.fit_whitening(df, "v", 4)
    centred = x.astype(np.float64) - x.astype(np.float64).mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    assert model.variances == pytest.approx(values[::-1][:4], rel=1e-9)
    assert model.explained == pytest.approx(values[::-1][:4] / values.sum(), rel=1e-9)
    assert np.abs(np.sum(model.components * vectors.T[::-1][:4], axis=1)) == pytest.approx(np.ones(4), abs=1e-9)
    whitened = model.apply(df, "v", "w")
    assert np.abs(whitening.covariance(whitened, "w") - np.eye(4)).max() < 1e-9
    assert whitened.columns == ["vec_id", "v", "whitened", "w"]


def test_dependent_dimensions_are_no_components(spark):
    x = made_up_vectors(200, 3, 100.0)
    doubled = np.hstack([x, x[:, :1], np.full((200, 1), 7.0)])
    model = whitening.fit_whitening(frame(spark, doubled.tolist()), "v", 5)
    assert len(model.variances) == 3 and model.explained.sum() == pytest.approx(1)
    repeated = whitening.fit_whitening(frame(spark, [[1.5, 2.5]] * 9), "v", 2)
    assert repeated.n == 9 and len(repeated.variances) == 0


def test_no_vectors(spark):
    df = whitening.usable_vectors(frame(spark, [None, None]), "v")
    model = whitening.fit_whitening(df, "v", 3)
    assert model.n == 0 and model.apply(df, "v").count() == 0 and whitening.covariance(df, "v").size == 0
