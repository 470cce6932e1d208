"""Whitened vectors against a plain numpy computation."""

from __future__ import annotations

import numpy as np
import pytest

from freight_signals.llm.whitening import whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, x string, copies int, component int"


def plain_whitening(vectors: list[list[float]], by_copies: bool) -> tuple[np.ndarray, np.ndarray, list[int], int]:
    x = np.floor(np.array(vectors, dtype=np.float32).astype(float) * 256)
    fit = x if by_copies else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors_ = np.linalg.eigh(np.cov(fit.T, bias=True))
    order = np.argsort(-values)[:4]
    deviations = [sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, sums)) for row in x]
    return (x - sums / n) @ vectors_[:, order] / np.sqrt(values[order]), values[order] / values.sum(), deviations, n


@pytest.mark.parametrize("by_copies", [False, True])
def test_equals_plain_whitening(spark, by_copies):
    rng = np.random.default_rng(3)
    # A large common offset, one vector with very many copies, and rows that take no part.
    different = (rng.normal(size=(150, 6)) * [5, 3, 2, 1, 0.5, 0.1] + 1000).astype(np.float32).tolist()
    vectors = different + [different[0]] * 200
    odd = [None, [], [1.0], [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] * 6]
    rows = [(i, v, "clash", 1, 2) for i, v in enumerate(vectors + odd)]
    found = whiten_vectors(spark.createDataFrame(rows, SCHEMA), "embedding", ["vec_id"], by_copies=by_copies).orderBy("vec_id", "component").collect()
    z, explained, deviations, n = plain_whitening(vectors, by_copies)
    assert [(r.vec_id, r.component) for r in found] == [(i, c) for i in range(len(vectors)) for c in range(1, 5)]
    got = np.array([r.whitened for r in found]).reshape(-1, 4)
    assert np.allclose(np.abs(got), np.abs(z), atol=1e-8) and np.allclose(np.abs((got * z).sum(axis=0)), (z * z).sum(axis=0))
    assert [r.deviation for r in found[::4]] == deviations
    assert {r.n for r in found} == {n}
    assert [r.explained for r in found[:4]] == pytest.approx(explained.tolist(), rel=1e-9)
    assert len({r.identity_error for r in found}) == 1 and found[0].identity_error < 1e-9


def test_no_variance_and_no_vectors(spark):
    same = spark.createDataFrame([(i, [0.5, -0.5], None, None, None) for i in range(3)], SCHEMA)
    found = whiten_vectors(same, "embedding", ["vec_id"]).collect()
    assert [(r.component, r.deviation, r.whitened, r.explained, r.identity_error) for r in found] == [(c, 0, None, None, None) for _ in range(3) for c in (1, 2)]
    assert whiten_vectors(spark.createDataFrame([], SCHEMA), "embedding", ["vec_id"]).count() == 0
