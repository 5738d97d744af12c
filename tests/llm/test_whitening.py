"""Whitening against a plain eigendecomposition of the covariance."""

from __future__ import annotations

import numpy as np
import pytest

from finsheets.llm.tables import read
from finsheets.llm.whitening import CentredRows, bidiagonalised, fixed_point, vector_blocks, whitened_components

VECTORS = "vec_id long, embedding array<float>, label int"


def plain_whitening(vectors):
    """Eigenvalues, eigenvectors (columns) and centred rows of the whole numbers made from ``vectors``."""
    x = np.floor(1024 * np.array(vectors, np.float32).astype(np.float64)) + 100_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    return x.astype(np.int64), values[::-1], directions[:, ::-1], centred


def compare(rows, found, components=8):
    x, values, directions, centred = plain_whitening([v for _, v in rows])
    found = {(r.vec_id, r.component): r for r in found}
    assert len(found) == len(rows) * components
    deviation = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    for k in range(components):
        mine = np.array([found[i, k + 1].whitened for i, _ in rows])
        want = centred @ directions[:, k] / np.sqrt(values[k])
        assert np.abs(mine - np.sign(mine @ want) * want).max() < 1e-8
    for (i, _), d in zip(rows, deviation.tolist()):
        r = found[i, 1]
        assert r.deviation == d and r.n == len(rows) and r.identity_error < 1e-9
        assert abs(r.explained - values[0] / values.sum()) < 1e-10


def test_matches_eigendecomposition(spark, mid_dir):
    vectors = read(spark, mid_dir, "embeddings")
    rows = [(r.vec_id, r.embedding) for r in vectors.collect() if r.embedding and np.isfinite(np.array(r.embedding, float)).all()]
    compare(rows, whitened_components(vectors).collect())


def test_odd_vectors_take_no_part(spark):
    draw = np.random.default_rng(1)
    good = [(i, draw.normal(size=9).tolist()) for i in range(40)]
    odd = [(100, None), (101, []), (102, [None] + [1.0] * 8), (103, [float("nan")] + [1.0] * 8),
           (104, [float("inf")] + [1.0] * 8), (105, [1.0] * 3)]
    found = whitened_components(spark.createDataFrame([(i, v, 0) for i, v in good + odd], VECTORS)).collect()
    compare(good, found)


@pytest.mark.parametrize("rows, components", [([], 0), ([(1, [1.0, 2.0])], 0), ([(1, [1.0, 2.0])] * 3, 0),
                                              ([(None, [1.0, 2.0]), (2, [1.0, 3.0]), (2, [1.0, 3.0])], 1)])
def test_few_directions(spark, rows, components):
    found = whitened_components(spark.createDataFrame([(i, v, 0) for i, v in rows], VECTORS)).collect()
    assert len(found) == components * len(rows)


def test_bidiagonal_form_with_equal_deviations(spark):
    # The corners of a cube vary alike in all directions, so one start reaches only one of them.
    rows = [(i, [float(i >> k & 1) for k in range(4)], 0) for i in range(16)]
    vectors = spark.createDataFrame(rows, VECTORS)
    v, b = bidiagonalised(CentredRows(*vector_blocks(vectors, "vec_id", fixed_point(vectors.embedding))))
    assert np.allclose(v @ v.T, np.eye(4)) and np.allclose(np.linalg.svd(b)[1], 512 * 4)
    assert np.allclose(b, np.triu(b) - np.triu(b, 2))
