"""Components and whitened vectors compared with a full decomposition."""

import numpy as np
import pytest

from dimforge.llm.contour import count_above, leading_components
from dimforge.llm.whitening import fixed_precision, whitened


def symmetric(eigenvalues, seed=0):
    turns, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(eigenvalues),) * 2))
    matrix = (turns * eigenvalues) @ turns.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("eigenvalues", [
    np.linspace(1, 50, 50), np.repeat([1.0, 5.0], 20), 0.5 ** np.arange(40), np.r_[np.ones(30), 1 + 1e-8],
    np.r_[np.zeros(20), 1, 2, 3], np.array([2.0])])
def test_leading_components(eigenvalues):
    matrix = symmetric(eigenvalues)
    values, vectors = leading_components(matrix, 12)
    kept = np.sort(eigenvalues[eigenvalues > 1e-12])[::-1][:12]
    assert values == pytest.approx(kept, abs=1e-12 * kept[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(kept)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * kept[0])


def test_counts_of_an_indefinite_matrix():
    eigenvalues = np.r_[-3:4:1.0, 10]
    matrix = symmetric(eigenvalues)
    assert [count_above(matrix, s) for s in (-9, -0.5, 0.5, 9, 11)] == [8, 5, 4, 1, 0]
    assert count_above(np.array([[0.0, 1], [1, 0]]), 0) == 1


def test_whitened_vectors(spark):
    vectors = np.random.default_rng(3).standard_normal((400, 6)) @ np.diag([3, 2, 1, 0.5, 0, 0]) + 0.3
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist())]
    odd = [(1000, None), (1001, [1.0] * 5 + [None]), (1002, [float("nan")] * 6), (1003, [float("-inf")] * 6),
           (1004, []), (1005, [1.0, 2.0]), (1006, [1e30] * 6)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = whitened(frame.select("vec_id", fixed_precision("embedding").alias("x")), components=5).toPandas()
    x = np.floor(64 * np.array([v for _, v in rows], np.float32).astype(float)).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    assert len(got) == 4 * n and set(got.n) == {n} and set(got.component) == {1, 2, 3, 4}
    assert got.identity_error.max() < 1e-9
    deviation = ((n * x - total)**2).sum(axis=1)
    expected = np.abs((x - total / n) @ directions / np.sqrt(values))
    for r in got.itertuples():
        assert r.deviation == deviation[r.vec_id]
        assert abs(r.whitened) == pytest.approx(expected[r.vec_id, r.component - 1], abs=1e-8)
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(np.cov(x.T, bias=True)))


def test_equal_vectors_and_none(spark):
    schema = "vec_id long, x array<long>"
    assert whitened(spark.createDataFrame([(1, [5, 6]), (2, [5, 6])], schema)).collect() == []
    assert whitened(spark.createDataFrame([], schema)).collect() == []
