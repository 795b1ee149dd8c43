"""Whitening against a direct decomposition with numpy."""

import numpy as np
import pytest

from cambio.llm.whitening import whitened

VECTORS = "vec_id long, embedding array<float>, row string, x int"


def _direct(vectors: list, k: int) -> tuple[np.ndarray, list[int], np.ndarray]:
    x = np.floor(256 * np.array(vectors, np.float32).astype(float))
    fit = np.unique(x, axis=0)
    mean = fit.mean(0)
    variances, axes = np.linalg.eigh((fit - mean).T @ (fit - mean) / len(fit))
    variances, axes = variances[::-1][:k], axes[:, ::-1][:, :k]
    deviations = [sum((len(fit) * int(v) - int(s)) ** 2 for v, s in zip(row, fit.sum(0))) for row in x]
    return (x - mean) @ axes / np.sqrt(variances), deviations, variances / (fit - mean).var(0).sum()


def test_equals_direct_computation(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(80, 6)) * [3, 1, 2, 0.5, 4, 1]).tolist()
    vectors += [vectors[0]] * 30  # copies count once for the covariance
    odd = [None, [], [1.0], [float("nan")] * 6, [float("inf")] * 6, [None] * 6]
    rows = [(i, v, "a", 0) for i, v in enumerate(vectors + odd)]
    found = whitened(spark.createDataFrame(rows, VECTORS).repartition(5)).collect()
    expected, deviations, explained = _direct(vectors, 4)
    assert len(found) == 4 * len(vectors) and {r.n for r in found} == {80}
    values = np.full(expected.shape, np.nan)
    for r in found:
        values[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == deviations[r.vec_id] and r.identity_error < 1e-9
        assert r.explained == pytest.approx(explained[r.component - 1])
    signs = np.sign(values[0] * expected[0])
    assert np.allclose(values * signs, expected, atol=1e-9)


def test_vectors_without_variance_and_very_large_ones(spark):
    rows = [(1, [1.0, 2.0], "", 0), (2, [1.0, 3.0], "", 0), (None, [1.0, 3.0], "", 0)]
    found = {(r.vec_id, r.component): r.whitened for r in whitened(spark.createDataFrame(rows, VECTORS)).collect()}
    assert abs(found[1, 1]) == abs(found[None, 1]) == 1 and found[1, 2] is None
    alone = whitened(spark.createDataFrame(rows[:1], VECTORS)).collect()
    assert [(r.whitened, r.deviation, r.explained) for r in alone] == [(None, 0, 0.0)] * 2
    large = [(i, [float(i) * 2.0**50, 1.0], "", 0) for i in range(4)]
    assert {r.deviation for r in whitened(spark.createDataFrame(large, VECTORS)).collect()} == {None}
    assert whitened(spark.createDataFrame([], VECTORS)).collect() == []
