import numpy as np
import pytest

from order_advisor.llm.whitening import fit_whitening, leading_eigenvectors, usable

RANDOM = np.random.default_rng(5)


def symmetric(values):
    turn, _ = np.linalg.qr(RANDOM.standard_normal((len(values), len(values))))
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize("values", [
    [9, 5, 3, 1, 0.5], [4, 4, 4, 1, 1, 0], [1 + 1e-9, 1, 1 - 1e-9, 0.5], [7], [3, 1], list(range(1, 65)), [2.0] * 12, [1e12, 1, 1e-3],
])
def test_components_are_eigenvectors(values):
    matrix = symmetric(np.array(values, dtype=float))
    found, vectors = leading_eigenvectors(matrix, 8)
    expected = np.sort(values)[::-1][:8]
    expected = expected[expected > 1e-12 * expected[0]]
    assert found == pytest.approx(expected, rel=1e-9, abs=1e-12 * max(values))
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * max(values)
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12


def test_diagonal_and_equal_vectors():
    found, vectors = leading_eigenvectors(np.diag([1.0, 3.0, 2.0]), 2)
    assert found.tolist() == pytest.approx([3, 2]) and np.abs(vectors).round(12).tolist() == [[0, 0], [1, 0], [0, 1]]
    assert len(leading_eigenvectors(np.zeros((4, 4)), 3)[0]) == 0


def test_whitened_vectors_have_unit_covariance(spark):
    points = RANDOM.standard_normal((3000, 6)) @ RANDOM.standard_normal((6, 6)) + 1000
    rows = [(i, x) for i, x in enumerate(points.tolist())]
    odd = [(-1, None), (-2, []), (-3, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (-4, [float("nan")] * 6), (-5, [float("-inf")] * 6), (-6, [1.0] * 3)]
    table = usable(spark.createDataFrame(rows + odd, "id long, v array<double>"), "v")
    model = fit_whitening(table, "v", 4)
    found = dict(table.select("id", model.project("v")).collect())
    assert sorted(found) == [i for i, _ in rows] and model.n == 3000
    centred = points - points.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(points))
    expected = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    whitened = np.array([found[i] for i, _ in rows])
    assert np.abs(np.abs(whitened) - np.abs(expected)).max() < 1e-8
    assert model.values == pytest.approx(values[::-1][:4]) and model.variance == pytest.approx(values.sum())
    assert model.identity_error(table, "v") < 1e-10


def test_no_vectors_and_equal_ones(spark):
    none = usable(spark.createDataFrame([(None,)], "v array<float>"), "v")
    assert none.count() == 0 and fit_whitening(none, "v") is None
    equal = usable(spark.createDataFrame([([1.0, 2.0],)] * 3, "v array<float>"), "v")
    model = fit_whitening(equal, "v")
    assert len(model.values) == 0 and [r[0] for r in equal.select(model.project("v")).collect()] == [[], [], []]
    assert model.identity_error(equal, "v") == 0
