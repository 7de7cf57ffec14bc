import numpy as np
import pytest

from trellis.llm.whitening import pivoted_cholesky, turn_apart, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def test_factor_and_rotation_equal_an_eigendecomposition():
    rng = np.random.default_rng(1)
    for size, rank in ((1, 1), (5, 5), (8, 3), (33, 33)):
        base = rng.standard_normal((size, rank)) * 10.0 ** rng.integers(-3, 3, rank)
        matrix = base @ base.T
        factor = pivoted_cholesky(matrix)
        assert factor.shape[1] <= max(rank, 1) and np.allclose(factor @ factor.T, matrix, atol=1e-9 * matrix.max())
        turned = turn_apart(factor)
        values = np.sort(np.linalg.eigvalsh(matrix))[::-1][: turned.shape[1]]
        assert np.allclose((turned**2).sum(axis=0), values, rtol=1e-9, atol=1e-12 * values.max())
        inner = turned.T @ turned
        assert np.abs(inner - np.diag(np.diag(inner))).max() <= 1e-12 * values.max()
    assert pivoted_cholesky(np.zeros((3, 3))).shape == (3, 0)


def test_equals_plain_whitening(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, 20)) @ np.diag(np.linspace(2, 0.2, 20))).astype(np.float32)
    vectors[:, 7] = 0.5
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    copies = [(1000 + i, vectors[3].tolist(), "x") for i in range(40)]
    odd = [(2000, None, "x"), (2001, [float("nan")] * 20, "x"), (2002, [None] * 20, "x"), (2003, [float("inf")] * 20, "x"), (2004, [], "x"), (2005, [1.0, 2.0], "x")]
    got = whiten(spark.createDataFrame([*rows, *copies, *odd], SCHEMA)).toPandas()
    assert set(got["vec_id"]) == {*range(300), *range(1000, 1040)} and len(got) == 340 * 16

    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = fitted - sums / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    values, components = values[::-1], components[:, ::-1]
    assert (got["n"] == n).all() and got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9
    for i in (0, 3, 299):
        own = got[got["vec_id"] == i].sort_values("component")
        assert own["component"].tolist() == list(range(1, 17))
        assert set(own["deviation"]) == {sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))}
        expected = (x[i] - sums / n) @ components[:, :16] / np.sqrt(values[:16])
        assert np.abs(own["whitened"]).to_numpy() == pytest.approx(np.abs(expected), rel=1e-7, abs=1e-8)
        assert own["explained"].to_numpy() == pytest.approx(values[:16] / values.sum(), rel=1e-9)


def test_without_variation_there_are_no_components(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")], SCHEMA)
    assert whiten(same).count() == 0
    assert whiten(same.limit(0)).columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
