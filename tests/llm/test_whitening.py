"""Whitening against a dense eigensolver, and on vectors that can't be used."""

import numpy as np
import pytest

from huddle.llm.whitening import fit_whitening, identity_error, polar_factor, spectral_components, whiten, whole_numbers


def symmetric(kind: str, size: int = 40) -> np.ndarray:
    rng = np.random.default_rng(3)
    turned, _ = np.linalg.qr(rng.normal(size=(size, size)))
    values = {
        "spread": np.geomspace(1e-6, 1e6, size),
        "repeated": np.repeat([7.0, 3.0, 3.0, 0.0], size // 4),
        "close": 1 + 1e-9 * np.arange(size),
        "both signs": np.linspace(-5, 5, size),
        "one value": np.full(size, 2.0),
        "zero": np.zeros(size),
    }[kind]
    return turned * values @ turned.T


@pytest.mark.parametrize("kind", ["spread", "repeated", "close", "both signs", "one value", "zero"])
def test_components_equal_a_dense_solver(kind):
    matrix = symmetric(kind)
    matrix = (matrix + matrix.T) / 2
    values, vectors = spectral_components(matrix)
    scale = max(np.abs(matrix).max(), 1e-300)
    assert np.abs(values - np.linalg.eigvalsh(matrix)[::-1]).max() <= 1e-13 * scale * len(matrix)
    assert np.abs(vectors.T @ vectors - np.eye(len(matrix))).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-12 * scale


def test_polar_factor_is_the_sign_of_each_eigenvalue():
    matrix = symmetric("both signs")
    values, vectors = np.linalg.eigh(matrix)
    assert np.allclose(polar_factor(matrix), vectors * np.sign(values) @ vectors.T, atol=1e-12)


def vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, deviation string, label int")


def test_unusable_vectors_are_left_out(spark):
    rng = np.random.default_rng(4)
    good = rng.normal(size=(60, 6)).astype(np.float32)
    good[:20] = good[0]  # copies
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(good)] + [(5, good[5].tolist(), None, None)]
    odd = [None, [], [1.0, 2.0], [None] * 6, [float("nan")] + [0.0] * 5, [float("inf")] + [0.0] * 5, [3e38] + [0.0] * 5]
    data = vectors_df(spark, rows + [(100 + i, v, "x", 1) for i, v in enumerate(odd)])
    model = fit_whitening(data)
    found = whiten(data, model, components=3).checkpoint()
    collected = found.orderBy("vec_id").collect()
    assert sorted(r["vec_id"] for r in collected) == sorted([*range(60), 5])
    x = np.floor(np.vstack([good, good[5]]).astype(float) * 1024).astype(int) + 100_000
    n, sums = len(x), x.sum(0)
    assert {(r["vec_id"], r["deviation"]) for r in collected} == {(i, int(((n * x[i] - sums) ** 2).sum())) for i in range(60)}
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - sums / n) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    for r in collected:
        assert np.allclose(np.abs(r["whitened"]), np.abs(expected[r["vec_id"]]), atol=1e-9)
    assert identity_error(found, 3) < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None, "x", 1)], [(1, [1.0, 2.0], "x", 1)], [(k, [1.0, 2.0], "x", 1) for k in range(5)]])
def test_nothing_to_tell_vectors_apart(spark, rows):
    """No vectors, or equal ones, have no component along which they differ."""
    data = vectors_df(spark, rows)
    assert whiten(data, fit_whitening(data)).isEmpty()


def test_deviation_beyond_a_long_is_null(spark):
    data = vectors_df(spark, [(1, [4e9, 0.0], "x", 1), (2, [-4e9, 1.0], "x", 1), (3, [0.0, 5.0], "x", 1)])
    found = {r["vec_id"]: r["deviation"] for r in whiten(data, fit_whitening(data)).collect()}
    assert found[1] is None and found[2] is None and found[3] is not None


def test_whole_numbers_round_down():
    import pyarrow as pa

    places, x = whole_numbers(pa.array([[0.5, -0.0001], None, [1.0]], pa.list_(pa.float32())))
    assert places.tolist() == [0] and x.tolist() == [[100_512, 99_999]]
