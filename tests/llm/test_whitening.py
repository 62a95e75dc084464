"""Whitening against numpy's own decomposition, on made-up vectors."""

import numpy as np
import pytest

from tripstar.llm.polynomial import combined, polynomials_modulo, primes_below
from tripstar.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def test_matches_numpy(spark):
    draw = np.random.default_rng(3)
    plain = (draw.normal(size=(300, 24)) * np.linspace(0.1, 1, 24)).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(plain)]
    rows += [(900 + i, plain[0].tolist(), None) for i in range(100)]  # copies, which must not count
    odd = [None, [], [None] * 24, [float("nan")] * 24, [float("inf")] * 24, [1.0]]
    rows += [(2000 + i, v, None) for i, v in enumerate(odd)]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert len(got) == 400 * 16 and {r["n"] for r in got} == {300}

    x = np.floor(64 * plain.astype(float)) + 1_000_000
    mean = x.mean(0)
    values, vectors = np.linalg.eigh((x - mean).T @ (x - mean) / 300)
    want = (x - mean) @ vectors[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    found = np.zeros((300, 16))
    for r in got:
        if r["vec_id"] < 300:
            found[r["vec_id"], r["component"] - 1] = r["whitened"]
    signs = np.sign((found * want).sum(0))
    assert np.abs(found * signs - want).max() < 1e-9
    sums = x.astype(int).sum(0)
    exact = {i: int(((300 * x[i].astype(int) - sums) ** 2).sum()) for i in range(300)}
    assert all(r["deviation"] == exact[r["vec_id"] if r["vec_id"] < 300 else 0] for r in got)
    share = values[::-1] / values.sum()
    assert all(abs(r["explained"] / share[r["component"] - 1] - 1) < 1e-9 for r in got)
    assert {r["identity_error"] < 1e-9 for r in got} == {True}


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_nothing_to_whiten(spark, vectors):
    table = spark.createDataFrame([(i, v, "") for i, v in enumerate(vectors)], SCHEMA)
    assert whiten(table).collect() == []


def test_directions_without_variance_are_left_out(spark):
    # Two equal variances, and a third entry that never changes.
    table = spark.createDataFrame([(i, v, "") for i, v in enumerate([[1.0, 0.0, 5.0], [-1.0, 0.0, 5.0], [0.0, 1.0, 5.0], [0.0, -1.0, 5.0]])], SCHEMA)
    got = whiten(table).collect()
    assert {r["component"] for r in got} == {1, 2} and {r["explained"] for r in got} == {0.5}
    assert all(r["identity_error"] < 1e-12 for r in got)


def test_polynomial_of_a_known_matrix():
    diagonal = np.diag(np.array([2, 3, 0, 5], object))
    shear = np.eye(4, dtype=int).astype(object)
    shear[0, 3], shear[2, 1] = 7, -4
    back = np.eye(4, dtype=int).astype(object)
    back[0, 3], back[2, 1] = -7, 4
    primes = primes_below(1 << 31, 3)
    assert primes[0] == 2**31 - 1
    # x (x - 2) (x - 3) (x - 5)
    assert combined(polynomials_modulo(shear @ diagonal @ back, primes).astype(object), primes) == [0, -30, 31, -10, 1]
