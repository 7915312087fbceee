"""Whitening against plain linear algebra, with exact sums."""

from fractions import Fraction

import numpy as np

from changelake.llm.whitening import whiten


def _grid(vector):
    return [int(np.floor(64 * v)) + 1_000_000 for v in vector]


def test_whitening_against_plain_covariance(spark):
    rng = np.random.default_rng(1)
    vectors = np.float32(rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)))
    vectors[50:150] = vectors[0]  # a large group of copies counts once
    rows = [(i, [float(v) for v in vector], 0.0) for i, vector in enumerate(vectors)]
    odd = [(900, None, 0.0), (901, [float("nan")] * 6, 0.0), (902, [None] * 6, 0.0), (903, [float("inf")] * 6, 0.0), (904, [], 0.0)]
    other = [(None, [1.0, 2.0], 0.0), (None, [1.0, 2.0], 0.0), (950, [2.0, 2.0], 0.0)]
    table = spark.createDataFrame(rows + odd + other, "vec_id int, embedding array<double>, grid double")
    found = whiten(table, components=4).collect()
    ours = {r["vec_id"]: r for r in found if r["vec_id"] is not None and r["vec_id"] < 900}
    assert len(ours) == 300 and len(found) == 303

    exact = [_grid(v) for v in vectors.astype(float)]
    fit = sorted({tuple(v) for v in exact})
    n, sums = len(fit), [sum(column) for column in zip(*fit)]
    centred = np.array([[float(Fraction(n * x - s, n)) for x, s in zip(v, sums)] for v in fit])
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    for k in range(4):
        expected = centred @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        mine = {tuple(exact[i]): r["whitened"][k] for i, r in ours.items()}
        got = np.array([mine[v] for v in fit])
        assert min(abs(got - expected).max(), abs(got + expected).max()) < 1e-9
        assert abs(ours[0]["explained"][k] - values[-1 - k] / values.sum()) < 1e-12
    for i, r in ours.items():
        assert r["rows"] == n and r["identity_error"] < 1e-9
        assert int(r["deviation"]) == sum((n * x - s) ** 2 for x, s in zip(exact[i], sums))
    # Vectors of another length have only one direction with any spread.
    assert {len(r["whitened"]) for r in found if r["vec_id"] in (None, 950)} == {1}


def test_large_numbers_stay_exact(spark):
    vectors = [[2.0**40, -(2.0**50)], [2.0**40 + 1, 2.0**50], [0.0, 1e300]]
    found = whiten(spark.createDataFrame(list(enumerate(vectors)), "vec_id int, embedding array<double>")).collect()
    grid = [_grid(v) for v in vectors[:2]] + [[1_000_000, 2**62 + 1_000_000]]
    sums = [sum(column) for column in zip(*grid)]
    for r in found:
        exact = sum((3 * x - s) ** 2 for x, s in zip(grid[r["vec_id"]], sums))
        assert r["deviation"] is None if exact >= 10**38 else int(r["deviation"]) == exact


def test_tables_without_spread(spark):
    schema = "vec_id int, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    alike = whiten(spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], schema)).collect()
    assert [(r["rows"], r["deviation"], r["whitened"], r["identity_error"]) for r in alike] == [(1, 0, [], 0.0)] * 2
