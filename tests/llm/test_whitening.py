"""Whitening against numpy's own eigenvectors, on made-up vectors with odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallyspark.llm import queries, whitening

INF, NAN = float("inf"), float("nan")


@pytest.mark.parametrize("values", [[5.0, 3, 1, 0.5], [2.0, 2, 2, 1], [7.0, 0, 0, 0], [0.0, 0, 0, 0], [1 + 1e-9, 1, 0.5, 0.1]])
def test_leading_pairs_are_eigenpairs_in_falling_order(values):
    turned, _ = np.linalg.qr(np.random.default_rng(4).standard_normal((4, 4)))
    matrix = turned @ np.diag(values) @ turned.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_pairs(matrix, 3)
    expected = [v for v in values if v > 0][:3]
    assert np.allclose(found, expected, rtol=0, atol=1e-13)
    assert np.allclose(vectors @ vectors.T, np.eye(len(expected)), atol=1e-12)
    assert np.allclose(vectors @ matrix, found[:, None] * vectors, atol=1e-12)


def test_counts_above_a_shift_equal_the_spectrum():
    matrix = np.random.default_rng(2).standard_normal((9, 9))
    matrix = matrix + matrix.T
    spectrum = np.linalg.eigvalsh(matrix)
    for shift in np.linspace(-9, 9, 37):
        assert whitening.eigenvalues_above(matrix, shift) == (spectrum > shift).sum()


def store(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, steps string, whitened int").write.parquet(
        f"{folder}/embeddings.parquet")


def test_embeddings_equal_a_plain_whitening(spark, scratch):
    drawn = np.random.default_rng(3).standard_normal((60, 6)) * [3, 2, 1, 1, 0.5, 0.1]
    rows = [(i, [float(np.float32(c)) for c in v], "x", 1) for i, v in enumerate(drawn)]
    rows += [(2, rows[2][1], "x", 1), (None, rows[2][1], None, None), (70, None, "x", 1), (71, [1.0, None], "x", 1),
             (72, [INF] * 6, "x", 1), (73, [NAN] * 6, "x", 1), (74, [1.0, -0.001], "x", 1), (75, [], "x", 1)]
    store(spark, scratch, rows)
    complete = [(i, ([math.floor(256 * c) for c in v] + [0] * 6)[:6]) for i, v, _, _ in rows
                if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    distinct = np.array(sorted({tuple(v) for _, v in complete}), dtype=float)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    got = queries.whitened_embeddings(spark, scratch).toPandas()
    assert len(got) == 4 * len(complete) and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    deviations = sorted(int(sum((n * x - s) ** 2 for x, s in zip(v, sums))) for _, v in complete)
    for component in range(1, 5):
        own = got[got["component"] == component]
        expected = (np.array([v for _, v in complete]) - sums / n) @ vectors[:, -component] / np.sqrt(values[-component])
        assert sorted(own["deviation"]) == deviations
        assert np.allclose(own["explained"], values[-component] / values.sum(), rtol=1e-9)
        sign = np.sign(own["whitened"][own["vec_id"] == 0].iloc[0] * expected[0])
        assert np.allclose(sorted(own["whitened"]), sorted(sign * expected), atol=1e-9)


@pytest.mark.parametrize("rows", [[], [(1, None, "x", 1)], [(1, [0.5, 2.0], "x", 1), (2, [0.5, 2.0], "x", 1)]])
def test_tables_without_variance_give_no_rows(spark, scratch, rows):
    store(spark, scratch, rows)
    assert queries.whitened_embeddings(spark, scratch).collect() == []


@pytest.mark.parametrize("size", [10, 2 ** 40])
def test_deviations_are_exact_for_any_size_of_entry(size):
    drawn = np.random.default_rng(1).integers(-size, size, (50, 3))
    sums = [int(sum(column)) for column in drawn.T.tolist()]
    fitted = whitening.Whitening(50, sums, np.zeros(0), np.zeros((0, 3)), np.zeros(0), 0.0)
    assert fitted.deviations(drawn) == [sum((50 * x - s) ** 2 for x, s in zip(row, sums)) for row in drawn.tolist()]
