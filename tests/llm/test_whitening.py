"""Whitening against numpy's eigenvalues and exact integers, over odd rows as well."""

from __future__ import annotations

import numpy as np
import pytest

from cloudspend.llm import jobs, whitening

EMBEDDINGS = "vec_id bigint, embedding array<float>, label int, x string, n string"


def write(spark, folder, rows):
    spark.createDataFrame(rows, EMBEDDINGS).write.parquet(str(folder / "embeddings.parquet"))
    return str(folder)


@pytest.mark.parametrize("matrix", [np.eye(6), np.diag([3.0, 3, 3, 1, 0, 0]), np.ones((5, 5)), np.diag([1, 1 - 1e-15, 1 - 1e-9, 0.5]), np.cov(np.random.default_rng(3).normal(size=(40, 90)))])
def test_components_are_the_leading_eigenvectors(matrix):
    found = whitening.leading_components(matrix, 4)
    values = np.linalg.eigvalsh(matrix)[::-1]
    assert len(found) == min(4, (values > 1e-12).sum())
    vectors = np.array([vector for _, vector in found])
    assert np.allclose([value for value, _ in found], values[: len(found)], rtol=1e-13)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-13)
    assert np.allclose(matrix @ vectors.T, vectors.T * values[: len(found)], atol=1e-12 * values[0])


def test_eigenvalue_counts():
    diagonal, off = whitening.tridiagonal(np.diag([5.0, 2, 2, -1]) + 0.1)
    values = np.linalg.eigvalsh(np.diag([5.0, 2, 2, -1]) + 0.1)
    for shift in (-2, 0, 1.9, 2.05, 4, 6):
        assert whitening.eigenvalues_above(shift, diagonal, off) == (values > shift).sum()


def test_whitened_rows(spark, tmp_path):
    rng = np.random.default_rng(5)
    good = [(i, [float(v) for v in rng.normal(size=6) * [4, 3, 2, 1, 0.5, 0.1]], 0, "a", "b") for i in range(60)]
    odd = [(90, None, 0, "", ""), (91, [1.0, None, 2.0, 0.0, 0.0, 0.0], 0, "", ""), (92, [float("nan")] * 6, 0, "", ""), (93, [float("inf")] + [0.0] * 5, 0, "", ""), (None, good[3][1], 0, "", ""), good[4], (94, [-0.0] * 6, None, None, None)]
    rows = [row.asDict() for row in jobs.whitened_embeddings(spark, write(spark, tmp_path, good + odd)).collect()]
    vectors = {row[0]: np.floor(256 * np.array(row[1], np.float32).astype(float)).astype(int) for row in [*good, odd[4], odd[6]]}
    fit = np.unique(np.array(list(vectors.values())), axis=0)
    values = np.linalg.eigvalsh(np.cov(fit.T, bias=True))[::-1]
    assert len(rows) == 4 * (60 + 3)
    assert {row["n"] for row in rows} == {len(fit)}
    found = {}
    for row in rows:
        x = vectors[row["vec_id"]]
        assert row["deviation"] == int(((len(fit) * x - fit.sum(axis=0)) ** 2).sum())
        assert row["explained"] == pytest.approx(values[row["component"] - 1] / values.sum(), rel=1e-9)
        assert row["identity_error"] < 1e-9
        found[tuple(x), row["component"]] = row["whitened"]
    whitened = np.array([[found[tuple(x), k] for k in (1, 2, 3, 4)] for x in fit])
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(4), atol=1e-9)


def test_deviation_beyond_a_long_is_null():
    offsets, squares = whitening._deviations(np.array([[2**40, 0], [1, 1]]), 1000, np.array([5, 5]))
    assert squares == [None, 2 * 995**2]
    assert offsets[0, 0] == 2.0**40 * 1000 - 5


@pytest.mark.parametrize("rows", [[], [(1, None, 0, "", "")], [(1, [1.0, 2.0], 0, "", "")], [(1, [], 0, "", "")]])
def test_tables_without_variance(spark, tmp_path, rows):
    assert jobs.whitened_embeddings(spark, write(spark, tmp_path, rows)).count() == 0


def test_shorter_vectors_count_as_zero(spark, tmp_path):
    root = write(spark, tmp_path, [(1, [1.0, 2.0], 0, "", ""), (2, [1.0], 0, "", ""), (3, [], 0, "", "")])
    rows = jobs.whitened_embeddings(spark, root).collect()
    assert {(row["vec_id"], row["component"], row["n"]) for row in rows} == {(i, k, 3) for i in (1, 2, 3) for k in (1, 2)}
