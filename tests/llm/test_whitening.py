"""Whitened vectors against numpy on the same rows."""

from __future__ import annotations

import numpy as np
import pytest

from mercato.llm import whitening

EMBEDDINGS = "vec_id long, embedding array<double>, n long, place string, cells int"


def embeddings(spark, rows, folder) -> str:
    """A folder with these embeddings, and further columns whose names the operator uses inside."""
    table = spark.createDataFrame([(i, v, 1, "x", None) for i, v in rows], EMBEDDINGS)
    table.write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


@pytest.mark.parametrize("size", [1, 2, 3, 40])
def test_components_are_eigenvectors(size):
    a = np.random.default_rng(size).normal(size=(3 * size, size))
    matrix = a.T @ a
    values, vectors = whitening.leading_components(matrix, 16)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:16], rtol=1e-12)
    assert np.allclose(vectors @ matrix, values[:, None] * vectors, atol=1e-11 * values[0])
    assert np.allclose(vectors @ vectors.T, np.eye(len(vectors)), atol=1e-13)


@pytest.mark.parametrize("matrix", [np.eye(6), np.diag([3.0, 3, 3, 1, 0, 0]), np.kron(np.eye(4), [[2.0, 1], [1, 2]]),
                                    np.ones((5, 5)), np.diag([1e12, 1, 1e-9])])
def test_equal_eigenvalues_have_separate_components(matrix):
    values, vectors = whitening.leading_components(matrix, 4)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], atol=1e-12 * values[0])
    assert np.allclose(vectors @ vectors.T, np.eye(len(vectors)), atol=1e-13)


def test_whitened_table_matches_numpy(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 20)) * np.linspace(0.2, 2, 20) + rng.normal(size=20)
    rows = [*enumerate(vectors.tolist()), *((1000 + i, vectors[7].tolist()) for i in range(200)), (1, vectors[1].tolist())]
    odd = [(2000, None), (2001, []), (2002, [None] * 20), (2003, [float("nan")] * 20), (2004, [float("inf")] * 20),
           (2005, [1.0])]
    got = whitening.whitened_vectors(spark, embeddings(spark, rows + odd, tmp_path)).toPandas()
    assert len(got) == 16 * len(rows) and set(got["vec_id"]) == {i for i, _ in rows}

    cells = np.floor(64 * vectors) + 1_000_000
    centred = cells - cells.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    want = centred @ axes[:, ::-1] / np.sqrt(values[::-1])
    one = got.drop_duplicates(["vec_id", "component"]).query("vec_id < 300").sort_values(["component", "vec_id"])
    for k, part in one.groupby("component"):
        sign = np.sign(want[0, k - 1] * part["whitened"].iloc[0])
        assert np.allclose(part["whitened"], sign * want[:, k - 1], atol=1e-8)
        assert np.allclose(part["explained"], values[-k] / values.sum(), rtol=1e-9)
    sums = [int(s) for s in cells.sum(axis=0)]
    exact = [sum((300 * int(x) - s) ** 2 for x, s in zip(v, sums)) for v in cells]
    assert one.query("component == 1")["deviation"].tolist() == exact
    assert set(got["n"]) == {300} and got["identity_error"].max() < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 1.0]), (2, [0.5, 1.0])]])
def test_without_variance_there_is_no_component(spark, tmp_path, rows):
    assert whitening.whitened_vectors(spark, embeddings(spark, rows, tmp_path)).collect() == []


def test_very_large_entries_stay_exact(spark):
    table = spark.createDataFrame([(i, [x * 1e15, float(i)]) for i, x in enumerate([1, 2, 4])], "vec_id long, vector array<double>")
    cells = whitening.on_grid(table)
    model, error = whitening.learn(cells)
    assert [r["deviation"] for r in whitening.whiten(cells, model).collect()] == [None] * 3 and error < 1e-4
