"""Whitening against a full eigenvalue decomposition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from barlytics.llm.queries import whitened_embeddings
from barlytics.llm.whitening import eigenvalues_above, identity_error, leading_eigenpairs, three_diagonals, whiten

SCHEMA = "vec_id long, embedding array<float>, id string, vector long, whitened string"


def covariance_with(values: list[float], seed: int) -> np.ndarray:
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return (turn * values) @ turn.T


@pytest.mark.parametrize("values", [[3.0], [2, 1], [5, 5, 5, 1], [1 + 1e-9, 1, 0.5, 0.1], [4, 3, 0, 0, 0], [0, 0, 0], list(range(40, 0, -1))])
def test_eigenpairs_match_full_decomposition(values):
    matrix = covariance_with(values, len(values))
    found, vectors = leading_eigenpairs(matrix, 8)
    expected = [v for v in values if v > 0][:8]
    assert np.allclose(found, expected, rtol=1e-12, atol=1e-12)
    assert np.allclose(vectors @ matrix @ vectors.T, np.diag(expected), atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(expected)), atol=1e-12)


@pytest.mark.parametrize("seed", range(40))
def test_crowded_eigenvalues_keep_their_numbers(seed):
    rows = np.random.default_rng(seed).standard_normal((3000, 64)) * 150
    matrix = np.cov(rows.T)
    found, vectors = leading_eigenpairs(matrix, 8)
    assert np.allclose(found, np.linalg.eigvalsh(matrix)[::-1][:8], rtol=1e-12)
    assert np.allclose(vectors @ matrix @ vectors.T, np.diag(found), atol=1e-9 * found[0])


def test_counts_number_the_eigenvalues():
    diagonals = three_diagonals(covariance_with([4, 3, 3, 1, 0.5], 1))
    assert [eigenvalues_above(diagonals, x) for x in (0, 0.7, 2, 3.5, 5)] == [5, 4, 3, 1, 0]


@pytest.fixture(scope="module")
def vectors():
    drawn = np.random.default_rng(5).standard_normal((300, 12)) * np.arange(1, 13)
    return [*drawn.tolist(), drawn[0].tolist(), drawn[0].tolist()]


def test_whitened_rows_match_and_odd_vectors_are_left_out(spark, vectors):
    odd = [None, [], [1.0] * 11 + [None], [1.0] * 11 + [math.nan], [math.inf] + [1.0] * 11, [1.0, 2.0], [1e30] * 12]
    rows = [(i, v, "x", 1, None) for i, v in enumerate(vectors + odd)]
    found, spectrum = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), components=4)
    got = {r.id: r for r in found.collect()}
    assert sorted(got) == list(range(len(vectors)))
    grid = np.floor(1024 * np.array(vectors, np.float32).astype(float)).astype(np.int64) + 100_000
    centred = grid - grid.mean(axis=0)
    values, turn = np.linalg.eigh(centred.T @ centred / len(grid))
    expected = centred @ turn[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    whitened = np.array([got[i].whitened for i in range(len(grid))])
    assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-9)
    assert [got[i].deviation for i in range(len(grid))] == ((len(grid) * grid - grid.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert identity_error(found, 4) < 1e-9


def test_without_spread_or_rows(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], "x", 1, None) for i in range(3)], SCHEMA)
    found, spectrum = whiten(same)
    assert [r.whitened for r in found.collect()] == [[], [], []] and spectrum.n == 3
    assert whiten(same.limit(0))[0].collect() == []


def test_registered_table_has_one_row_per_vector_and_component(spark, tmp_path, vectors):
    spark.createDataFrame([(i, v, "x", 1, None) for i, v in enumerate([*vectors, None])], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = whitened_embeddings(spark, str(tmp_path)).toPandas()
    assert len(rows) == 8 * len(vectors) and set(rows["component"]) == set(range(1, 9)) and set(rows["n"]) == {len(vectors)}
    assert rows["identity_error"].max() < 1e-9
    shares = rows.groupby("component")["explained"].first()
    assert shares.is_monotonic_decreasing and shares.sum() < 1


def test_registered_table_without_vectors(spark, tmp_path):
    spark.createDataFrame([(1, None, "x", 1, None)], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []
