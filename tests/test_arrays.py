"""Tests for the NumPy helpers against naive reference implementations."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from shelfrank.functions.arrays import (
    top_k_per_group,
    top_k_candidates,
    seeded_normal_vectors,
    sparse_dense_matmul,
)

deterministic_settings = settings(deadline=None, database=None, derandomize=True)
tied_scores = arrays(
    float,
    array_shapes(min_dims=2, max_dims=2, max_side=60),
    elements=st.sampled_from([-2, 0, 0.3, 0.3 + 1e-12, 1, 5]),
)


def brute_force_top_k(row: np.ndarray, k: int) -> list[int]:
    return sorted(range(len(row)), key=lambda column: (-round(row[column], 8), column))[
        :k
    ]


@deterministic_settings
@given(tied_scores, st.integers(1, 6))
def test_candidates_include_top_k_of_each_row(scores, k):
    rows, columns = top_k_candidates(scores, k, slack=1e-8, above=0.0)
    top_indices, ranks = top_k_per_group(rows, scores[rows, columns], k)
    assert list(zip(rows[top_indices], columns[top_indices], ranks)) == [
        (row, column, rank)
        for row in range(len(scores))
        for rank, column in enumerate(brute_force_top_k(scores[row], k), 1)
        if scores[row, column] > 0
    ]


@deterministic_settings
@given(tied_scores)
def test_sparse_dense_matmul_matches_dense_product(matrix):
    matrix[-1, 0] = 1
    dense = np.random.default_rng(0).normal(size=(matrix.shape[1], 4))
    rows, columns = np.nonzero(matrix)
    np.testing.assert_allclose(
        sparse_dense_matmul(rows, columns, matrix[rows, columns], dense),
        matrix @ dense,
        atol=1e-9,
    )


def test_seeded_vectors_are_normal_and_depend_only_on_id_and_seed():
    ids = np.arange(-2000, 2000) * 2**20
    vectors = seeded_normal_vectors(ids, 16, seed=1)
    np.testing.assert_array_equal(
        vectors[5:9], seeded_normal_vectors(ids[5:9], 16, seed=1)
    )
    np.testing.assert_allclose(vectors.T @ vectors / len(ids), np.eye(16), atol=0.15)
    assert not np.allclose(vectors, seeded_normal_vectors(ids, 16, seed=2))
