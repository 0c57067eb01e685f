"""Tests for exact top-k vector search against brute-force scoring of all pairs."""

import logging
import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from shelfrank.llm import queries, queries_sql
from shelfrank.llm.pivot_search import Block, PivotIndex, quantize
from shelfrank.sources.literals import create_literal_df
from tests.comparing import assert_same_rows, run_sql
from tests.llm.building import (
    collect_sorted,
    sort_rows,
    read_parquet_rows,
    with_colliding_columns,
)


def vectors(spark, rows, element_type="bigint"):
    return with_colliding_columns(
        create_literal_df(spark, rows, f"vec_id bigint, v array<{element_type}>"),
        "vector",
        "distances",
    )


def brute_force_top_k(
    vectors_by_id: dict[int, list[int]], query_ids, k: int
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = [
            (-sum(map(int.__mul__, vectors_by_id[query_id], v)), candidate_id)
            for candidate_id, v in vectors_by_id.items()
            if candidate_id != query_id
        ]
        rows += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sort_rows(rows)


def make_clustered_vectors(n: int, spread: int) -> list[list[int]]:
    rng = np.random.default_rng(spread)
    centroids = rng.normal(size=(20, 8))
    centroids = spread * centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
    return (
        centroids[rng.integers(20, size=n)].astype(int) + rng.integers(-1, 2, (n, 8))
    ).tolist()


@pytest.mark.parametrize("spread", [2, 10**5, 10**9])
def test_top_k_is_exact_with_ties_at_any_magnitude(spark, spread):
    valid_vectors = dict(
        enumerate(
            [
                *make_clustered_vectors(400, spread),
                *[[1] * 8] * 60,
                [0] * 8,
                [],
                [3],
                [1] * 12,
            ]
        )
    )
    invalid_rows = [(None, [1] * 8), (900, None), (901, [1, None])]
    vectors_df = vectors(
        spark, [*valid_vectors.items(), (0, valid_vectors[0]), *invalid_rows]
    )
    query_df = vectors_df.filter("vec_id % 7 = 0 or vec_id > 458")
    result_df = PivotIndex.build(vectors_df, "vec_id", "v", n_sampled=50).search(
        query_df, "vec_id", "v", k=5, block_cells=5000
    )
    assert collect_sorted(result_df) == brute_force_top_k(
        valid_vectors, [i for i in valid_vectors if i % 7 == 0 or i > 458], 5
    )


def test_pivots_prune_most_candidates_on_clustered_vectors(spark):
    index_table = PivotIndex.build(
        vectors(spark, enumerate(make_clustered_vectors(2000, 100))), "vec_id", "v"
    ).table.toArrow()
    block = Block(index_table, 8, np.float32)
    for row in range(100):
        block.best(block, row, 5, skip_own_id=True)
    assert block.n_scored < 0.1 * 100 * 2000


def test_excludes_non_finite_vectors_and_returns_all_matches_when_fewer_than_k(spark):
    rows = [
        (1, [0.5, -0.01]),
        (2, [1.0, 1.0]),
        (3, [float("nan"), 0.0]),
        (4, [0.0, float("-inf")]),
    ]
    vectors_df = vectors(spark, rows, "float")
    vector_col = quantize("v", 64)
    result_df = PivotIndex.build(vectors_df, "vec_id", vector_col).search(
        vectors_df, "vec_id", vector_col, k=20
    )
    assert collect_sorted(result_df) == [
        (1, 1, 2, 32 * 64 - 64),
        (2, 1, 1, 32 * 64 - 64),
    ]
    with pytest.raises(TypeError, match="whole numbers"):
        PivotIndex.build(vectors_df, "vec_id", "v")


def test_large_magnitude_vectors_raise_only_when_returned_score_overflows(spark):
    rows = enumerate(
        [
            [1.0, 0.5, 0],
            [4e7, 0, 0],
            [2.0**100, -(2.0**101), 9],
            [-3e38, 0, 0],
            [0.5, 0, 3e38],
        ]
    )
    vectors_df = vectors(spark, [*rows, (5, [-1.0, 0, 0])], "float")
    vector_col = quantize("v", 64)
    index = PivotIndex.build(vectors_df, "vec_id", vector_col)
    query_df = vectors_df.filter("vec_id = 0")
    expected = [
        (0, 1, 1, 163_840_000_000),
        (0, 2, 4, 2048),
        (0, 3, 2, 0),
        (0, 4, 5, -4096),
    ]
    assert collect_sorted(index.search(query_df, "vec_id", vector_col, k=4)) == expected
    with pytest.raises(PySparkException, match="0 and 3 does not fit"):
        index.search(query_df, "vec_id", vector_col, k=5).collect()


def test_queries_probe_few_cells_on_clustered_vectors(spark, caplog):
    vectors_by_id = dict(enumerate(make_clustered_vectors(2000, 100)))
    vectors_df = vectors(spark, vectors_by_id.items())
    with caplog.at_level(logging.DEBUG, "shelfrank"):
        result_df = PivotIndex.build(vectors_df, "vec_id", "v").search(
            vectors_df.filter("vec_id < 200"), "vec_id", "v", k=5
        )
    assert collect_sorted(result_df) == brute_force_top_k(vectors_by_id, range(200), 5)
    assert (
        0
        < sum(record.args[0] for record in caplog.records if "Scoring" in record.msg)
        < 0.15 * 200 * 2000
    )


def test_query_matches_brute_force(spark, small_dir):
    embeddings = read_parquet_rows(small_dir, "embeddings", "vec_id", "embedding")
    vectors_by_id = {
        vec_id: [math.floor(64 * x) for x in vector] for vec_id, vector in embeddings
    }
    expected = brute_force_top_k(
        vectors_by_id, [i for i in vectors_by_id if i % 20 == 0], 20
    )
    assert collect_sorted(queries.exact_top_k(spark, small_dir)) == expected


def test_empty_index_returns_no_rows(spark):
    index = PivotIndex.build(vectors(spark, []), "vec_id", "v")
    assert index.search(vectors(spark, [(1, [1])]), "vec_id", "v", k=3).collect() == []


def test_query_matches_sql(spark, medium_dir):
    assert_same_rows(
        queries.exact_top_k(spark, medium_dir),
        run_sql(queries_sql.EXACT_TOP_K_SQL, medium_dir),
    )
