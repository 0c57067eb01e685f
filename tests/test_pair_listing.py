"""Each co-rated pair is emitted once, from bounded blocks, in an order that compresses well. Ratings are synthetic."""

import numpy as np
import pytest

from shelfrank import limits
from shelfrank.models.item_based import compute_item_similarities
from shelfrank.operators import pair_listing
from tests.building import make_ratings_df, settings
from tests.test_blocks import N_COMMON, PEARSON, RATINGS, SMALL_BLOCKS, train_ratings
from tests.traffic import record_calls


def test_pairs_from_long_history_compress_well(spark, tmp_path):
    # One user rated every book. Each book also has up to 200 users who rated only that book and determine its norm.
    n_books = 3_000
    books = spark.range(n_books).selectExpr("id as book_id")
    long_history = books.selectExpr(
        "-1L as user_id", "book_id", "1d + pmod(hash(book_id, 1), 5) as rating"
    )
    exclusive_users_expr = "explode(sequence(200 * book_id, 200 * book_id + pmod(hash(book_id), 200))) as user_id"
    train = long_history.union(
        books.selectExpr(exclusive_users_expr, "book_id", "4d as rating")
    )
    compute_item_similarities(train).coalesce(1).write.parquet(str(tmp_path / "pairs"))
    n_pairs = n_books * (n_books - 1) // 2
    assert spark.read.parquet(str(tmp_path / "pairs")).count() == n_pairs
    assert (
        sum(file.stat().st_size for file in (tmp_path / "pairs").glob("*.parquet"))
        < 5 * n_pairs
    )


@pytest.mark.parametrize("metric", ["cosine", "pearson"])
@pytest.mark.parametrize(
    "block_limits", [{}, SMALL_BLOCKS], ids=["whole books", "divided books"]
)
def test_batched_pairs_match_dense_similarities(
    spark, monkeypatch, metric, block_limits
):
    monkeypatch.setattr(pair_listing, "SORTED_COMPARISONS", 5)
    unit_vectors = RATINGS / np.linalg.norm(RATINGS, axis=0)
    expected = PEARSON if metric == "pearson" else unit_vectors.T @ unit_vectors
    with settings(spark, block_limits):
        actual = sorted(
            compute_item_similarities(train_ratings(spark), metric).collect()
        )
    pairs = np.argwhere(np.triu(N_COMMON, 1))
    assert list(map(tuple, actual)) == [
        (a, b, N_COMMON[a, b], pytest.approx(expected[a, b])) for a, b in pairs
    ]


@pytest.mark.parametrize(
    "limit", [{limits.TILE_PAIRS.setting: 20}, {limits.PARTITION_BOOKS.setting: 10}]
)
def test_books_with_equal_norms_do_not_skew_blocks(spark, monkeypatch, limit):
    train = make_ratings_df(spark, [(book % 50, book, 5.0) for book in range(100)])
    write_calls = record_calls(monkeypatch, pair_listing, "write_blocks")
    with settings(spark, limit):
        actual = sorted(map(tuple, compute_item_similarities(train).collect()))
    assert actual == [(book, book + 50, 1, 1.0) for book in range(50)]
    assert (
        max(
            n_ratings
            for _, n_ratings in write_calls[0][0].groupBy("block").count().collect()
        )
        <= 10
    )


def test_returns_no_pairs_without_common_users(spark):
    train = make_ratings_df(spark, [(1, 1, 5.0), (2, 2, 3.0)])
    assert compute_item_similarities(train).collect() == []
    assert compute_item_similarities(train.limit(0)).collect() == []
