"""Pruned item-based models shuffle few candidates and few copies of each neighbour list. The ratings are synthetic."""

import numpy as np
import pandas as pd

from shelfrank import limits
from shelfrank.models import PrunedItemModel, item_based
from shelfrank.operators import votes
from tests.brute_force import brute_force_top_n, to_rank_tuples
from tests.building import make_ratings_df, settings
from tests.comparing import assert_same_rows
from tests.traffic import record_calls

# Duplicate every book's ratings to create similarity ties.
_random = np.random.default_rng(0)
RATINGS = np.tile(
    _random.integers(1, 6, (20, 30)) * (_random.random((20, 30)) < 0.5), 2
)


def train_ratings(spark):
    return make_ratings_df(
        spark,
        [
            (*index, float(rating))
            for index, rating in np.ndenumerate(RATINGS)
            if rating
        ],
    )


def test_later_blocks_emit_only_candidates_above_running_threshold(spark, monkeypatch):
    ranking_calls = record_calls(monkeypatch, item_based, "nearest_books")
    with settings(spark, {limits.TILE_PAIRS.setting: 130}):
        actual = to_rank_tuples(
            PrunedItemModel.fit(train_ratings(spark), keep=2).neighbours
        )
        n_candidates = ranking_calls[0][0].count()
    unit_vectors = RATINGS / np.linalg.norm(RATINGS, axis=0)
    assert actual == brute_force_top_n(
        pd.DataFrame(unit_vectors.T @ unit_vectors).mask(np.eye(60, dtype=bool)), 2
    )
    assert n_candidates < 60 * 3 * 5


def test_user_batches_share_one_copy_of_each_neighbour_list(spark, monkeypatch):
    history = spark.range(12_000).selectExpr(
        "id div 6 as user_id", "id * 7 % 101 as book_id", "1d + id % 5 as rating"
    )
    neighbours = spark.range(100 * 50).selectExpr(
        "id div 50 as book_id",
        "id * 3 % 157 as similar_book_id",
        "(1 + id % 11) / 16 as similarity",
    )
    voting_rule = votes.VotingRule(
        lambda similarity, rating: (similarity * rating, similarity), n_nearest=2
    )
    monkeypatch.setattr(votes, "parallelism", lambda _: 1)
    by_tile_calls = record_calls(monkeypatch, votes, "by_tile")
    with settings(spark, {limits.TILE_PAIRS.setting: 150_000}):
        actual = votes.aggregate_votes(voting_rule, history, neighbours, 3, True)
    assert_same_rows(
        actual,
        votes.aggregate_votes_with_joins(voting_rule, history, neighbours, 3, True),
    )
    assert by_tile_calls[1][0].count() == 100
