"""Tests for the parts of item-based collaborative filtering that have no SQL equivalent."""

import numpy as np
import pandas as pd
import pytest

from shelfrank import limits
from shelfrank.models import ItemBasedModel, PrunedItemModel
from tests.brute_force import (
    brute_force_top_n,
    cosines,
    to_dense_ratings,
    to_rank_tuples,
    top_n_recall,
)
from tests.building import TINY_LIMITS, settings


def dense_predictions(
    ratings: pd.DataFrame, similarities: pd.DataFrame, k: int
) -> pd.DataFrame:
    predictions = ratings * np.nan
    for user, row in ratings.iterrows():
        user_ratings = row.dropna()
        for book in ratings.columns:
            weights = similarities.loc[book, user_ratings.index]
            weights = weights[(-weights.round(8)).sort_values(kind="stable").index[:k]]
            if abs(weights.sum()) > 1e-12:
                predictions.at[user, book] = (
                    weights * user_ratings
                ).sum() / weights.sum()
    return predictions.clip(1, 5)


@pytest.mark.parametrize(
    ("metric", "exclude_seen"), [("pearson", True), ("cosine", False)]
)
@pytest.mark.parametrize(
    "more_limits",
    [{}, TINY_LIMITS],
    ids=["one part", "many parts and a divided reader"],
)
def test_tiled_recommendations_match_dense_predictions(
    spark, awkward_split, metric, exclude_seen, more_limits
):
    train = awkward_split.train
    ratings = to_dense_ratings(awkward_split.train)
    similarities = (
        ratings.fillna(0).corr()
        if metric == "pearson"
        else cosines(ratings.fillna(0).T).fillna(1)
    )
    expected = dense_predictions(ratings, similarities, k=3)
    with settings(
        spark,
        more_limits
        | {limits.TILE_RATINGS.setting: 150, limits.TILE_PAIRS.setting: 800},
    ):
        recs = ItemBasedModel.fit(train, metric, n_neighbours=3).recommend(
            train, top_n=6, exclude_seen=exclude_seen
        )
        assert to_rank_tuples(recs) == brute_force_top_n(
            expected.where(ratings.isna()) if exclude_seen else expected, 6
        )


def test_approximate_neighbour_recall_with_users_who_rated_every_book(medium_split):
    ratings = medium_split.train.select("user_id", "book_id", "rating")
    heavy_user_ratings = ratings.selectExpr(
        "explode(array(-1L, -2L)) as user_id", "book_id"
    ).distinct()
    heavy_user_ratings = heavy_user_ratings.selectExpr(
        "*", "pmod(hash(user_id, book_id), 5) + 1d as rating"
    )
    train = ratings.unionByName(heavy_user_ratings)
    default_neighbours = PrunedItemModel.fit_approximately(train, keep=10).neighbours
    low_recall_neighbours = PrunedItemModel.fit_approximately(
        train, keep=10, n_offered=8
    ).neighbours
    scores = cosines(to_dense_ratings(train).fillna(0).T)
    assert (
        0.9
        < top_n_recall(default_neighbours, scores[scores > 0], 10, tolerance=1e-9)
        < 1
    )
    assert (
        0.3
        < top_n_recall(low_recall_neighbours, scores[scores > 0], 10, tolerance=1e-9)
        < 0.85
    )


def test_unknown_metric_raises(awkward_split):
    with pytest.raises(ValueError, match="jaccard"):
        ItemBasedModel.fit(awkward_split.train, "jaccard")
