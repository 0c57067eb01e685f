"""Tests for ALS matrix factorization on observed ratings."""

import numpy as np
import pytest

from shelfrank import limits
from shelfrank.models import ObservedFactorModel
from tests.brute_force import (
    brute_force_top_n,
    to_dense_ratings,
    to_dense_vectors,
    to_rank_tuples,
)
from tests.building import TINY_LIMITS, settings


def fitted_scores(model):
    return (
        to_dense_vectors(model.vectors, "user")
        @ to_dense_vectors(model.vectors, "book").T
    )


def test_fit_has_low_rmse_and_recommends_highly_rated_books(medium_split):
    model = ObservedFactorModel.fit(medium_split.train)
    ratings = to_dense_ratings(medium_split.train)
    scores = fitted_scores(model)
    recommendations = to_rank_tuples(model.recommend(medium_split.train))
    assert np.sqrt(np.nanmean((scores - ratings) ** 2)) < 0.7 * np.nanstd(ratings)
    assert recommendations == brute_force_top_n(scores.filter(ratings.isna()), 20)
    assert (
        ratings.mean()[[book for _, _, book in recommendations]].mean()
        > ratings.mean().mean()
    )


@pytest.mark.parametrize("key", ["user_id", "book_id"])
def test_factors_satisfy_normal_equations_with_hot_keys_and_extreme_ids(
    spark, awkward_split, key
):
    train = (
        awkward_split.train
        if key == "book_id"
        else awkward_split.train.toDF("book_id", "user_id", "rating")
    )
    with settings(spark, TINY_LIMITS | {limits.GROUP_ROWS.setting: 8}):
        model = ObservedFactorModel.fit(train, n_factors=6, iterations=1)
        ratings = to_dense_ratings(train)
    user_factors, book_factors = (
        to_dense_vectors(model.vectors, entity) for entity in ("user", "book")
    )
    assert (list(user_factors.index), list(book_factors.index)) == (
        list(ratings.index),
        list(ratings.columns),
    )
    assert ratings.count().max() > 2 * 8
    for book, column in ratings.items():
        observed = column.dropna()
        rater_factors = user_factors.loc[observed.index]
        penalty = 0.1 * np.nanstd(ratings) * len(observed)
        residuals = observed - rater_factors @ book_factors.loc[book]
        np.testing.assert_allclose(
            rater_factors.T @ residuals, penalty * book_factors.loc[book], atol=1e-9
        )
