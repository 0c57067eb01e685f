"""Fusion, weight search, the hybrid model and ranking metrics, checked against hand-computed examples."""

import math
from dataclasses import dataclass

import pytest

from shelfrank.models import Recommender
from shelfrank.operators.evaluation import compute_mean_metrics
from shelfrank.operators.lists import get_model_names, union_model_lists
from shelfrank.operators.splitting import filter_by_users
from shelfrank.sources.literals import create_literal_df
from tests.building import make_ratings_df


@dataclass
class StubRecommender(Recommender):
    books: dict[int, list[int]]

    def recommend(self, history, users=None, top_n=20, exclude_seen=True):
        rows = [
            (user, rank, book, 1.0)
            for user, books in self.books.items()
            for rank, book in enumerate(books, 1)
        ]
        recs = create_literal_df(
            history.sparkSession,
            rows,
            "user_id long, rank int, book_id long, score double",
        )
        return filter_by_users(recs, users)


def make_stacked_lists(spark, **models):
    return union_model_lists(
        {
            name: StubRecommender(books).recommend(make_ratings_df(spark, []))
            for name, books in models.items()
        }
    )


def test_metrics_match_hand_computed_example(spark):
    recs = make_stacked_lists(spark, model={1: [1, 2, 3], 5: [1]})
    relevant = create_literal_df(
        spark, [(1, 1), (1, 3), (1, 9), (2, 1)], "user_id long, book_id long"
    )
    mean_metrics = compute_mean_metrics(
        recs, relevant, get_model_names(recs), ks=[3]
    ).first()
    first_user_metrics = (2 / 3, 2 / 3, 1.5 / (1.5 + 1 / math.log2(3)), (1 + 2 / 3) / 2)
    assert mean_metrics.n_users == 2
    assert [2 * value for value in mean_metrics[-4:]] == pytest.approx(
        first_user_metrics
    )
