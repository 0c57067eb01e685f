"""Similarities are computed from blocks of books that are written once and never reshuffled."""

import numpy as np
import pytest

from shelfrank import limits
from shelfrank.models import PrunedItemModel
from shelfrank.models.item_based import compute_item_similarities
from tests.building import make_ratings_df, settings
from tests.traffic import get_executed_plan

# Every user rated books 0 and 7, so these limits split their ratings across blocks.
SMALL_BLOCKS = {limits.TILE_PAIRS.setting: 100, limits.PARTITION_BOOKS.setting: 8}
_random = np.random.default_rng(0)
RATINGS = _random.integers(1, 6, (40, 12)) * (
    (_random.random((40, 12)) < 0.2) | (np.arange(12) % 7 == 0)
)
N_COMMON = (RATINGS > 0).T.astype(int) @ (RATINGS > 0)
PEARSON = np.corrcoef(RATINGS.T)


def train_ratings(spark):
    return make_ratings_df(
        spark,
        [
            (*index, float(rating))
            for index, rating in np.ndenumerate(RATINGS)
            if rating
        ],
    )


def test_similarity_plan_has_no_shuffle(spark):
    assert "Exchange" not in get_executed_plan(
        compute_item_similarities(train_ratings(spark), "pearson")
    )


def test_pairs_are_aggregated_for_books_split_across_blocks(spark):
    with settings(spark, SMALL_BLOCKS):
        actual = sorted(
            compute_item_similarities(train_ratings(spark), "pearson").collect()
        )
    pairs = np.argwhere(np.triu(N_COMMON, 1))
    assert list(map(tuple, actual)) == [
        (a, b, N_COMMON[a, b], pytest.approx(PEARSON[a, b])) for a, b in pairs
    ]


def test_per_tile_pruning_preserves_top_neighbours(spark):
    with settings(spark, SMALL_BLOCKS):
        actual = sorted(
            PrunedItemModel.fit(train_ratings(spark), 2, "pearson").neighbours.collect()
        )
    scores = PEARSON * (N_COMMON > 0) * (1 - np.eye(12))
    expected = [
        (a, b)
        for a in range(12)
        for b in np.argsort(-scores[a])[:2]
        if scores[a, b] > 0
    ]
    assert [(row.book_id, row.similar_book_id) for row in actual] == expected
