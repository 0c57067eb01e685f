"""A freshly fitted item-based model predicts without shuffling its similarities."""

import numpy as np
import pytest

from shelfrank.models import ItemBasedModel
from tests.building import settings
from tests.comparing import assert_same_rows
from tests.test_blocks import PEARSON, RATINGS, SMALL_BLOCKS, train_ratings
from tests.traffic import get_executed_plan


def all_pairs(spark):
    return spark.range(41 * 13).selectExpr(
        "nullif(id div 13, 40) as user_id", "id % 13 as book_id"
    )


def test_predictions_avoid_similarity_shuffle_and_match_saved_model(spark, store):
    train = train_ratings(spark)
    model = ItemBasedModel.fit(train, "pearson", n_neighbours=2)
    predictions = model.predict(all_pairs(spark), train)
    assert "similarities" not in get_executed_plan(predictions)
    assert_same_rows(
        predictions, model.save(store.path("model")).predict(all_pairs(spark), train)
    )


def test_similarity_to_history_includes_books_split_across_blocks(spark):
    train = train_ratings(spark)
    with settings(spark, SMALL_BLOCKS):
        actual = (
            ItemBasedModel.fit(train, "pearson")
            .similarity_to_history(all_pairs(spark), train)
            .collect()
        )
    expected = [
        (*index, pytest.approx(total))
        for index, total in np.ndenumerate((RATINGS > 0) @ PEARSON)
    ]
    assert sorted(map(tuple, actual)) == expected
