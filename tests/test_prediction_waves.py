"""Item-based predictions process targets in waves to limit the compared pairs on disk at any one time."""

import numpy as np
import pytest

from shelfrank.models import ItemBasedModel
from shelfrank.operators import neighbourhoods
from shelfrank.operators.blocks import BookBlocks
from tests.building import make_ratings_df, settings
from tests.test_block_predictions import all_pairs
from tests.test_blocks import PEARSON, RATINGS, SMALL_BLOCKS, train_ratings
from tests.traffic import (
    is_on_disk,
    get_executed_plan,
    record_calls,
    list_shuffle_files,
    remaining_shuffle_ids,
)


@pytest.fixture
def two_waves(spark, monkeypatch):
    monkeypatch.setattr(neighbourhoods, "WAVE_TILES", 12)
    with settings(spark, SMALL_BLOCKS):
        yield


def test_each_wave_materializes_only_predictions(spark, two_waves):
    train = train_ratings(spark)
    predictions = ItemBasedModel.fit(train, "pearson", n_neighbours=1).predict(
        all_pairs(spark), train
    )
    assert "Union" in get_executed_plan(
        predictions
    ) and "MapInArrow" not in get_executed_plan(predictions)
    nearest_indices = np.where(RATINGS[:, None, :] > 0, PEARSON, -np.inf).argmax(axis=2)
    expected = np.take_along_axis(RATINGS, nearest_indices, axis=1)
    known_id_rows = sorted(
        predictions.filter("user_id < 40 and book_id < 12").collect()
    )
    assert [row.prediction for row in known_id_rows] == pytest.approx(
        expected.ravel().tolist()
    )


def test_pairs_without_common_users_are_filtered_within_tiles(spark, monkeypatch):
    top_k_calls = record_calls(monkeypatch, neighbourhoods, "top_k")
    train = make_ratings_df(
        spark,
        [
            (1, 10, 5.0),
            (1, 11, 1.0),
            (1, 12, 2.0),
            (2, 10, 4.0),
            (2, 20, 4.0),
            (3, 30, 3.0),
        ],
    )
    test = make_ratings_df(spark, [(1, 20, 4.0), (1, 30, 4.0)])
    errors = ItemBasedModel.fit(train).sweep_neighbours(test, train, [1, 50]).collect()
    assert list(map(tuple, errors)) == [(k, 2, 1, pytest.approx(1.0)) for k in (1, 50)]
    assert top_k_calls[0][0].select("book_id", "other_id").collect() == [(20, 10)]


def test_each_wave_materializes_only_similarity_sums(spark, two_waves):
    train = train_ratings(spark)
    similarity_sums = ItemBasedModel.fit(train, "pearson").similarity_to_history(
        all_pairs(spark), train
    )
    assert "Union" in get_executed_plan(
        similarity_sums
    ) and "Exchange" not in get_executed_plan(similarity_sums)
    expected = [
        (*index, pytest.approx(total))
        for index, total in np.ndenumerate((RATINGS > 0) @ PEARSON)
    ]
    assert sorted(map(tuple, similarity_sums.collect())) == expected


def test_history_shuffles_and_scratch_tables_are_cleaned_up_after_waves(
    spark, two_waves, monkeypatch
):
    train = train_ratings(spark)
    attach_calls = record_calls(monkeypatch, BookBlocks, "attach")
    model = ItemBasedModel.fit(train)
    initial_shuffle_files = list_shuffle_files()
    similarity_sums = model.similarity_to_history(all_pairs(spark), train)
    assert not remaining_shuffle_ids(initial_shuffle_files)
    assert [is_on_disk(df) for *_, (df, _) in attach_calls] == [False, False]
    assert similarity_sums.count() == RATINGS.size
