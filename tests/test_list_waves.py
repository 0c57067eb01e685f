"""Exact item-based recommendations are computed in waves of bounded size."""

from shelfrank import limits
from shelfrank.models import ItemBasedModel
from shelfrank.operators import exact_lists
from tests.building import make_ratings_df, settings
from tests.comparing import assert_same_rows
from tests.test_blocks import SMALL_BLOCKS, train_ratings
from tests.traffic import record_calls


def assert_waves_match_single_pass(
    spark, monkeypatch, metric: str, extra_limits: dict
) -> None:
    train = train_ratings(spark)
    single_pass_recs = ItemBasedModel.fit(train, metric, n_neighbours=2).recommend(
        train, top_n=3
    )
    monkeypatch.setattr(exact_lists, "parallelism", lambda _: 2)
    monkeypatch.setattr(exact_lists, "TILES_PER_CORE", 1)
    monkeypatch.setattr(exact_lists, "WAVE_TILES", 2)
    tiling_calls = record_calls(monkeypatch, exact_lists, "deal_tiles")
    with settings(spark, SMALL_BLOCKS | extra_limits):
        multi_wave_recs = ItemBasedModel.fit(train, metric, n_neighbours=2).recommend(
            train, top_n=3
        )
    assert len(tiling_calls) >= 4 and all(
        n_tiles <= 2 for _, n_tiles, _ in tiling_calls
    )
    assert_same_rows(multi_wave_recs, single_pass_recs)


def test_waves_respect_tile_limit(spark, monkeypatch):
    assert_waves_match_single_pass(spark, monkeypatch, "cosine", {})


def test_bounded_waves_preserve_negative_correlations_and_split_histories(
    spark, monkeypatch
):
    assert_waves_match_single_pass(
        spark, monkeypatch, "pearson", {limits.GROUP_ROWS.setting: 5}
    )


def test_popular_books_with_consecutive_ids_do_not_skew_waves(spark, monkeypatch):
    # Every user rated books 0 to 5, which account for half of the ratings, plus six books no other user rated.
    user_books = {
        user: [*range(6), *range(6 * user + 6, 6 * user + 12)] for user in range(20)
    }
    train = make_ratings_df(
        spark,
        [
            (user, book, 1.0 + user * book % 5)
            for user in user_books
            for book in user_books[user]
        ],
    )
    model = ItemBasedModel.fit(train, "pearson", n_neighbours=2)
    single_pass_recs = model.recommend(train, top_n=200)
    monkeypatch.setattr(exact_lists, "_wave_ends", lambda *_: [0.25, 0.5])
    whole_rows_calls = record_calls(monkeypatch, exact_lists, "whole_rows")
    assert_same_rows(model.recommend(train, top_n=200), single_pass_recs)
    _, _, first_wave_max_id, _ = whole_rows_calls[0]
    assert train.filter(train.book_id <= first_wave_max_id).count() < 0.4 * 240
