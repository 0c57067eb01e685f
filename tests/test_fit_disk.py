"""Iterative training keeps only the latest iteration on disk."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from shelfrank import limits
from shelfrank.models import SvdModel, TowerSettings, TwoTowerModel
from shelfrank.operators import shards
from shelfrank.sources.scratch import ScratchArea
from tests.brute_force import to_dense_vectors
from tests.building import settings
from tests.test_blocks import RATINGS, train_ratings
from tests.traffic import (
    is_on_disk,
    get_executed_plan,
    record_calls,
    list_shuffle_files,
    remaining_shuffle_ids,
)

SMALL_TOWERS = TowerSettings(embedding_size=4, hidden_sizes=(8,), epochs=2)
FOUR_SHARDS = {limits.SHARD_RATINGS.setting: 45}


def test_svd_iterations_clean_up_shuffle_files(spark):
    with ScratchArea(spark) as scratch:
        train = scratch.materialize(train_ratings(spark))
        initial_shuffle_files = list_shuffle_files()
        SvdModel.fit(train, n_factors=2)
    # Only computing the matrix statistics and persisting the shards leave shuffle files behind.
    assert len(remaining_shuffle_ids(initial_shuffle_files)) <= 6
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


def test_scratch_area_releases_only_its_own_tables(spark, store):
    with ScratchArea(spark) as scratch:
        released_df = scratch.materialize(spark.range(3))
        retained_df = scratch.materialize(spark.range(4))
        external_df = store.write("foreign", spark.range(5))
        scratch.release(released_df.union(external_df), None)
        assert not Path(urlparse(released_df.inputFiles()[0]).path).exists()
        assert (retained_df.count(), external_df.count()) == (4, 5)


def test_epoch_checkpoint_has_one_vector_per_book(spark, store):
    with settings(spark, FOUR_SHARDS):
        TwoTowerModel.fit(train_ratings(spark), SMALL_TOWERS, progress=store)
    assert (
        store.read("epoch_2")
        .filter("kind = 'book'")
        .selectExpr("sum(size(ids))")
        .first()[0]
        == 12
    )


def test_multi_wave_fit_matches_single_wave_fit(spark, monkeypatch):
    with settings(spark, FOUR_SHARDS):
        single_wave = TwoTowerModel.fit(train_ratings(spark), SMALL_TOWERS)
        monkeypatch.setattr(shards, "WAVE_SHARDS", 2)
        multi_wave = TwoTowerModel.fit(train_ratings(spark), SMALL_TOWERS)
    for entity in ("user", "book"):
        np.testing.assert_allclose(
            *(
                to_dense_vectors(model.embeddings, entity)
                for model in (multi_wave, single_wave)
            ),
            atol=1e-6,
        )


def test_svd_shards_emit_only_user_vectors_in_final_step(spark, monkeypatch):
    kinds = []
    original_means = shards.ShardedRatings.means

    def record_kinds(self, messages):
        kinds.extend(row.kind for row in messages.select("kind").collect())
        return original_means(self, messages)

    monkeypatch.setattr(shards.ShardedRatings, "means", record_kinds)
    with settings(spark, FOUR_SHARDS):
        books = np.asarray(
            to_dense_vectors(
                SvdModel.fit(train_ratings(spark), n_factors=2).vectors, "book"
            )
        )
    assert set(kinds) == {"user"} and books.shape == (12, 2)
    np.testing.assert_allclose(books.T @ books, np.eye(2), atol=1e-9)


@pytest.mark.parametrize("n_features", [0, 1])
def test_final_epoch_does_not_aggregate_optimizer_moments(
    spark, monkeypatch, n_features
):
    vector_sizes = []
    original_means = shards.ShardedRatings.means

    def record_vector_sizes(self, messages):
        vector_sizes.extend(
            len(row.vector) for row in original_means(self, messages).collect()
        )
        return original_means(self, messages)

    monkeypatch.setattr(shards.ShardedRatings, "means", record_vector_sizes)
    features = [
        spark.range(40).selectExpr(f"id as {entity}_id", "id / 40 as level")
        for entity in ("user", "book")
    ]
    TwoTowerModel.fit(
        train_ratings(spark), SMALL_TOWERS, *(features if n_features else [])
    )
    assert vector_sizes == [SMALL_TOWERS.embedding_size + n_features] * (40 + 12)


def test_next_epoch_reads_checkpoint_without_copying(spark, store, monkeypatch):
    advance_calls = record_calls(monkeypatch, shards.ShardedRatings, "advance")
    TwoTowerModel.fit(train_ratings(spark), SMALL_TOWERS, progress=store)
    _, _, second_epoch_input, _ = advance_calls[1]
    assert sorted(second_epoch_input.inputFiles()) == sorted(
        store.read("epoch_1").inputFiles()
    )


def three_shards(spark, scratch):
    """Build three shards covering 100 users with 6 ratings each and 50 books with 12 ratings each."""
    ratings = spark.range(600).selectExpr(
        "id div 6 as user_id", "id % 50 as book_id", "1d as value"
    )
    return shards.ShardedRatings.build(ratings, 600, 3, scratch)


def test_partial_sums_from_earlier_waves_are_released(spark, monkeypatch):
    def emit_book_ids(shard, _):
        return {
            "book": shard.books.send_for_mean(
                shard.books.ids[:, None].astype(np.float32)
            )
        }

    def spy_materialize(df):
        materialized_dfs.append(ScratchArea.materialize(scratch, df))
        on_disk_counts.append(sum(map(is_on_disk, materialized_dfs)))
        return materialized_dfs[-1]

    materialized_dfs, on_disk_counts = [], []
    monkeypatch.setattr(shards, "WAVE_SHARDS", 1)
    with ScratchArea(spark) as scratch:
        ratings = three_shards(spark, scratch)
        monkeypatch.setattr(scratch, "materialize", spy_materialize)
        means = ratings.means(ratings.advance(emit_book_ids, rounded=False)).collect()
    assert on_disk_counts == [1, 2, 2]
    assert sorted(means) == [("book", book, [book]) for book in range(50)]


def test_final_svd_vectors_are_not_reshuffled(spark, monkeypatch):
    means_calls = record_calls(monkeypatch, shards.ShardedRatings, "means")
    model = SvdModel.fit(train_ratings(spark), n_factors=2)
    assert "Exchange" not in get_executed_plan(means_calls[0][-1])
    users, books = (
        np.asarray(to_dense_vectors(model.vectors, entity))
        for entity in ("user", "book")
    )
    np.testing.assert_allclose(
        users, ((RATINGS - model.default_rating) * (RATINGS > 0)) @ books, atol=1e-6
    )


def test_later_waves_do_not_rewrite_users_from_earlier_waves(spark, monkeypatch):
    def increment_user_values(shard, received):
        previous = received["user"].means() if received else shard.users.ids[:, None]
        return {"user": shard.users.send_for_mean(previous + 1.0)}

    def spy_materialize(df):
        materialized_df = ScratchArea.materialize(scratch, df)
        user_counts.append(materialized_df.selectExpr("sum(size(ids))").first()[0])
        return materialized_df

    user_counts = []
    monkeypatch.setattr(shards, "WAVE_SHARDS", 2)
    with ScratchArea(spark) as scratch:
        ratings = three_shards(spark, scratch)
        monkeypatch.setattr(scratch, "materialize", spy_materialize)
        means = ratings.means(
            ratings.advance(
                increment_user_values, ratings.advance(increment_user_values)
            )
        ).collect()
    assert max(user_counts) < 90
    assert sorted(means) == [("user", user, [user + 2]) for user in range(100)]


def test_shard_stores_features_per_id_not_per_rating(spark, monkeypatch):
    feature_sizes = []
    original_hold = ScratchArea.hold

    def record_feature_sizes(self, df):
        feature_sizes.extend(
            df.selectExpr(
                "size(book_features)", "2 * size(array_distinct(book_id))"
            ).collect()
        )
        return original_hold(self, df)

    monkeypatch.setattr(ScratchArea, "hold", record_feature_sizes)
    features = spark.range(1, 20).selectExpr(
        "id as book_id", "id as level", "nullif(-id, -3) as mood"
    )
    with settings(spark, FOUR_SHARDS):
        model = TwoTowerModel.fit(
            train_ratings(spark), SMALL_TOWERS, book_features=features
        )
    assert len(feature_sizes) == 4 and all(
        size == expected_size for size, expected_size in feature_sizes
    )
    expected = [[book, 0 if book == 3 else -book] for book in range(12)]
    np.testing.assert_allclose(
        np.asarray(to_dense_vectors(model.embeddings, "book"))[:, -2:],
        expected,
        atol=1e-5,
    )
