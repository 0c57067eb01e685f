"""Tests for the two-tower model: gradients, model quality and resuming from a checkpoint."""

import numpy as np
import pytest
from pyspark.sql.functions import count, stddev_pop, var_pop

from shelfrank import limits
from shelfrank.functions.arrays import seeded_normal_vectors
from shelfrank.models import TowerSettings, TwoTowerModel
from shelfrank.models.network import Adam, Tower, clip_norm
from shelfrank.operators.evaluation import rmse
from shelfrank.operators.splitting import create_holdout
from shelfrank.sources.dataset import Dataset
from shelfrank.sources.store import get_latest_version
from tests.brute_force import (
    brute_force_top_n,
    to_dense_ratings,
    to_dense_vectors,
    to_rank_tuples,
    top_n_recall,
)
from tests.building import make_ratings_df, settings
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def model(medium_split):
    return TwoTowerModel.fit(medium_split.train)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    layer_sizes = (3, 6, 5, 4)
    tower = Tower(
        layer_sizes, rng.normal(size=Tower.initial(layer_sizes, rng).weights.size)
    )
    inputs = rng.normal(size=(7, 3))
    output_gradient = rng.normal(size=(7, 4))
    tower.forward(inputs)
    input_gradient = tower.backward(output_gradient)

    def numeric_gradient(values):
        gradient = np.zeros(values.shape)
        for index in np.ndindex(values.shape):
            original = values[index]
            loss = np.vdot(tower.forward(inputs), output_gradient)
            values[index] += 1e-5
            gradient[index] = (
                np.vdot(tower.forward(inputs), output_gradient) - loss
            ) / (values[index] - original)
            values[index] = original
        return gradient

    np.testing.assert_allclose(input_gradient, numeric_gradient(inputs), atol=1e-3)
    np.testing.assert_allclose(
        tower.gradient, numeric_gradient(tower.weights), atol=1e-3
    )


def test_adam_first_step_updates_selected_rows_by_learning_rate():
    params = np.zeros((3, 2))
    Adam(params, rate=0.1).step(np.array([[5.0, -0.01]]), np.array([1]))
    np.testing.assert_allclose(params, [[0, 0], [-0.1, 0.1], [0, 0]], atol=1e-6)


def test_adam_resumes_from_saved_moments():
    uninterrupted, resumed = np.zeros((2, 3))
    first_gradient, second_gradient = np.array([[1.0, -2.0, 3.0], [-4.0, -1.0, 0.5]])
    adam = Adam(uninterrupted, 0.1)
    interrupted_adam = Adam(resumed, 0.1)
    adam.step(first_gradient)
    adam.step(second_gradient)
    interrupted_adam.step(first_gradient)
    Adam(resumed, 0.1, interrupted_adam.moments, n_steps=1).step(second_gradient)
    np.testing.assert_array_equal(resumed, uninterrupted)


def test_full_batch_training_matches_local_adam(spark):
    """When one batch covers all ratings, each epoch is a single step, so the expected result can be computed locally."""
    targets = np.random.default_rng(0).integers(0, 5, (6, 7)) / 4
    train = make_ratings_df(
        spark, [(*index, 1 + 4 * target) for index, target in np.ndenumerate(targets)]
    )
    tower_settings = TowerSettings(
        embedding_size=4, hidden_sizes=(8,), epochs=3, batch_size=42, seed=1
    )
    model = TwoTowerModel.fit(train, tower_settings)
    rng = np.random.default_rng(1)
    towers = [Tower.initial((4, 8, 4), rng) for _ in range(2)]
    embeddings = [
        0.01 * seeded_normal_vectors(np.arange(n), 4, seed)
        for n, seed in zip(targets.shape, (2, 3))
    ]
    optimisers = [
        Adam(params, 0.001)
        for params in (*embeddings, *(tower.weights for tower in towers))
    ]
    for _ in range(3):
        users, books = map(Tower.forward, towers, embeddings)
        score_grads = 2 * (users @ books.T - targets) / targets.size
        gradients = [
            *map(Tower.backward, towers, (score_grads @ books, score_grads.T @ users)),
            *(t.gradient for t in towers),
        ]
        clip_norm(gradients, 1.0)
        for optimiser, gradient in zip(optimisers, gradients):
            optimiser.step(gradient)
    np.testing.assert_allclose(
        to_dense_vectors(model.embeddings, "book"), embeddings[1], atol=1e-5
    )


def test_rmse_is_stable_across_shard_counts(spark, large_dir):
    train, test = create_holdout(Dataset(spark, large_dir).ratings)
    errors = []
    for n_shards in (8, 48):
        with settings(
            spark, {limits.SHARD_RATINGS.setting: train.count() // n_shards + 1}
        ):
            errors.append(
                TwoTowerModel.fit(train)
                .predict(test)
                .filter("known")
                .agg(rmse())
                .first()[0]
            )
    assert errors[1] == pytest.approx(errors[0], rel=0.01)


def test_gradients_are_clipped_by_global_norm():
    gradients = [np.array([3.0]), np.array([4.0])]
    clip_norm(gradients, 1.0)
    np.testing.assert_allclose(gradients, [[0.6], [0.8]])


def test_loss_falls_below_target_variance(model, medium_split):
    history = model.history.orderBy("epoch").collect()
    n_examples, variance = medium_split.train.agg(
        count("*"), var_pop("rating") / 16
    ).first()
    assert [(row.epoch, row.n_examples) for row in history] == [
        (epoch, n_examples) for epoch in range(1, 6)
    ]
    assert history[-1].loss < min(history[0].loss, 0.8 * variance)


def test_vectors_have_unit_norm_and_fit_training_ratings(model, medium_split):
    users, books = (
        to_dense_vectors(model.vectors, entity) for entity in ("user", "book")
    )
    targets = (to_dense_ratings(medium_split.train) - 1) / 4
    assert (len(users), len(books), users.shape[1]) == (*targets.shape, 64)
    np.testing.assert_allclose(
        np.linalg.norm(np.vstack([users, books]), axis=1), 1, atol=1e-5
    )
    assert np.nanmean((users @ books.T - targets) ** 2) < 0.8 * np.nanvar(targets)


def test_holdout_predictions_beat_mean_baseline(model, medium_split):
    predictions_df = model.predict(medium_split.test)
    holdout_rmse, rating_stddev = (
        predictions_df.filter("known").agg(rmse(), stddev_pop("rating")).first()
    )
    assert holdout_rmse < 0.9 * rating_stddev
    assert {row.prediction for row in predictions_df.filter("not known").collect()} == {
        3.0
    }


def test_recommendations_are_ranked_by_dot_product(model, medium_split):
    scores = (
        to_dense_vectors(model.vectors, "user")
        @ to_dense_vectors(model.vectors, "book").T
    )
    unseen_scores = scores.filter(to_dense_ratings(medium_split.train).isna())
    assert to_rank_tuples(model.recommend(medium_split.train)) == brute_force_top_n(
        unseen_scores, 20
    )
    approximate_df = model.with_options(approximate=True).recommend(medium_split.train)
    assert top_n_recall(approximate_df, unseen_scores, 20, tolerance=1e-8) > 0.85


def test_resumed_training_matches_uninterrupted_training(
    awkward_split, store, tiny_limits
):
    train = awkward_split.train
    TwoTowerModel.fit(train, TowerSettings(epochs=1), progress=store)
    first_epoch_version = get_latest_version(store.folder / "epoch_1")
    resumed = TwoTowerModel.fit(train, TowerSettings(epochs=2), progress=store)
    uninterrupted = TwoTowerModel.fit(train, TowerSettings(epochs=2))
    assert get_latest_version(store.folder / "epoch_1") == first_epoch_version
    assert_same_rows(resumed.history, uninterrupted.history)
    assert_same_rows(resumed.vectors, uninterrupted.vectors)
    with pytest.raises(ValueError, match="learning_rate"):
        TwoTowerModel.fit(train, TowerSettings(learning_rate=0.1), progress=store)
