"""Tests for the distributed SVD, using NumPy's SVD as the reference."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelfrank.models import SvdModel
from shelfrank.models.factors import VECTOR_DDL
from shelfrank.operators import shards
from shelfrank.operators.evaluation import rmse
from shelfrank.operators.subspace import NotConvergedError
from shelfrank.sources.literals import create_literal_df
from tests.brute_force import (
    LowRankApproximation,
    cosines,
    to_dense_vectors,
    top_n_recall,
)
from tests.building import make_ratings_df


def assert_matches_exact_svd(model, exact):
    user_factors, book_factors = (
        to_dense_vectors(model.vectors, entity) for entity in ("user", "book")
    )
    np.testing.assert_allclose(
        book_factors.T @ book_factors, np.eye(len(exact.singular_values)), atol=1e-8
    )
    np.testing.assert_allclose(user_factors, exact.centred @ book_factors, atol=1e-8)
    np.testing.assert_allclose(
        np.linalg.norm(user_factors, axis=0),
        exact.singular_values,
        rtol=1e-3,
        atol=1e-5,
    )
    spectrum = model.spectrum.orderBy("component").toPandas()
    np.testing.assert_allclose(
        spectrum.singular_value, exact.singular_values, rtol=1e-3, atol=1e-5
    )


@pytest.fixture(scope="module")
def model(medium_split):
    return SvdModel.fit(medium_split.train)


@pytest.fixture(scope="module")
def exact(medium_split):
    return LowRankApproximation(medium_split.train, 50)


def test_factors_match_exact_svd(model, exact):
    assert_matches_exact_svd(model, exact)


def test_explained_variance(model, exact):
    ratios = model.spectrum.orderBy("component").toPandas().cumulative_ratio
    np.testing.assert_allclose(ratios, exact.explained, rtol=1e-3)


def test_fit_raises_when_not_converged(medium_split):
    with pytest.raises(NotConvergedError, match="max_passes"):
        SvdModel.fit(medium_split.train, n_factors=5, tolerance=1e-12, max_passes=2)


def test_predictions_fall_back_to_the_mean(model, exact, medium_split):
    rows = model.predict(medium_split.test).collect()
    errors = [
        row.prediction - np.clip(exact.estimates.at[row.user_id, row.book_id], 1, 5)
        for row in rows
        if row.known
    ]
    assert len(rows) == medium_split.test.count() > len(errors)
    assert np.sqrt(np.mean(np.square(errors))) < 0.005
    assert all(
        row.prediction == pytest.approx(exact.mean) for row in rows if not row.known
    )


def test_factor_sweep_spans_mean_baseline_to_full_model(model, exact, medium_split):
    errors = {
        row.n_factors: row.rmse
        for row in model.sweep_factors(medium_split.test, [0, 5, 80]).collect()
    }
    smaller_model = SvdModel.fit(medium_split.train, n_factors=5)
    assert errors == pytest.approx(
        {
            0: medium_split.test.agg(rmse(lit(exact.mean))).first()[0],
            5: smaller_model.predict(medium_split.test).agg(rmse()).first()[0],
            50: model.predict(medium_split.test).agg(rmse()).first()[0],
        },
        abs=2e-4,
    )


def test_recommends_top_unseen_books(model, exact, medium_split):
    assert (
        top_n_recall(
            model.recommend(medium_split.train),
            exact.unseen,
            20,
            0.05,
            exact.unseen.clip(1, 5),
        )
        > 0.97
    )


def test_recommendations_are_ranked_by_unclipped_score(spark, model):
    vectors = [
        ("user", 1, [1.0]),
        *(
            ("book", book, [value])
            for book, value in enumerate([-9.0, -8.0, 8.0, 9.0, 0.0])
        ),
    ]
    synthetic_model = model.with_options(
        vectors=create_literal_df(spark, vectors, VECTOR_DDL), n_factors=1
    )
    recs_df = synthetic_model.recommend(make_ratings_df(spark, [(1, 4, 3.0)]))
    assert sorted(recs_df.collect()) == [
        (1, 1, 3, 5.0),
        (1, 2, 2, 5.0),
        (1, 3, 1, 1.0),
        (1, 4, 0, 1.0),
    ]


def test_approximate_recommendations_have_high_recall(model, exact, medium_split):
    recs_df = model.with_options(approximate=True).recommend(medium_split.train)
    assert top_n_recall(recs_df, exact.unseen, 20, 0.05, exact.unseen.clip(1, 5)) > 0.85


def test_similar_books(model, exact):
    assert (
        top_n_recall(model.similar_books(), cosines(exact.books), 10, tolerance=0.05)
        > 0.95
    )


def test_lookup_flags_unknown_ids(spark, model, exact):
    ids_df = create_literal_df(
        spark,
        [("user", exact.ratings.index[0]), ("book", -1)],
        "entity string, id long",
    )
    by_entity = {row.entity: row for row in model.look_up(ids_df).collect()}
    assert by_entity["user"].known and len(by_entity["user"].vector) == 50
    assert not by_entity["book"].known and by_entity["book"].vector is None


def test_fit_with_user_split_across_shards_and_tree_aggregation(
    awkward_split, tiny_limits, monkeypatch
):
    monkeypatch.setattr(shards, "FAN_IN", 3)
    train = awkward_split.train
    assert_matches_exact_svd(
        SvdModel.fit(train, n_factors=8), LowRankApproximation(train, 8)
    )


@pytest.mark.parametrize(
    "triples",
    [
        pytest.param([(1, 1, 4.0)], id="one rating"),
        pytest.param(
            [(u, b, 4.1) for u in range(5) for b in range(u, 30)], id="equal ratings"
        ),
        pytest.param(
            [(u, b, 1.0 + b % 5) for u in range(40) for b in range(30)], id="rank one"
        ),
        pytest.param(
            [(u, 9 * u + b, 1.0 + (u + b) % 5) for u in range(3) for b in range(15)],
            id="three readers",
        ),
    ],
)
def test_low_rank_matrices(spark, triples):
    train = make_ratings_df(spark, triples)
    assert_matches_exact_svd(
        SvdModel.fit(train, n_factors=4), LowRankApproximation(train, 4)
    )


@pytest.mark.parametrize(
    "noise", [0.03, 0.001], ids=["single precision", "double precision"]
)
def test_matrix_with_dominant_singular_value(spark, noise):
    ratings = np.random.default_rng(0).normal(3, noise, (80, 40))
    ratings[:, 0] = [1, 5] * 40
    train = make_ratings_df(
        spark, [(*index, rating) for index, rating in np.ndenumerate(ratings)]
    )
    assert_matches_exact_svd(
        SvdModel.fit(train, n_factors=4), LowRankApproximation(train, 4)
    )


def test_empty_training_set_predicts_neutral_rating(spark):
    model = SvdModel.fit(make_ratings_df(spark, []))
    assert (
        model.predict(make_ratings_df(spark, [(1, 1, 5.0)])).first().prediction == 3.0
    )
