"""Tests that pruned searches return the same rows as brute force. All vectors and ratings are synthetic."""

import logging
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from shelfrank import limits
from shelfrank.functions.arrays import matrix_to_list_array
from shelfrank.models import ItemBasedModel, SvdModel
from shelfrank.models.factors import VECTOR_DDL
from shelfrank.operators.cells import CellLayout
from shelfrank.operators.nearest import TopKSearch
from shelfrank.plans.training import fit_content_model
from shelfrank.sources.dataset import Dataset
from shelfrank.sources.literals import create_literal_df
from tests.brute_force import (
    brute_force_top_n,
    cosines,
    to_dense_ratings,
    to_rank_tuples,
)
from tests.building import make_ratings_df, settings
from tests.test_item_based import dense_predictions


@pytest.fixture
def logged(caplog):
    """Yield a function that returns the arguments of the log records matching each prefix, then clears the log."""

    def pop_log_args(*prefixes: str) -> list[np.ndarray]:
        log_args = [
            np.array(
                [
                    record.args
                    for record in caplog.records
                    if str(record.msg).startswith(prefix)
                ]
            )
            for prefix in prefixes
        ]
        caplog.clear()
        return log_args

    with caplog.at_level(logging.DEBUG, "shelfrank"):
        yield pop_log_args


def make_dense_df(spark, matrix):
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(matrix)), "vector": matrix_to_list_array(matrix)})
    )


def make_sparse_df(spark, matrix):
    rows = [
        (i, np.flatnonzero(row).tolist(), row[row != 0].tolist())
        for i, row in enumerate(matrix)
    ]
    return create_literal_df(
        spark, rows, "id long, indices array<int>, vector array<double>"
    )


def make_excluded_pairs_df(spark, excluded_mask):
    return spark.createDataFrame(
        pa.table(list(np.argwhere(excluded_mask).T.copy()), ["id", "match_id"])
    )


def override_block_size(spark, n_vectors):
    return settings(spark, {limits.TILE_CELLS.setting: 256 * n_vectors})


def test_layout_packs_small_cells_into_one_tile_and_splits_large_cells():
    layout = CellLayout.of(
        np.array([4, 0, 5, 25, 3, 9]),
        np.array([2, 7, 8, 11, 1, 0]),
        block_size=10,
        n_cores=1,
    )
    assert (
        layout.first_tile[[0, 2, 3, 4]].tolist() == [0, 0, 1, 7] and layout.n_tiles == 8
    )
    assert list(zip(layout.query_blocks, layout.item_blocks)) == [
        (1, 1),
        (0, 0),
        (1, 1),
        (3, 2),
        (1, 1),
        (0, 0),
    ]


@pytest.mark.parametrize("block_size", [150, 30_000])
def test_term_bound_pruning_is_exact_with_ties_exclusions_and_unequal_norms(
    spark, block_size
):
    rng = np.random.default_rng(0)
    term_density = 0.7 / np.arange(1, 41)
    queries, items = (
        rng.integers(1, 4, (n, 40)) * (rng.random((n, 40)) < term_density) * 1.0
        for n in (120, 900)
    )
    items[:, 39], items[::50], queries[::7] = 0, items[::50] * 1e3, queries[::7] / 64
    excluded_mask = rng.random((120, 900)) < 0.1
    scores = pd.DataFrame(queries @ items.T)
    with override_block_size(spark, block_size):
        search = TopKSearch(40, 6, positive_only=True)
        matches_df = search.run(
            make_sparse_df(spark, queries),
            make_sparse_df(spark, items),
            make_excluded_pairs_df(spark, excluded_mask),
        )
        assert to_rank_tuples(matches_df) == brute_force_top_n(
            scores[scores > 0].mask(excluded_mask), 6
        )


@pytest.mark.parametrize(("n_queries", "n_items"), [(0, 3), (3, 0)])
def test_term_bound_pruning_handles_empty_input(spark, n_queries, n_items):
    input_dfs = (make_sparse_df(spark, np.eye(3)[:n]) for n in (n_queries, n_items))
    assert TopKSearch(3, 2, positive_only=True).run(*input_dfs).count() == 0


def test_tile_drops_matches_below_score_threshold(spark):
    queries_df = make_dense_df(spark, np.ones((3, 1))).selectExpr(
        "*", "0 as tile", "array(null, 3D, 9D)[id] as bar"
    )
    items_df = make_dense_df(spark, np.arange(5.0)[:, None]).selectExpr(
        "*", "0 as tile"
    )
    matches_df = (
        TopKSearch(1, 4)
        .run_tiles(queries_df, items_df, None, n_tiles=1)
        .select("id", "match_id")
    )
    assert sorted(matches_df.collect()) == [
        (0, 1),
        (0, 2),
        (0, 3),
        (0, 4),
        (1, 3),
        (1, 4),
    ]


def test_scored_profile_pairs_grow_subquadratically(
    spark, medium_dir, large_dir, logged
):
    sizes, n_scored = [], []
    for data_dir in (medium_dir, large_dir):
        model = fit_content_model(Dataset(spark, data_dir))
        actual = to_rank_tuples(model.similar_books().where("book_id % 23 = 0"))
        weights = (
            model.weights.toPandas()
            .pivot(index="book_id", columns="term")["weight"]
            .fillna(0)
        )
        scores = weights[weights.index % 23 == 0] @ weights.T
        is_self = np.equal.outer(scores.index.values, weights.index.values)
        assert actual == brute_force_top_n(scores[scores > 0].mask(is_self), 10)
        sizes.append(len(weights))
        n_scored.append(logged("Scoring")[0].sum())
    assert n_scored[1] < 0.25 * sizes[1] ** 2
    assert math.log(n_scored[1] / n_scored[0], sizes[1] / sizes[0]) < 1.7


def test_most_tiles_are_pruned_for_clustered_unit_vectors(spark, logged):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 16))[rng.integers(40, size=7000)] + 0.1 * rng.normal(
        size=(7000, 16)
    )
    vectors[::100] = rng.normal(size=(70, 16))
    queries, items = np.split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), [1000]
    )
    with override_block_size(spark, 200):
        actual = to_rank_tuples(
            TopKSearch(16, 5).run(
                make_dense_df(spark, queries), make_dense_df(spark, items)
            )
        )
    assert actual == brute_force_top_n(pd.DataFrame(queries @ items.T), 5)
    scored_counts, shuffle_stats = logged("Scoring", "Sending")
    n_rows, n_tiles = shuffle_stats[-1]
    assert (
        scored_counts.sum() < 0.2 * 1000 * 6000
        and n_tiles < 0.5 * 5 * 30
        and n_rows < 0.3 * (1000 * 30 + 6000 * 5)
    )


@pytest.mark.parametrize("n_dims", [3, 40], ids=["ties and zeros", "no clusters"])
def test_cone_pruning_is_exact_for_degenerate_and_unclustered_vectors(spark, n_dims):
    rng = np.random.default_rng(2)
    queries, items = (rng.integers(-2, 3, (n, n_dims)) * 1.0 for n in (60, 600))
    items[:200], queries[0] = items[0], 0
    excluded_mask = rng.random((60, 600)) < 0.2
    excluded_mask[1] = True
    with override_block_size(spark, 80):
        matches_df = TopKSearch(n_dims, 4).run(
            make_dense_df(spark, queries),
            make_dense_df(spark, items),
            make_excluded_pairs_df(spark, excluded_mask),
        )
        assert to_rank_tuples(matches_df) == brute_force_top_n(
            pd.DataFrame(queries @ items.T).mask(excluded_mask), 4
        )


@pytest.mark.parametrize("block_size", [40, 30_000])
def test_clipped_ranking_breaks_ties_by_id_at_min_and_max_rating(spark, block_size):
    rng = np.random.default_rng(3)
    users = rng.normal(size=(30, 3)) * 2
    books = np.abs(rng.normal(size=(150, 3))) + 0.5
    users[0], users[1] = -9, 0
    rows = [
        (entity, i, row)
        for entity, factors in (("user", users), ("book", books))
        for i, row in enumerate(factors)
    ]
    model = SvdModel(
        create_literal_df(spark, rows, VECTOR_DDL),
        3,
        3.7,
        spark.range(0),
        rank_on="clipped",
    )
    history_df = make_ratings_df(spark, [(user, user, 4.0) for user in range(30)])
    with override_block_size(spark, block_size):
        actual = to_rank_tuples(model.recommend(history_df, top_n=5))
    assert actual == brute_force_top_n(
        pd.DataFrame(users @ books.T + 3.7)
        .clip(1, 5)
        .mask(np.eye(30, 150, dtype=bool)),
        5,
    )


def test_prediction_stops_early_for_users_whose_top_n_all_reach_their_max_rating(
    spark, logged
):
    rng = np.random.default_rng(4)
    # Two thirds of the users give every book the same rating, so all their predictions equal that rating.
    rating_choices = {
        user: [1.0, 3.0, 5.0] if user % 3 == 0 else [2.0 + user % 4]
        for user in range(60)
    }
    triples = [
        (user, book, rng.choice(rating_choices[user]))
        for user in rating_choices
        for book in rng.choice(80, 12, False)
    ]
    train_df = make_ratings_df(spark, triples)
    ratings = to_dense_ratings(train_df)
    with settings(
        spark,
        {limits.TILE_PAIRS.setting: 1000 // spark.sparkContext.defaultParallelism},
    ):
        actual = to_rank_tuples(
            ItemBasedModel.fit(train_df, n_neighbours=3).recommend(train_df, top_n=4)
        )
    expected = dense_predictions(ratings, cosines(ratings.fillna(0).T).fillna(1), k=3)
    assert actual == brute_force_top_n(expected.where(ratings.isna()), 4)
    n_ratings, fractions = logged("Predicting")[0].T
    assert fractions.sum() == 1 and n_ratings[0] == 720 and n_ratings[-1] <= 240
