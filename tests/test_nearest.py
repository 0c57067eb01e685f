"""Exact and approximate top-k vector search, checked against dense matrix products."""

import logging

import numpy as np
import pandas as pd
import pytest

from shelfrank import limits
from shelfrank.operators.nearest import TopKSearch
from shelfrank.operators.nearest_approx import ApproxSearchParams, search_approximately
from shelfrank.operators.retrieval import retrieve_books
from shelfrank.plans.training import fit_content_model
from shelfrank.sources.dataset import Dataset
from shelfrank.sources.literals import create_literal_df
from tests.brute_force import brute_force_top_n, cosines, to_rank_tuples, top_n_recall
from tests.building import INF, NAN, settings


def make_vector_df(spark, vectors):
    return create_literal_df(spark, enumerate(vectors), "id long, vector array<double>")


def test_tiled_search_is_exact_with_ties_and_exclusions(spark, tiny_limits):
    rng = np.random.default_rng(0)
    queries, items = (rng.integers(-2, 3, (n, 3)).astype(float) for n in (50, 70))
    exclusion_mask = rng.random((50, 70)) < 0.3
    exclusion_mask[7] = True
    excluded = create_literal_df(
        spark,
        [*np.argwhere(exclusion_mask), (999, 1), (1, 999)],
        "id long, match_id long",
    )
    matches = TopKSearch(3, 5).run(
        make_vector_df(spark, queries), make_vector_df(spark, items), excluded
    )
    assert to_rank_tuples(matches) == brute_force_top_n(
        pd.DataFrame(queries @ items.T).mask(exclusion_mask), 5
    )


def test_low_norm_items_are_pruned_without_changing_results(spark, caplog):
    rng = np.random.default_rng(2)
    queries = rng.normal(size=(60, 4))
    items = rng.normal(size=(1500, 4)) * rng.lognormal(size=(1500, 1))
    # A zero query scores 0 against every item, so no item can be pruned for it.
    queries[0] = 0
    exclusion_mask = rng.random((60, 1500)) < 0.2
    excluded = create_literal_df(
        spark, np.argwhere(exclusion_mask).tolist(), "id long, match_id long"
    )
    with settings(spark, {limits.TILE_CELLS.setting: 25_600}), caplog.at_level(
        logging.DEBUG, "shelfrank"
    ):
        matches = to_rank_tuples(
            TopKSearch(4, 5).run(
                make_vector_df(spark, queries), make_vector_df(spark, items), excluded
            )
        )
    assert matches == brute_force_top_n(
        pd.DataFrame(queries @ items.T).mask(exclusion_mask), 5
    )
    assert (
        0
        < sum(
            np.prod(record.args) for record in caplog.records if "Scoring" in record.msg
        )
        < 0.2 * exclusion_mask.size
    )


def test_recall_increases_with_probes_and_is_exact_when_probing_all_cells(spark):
    queries, items = np.split(np.random.default_rng(3).normal(size=(140, 8)), [40])
    dfs = (make_vector_df(spark, queries), make_vector_df(spark, items))
    scores = pd.DataFrame(queries @ items.T)
    results = (
        search_approximately(
            TopKSearch(8, 5), *dfs, effort=ApproxSearchParams(n, centre_rounds=1)
        )
        for n in (1, 5)
    )
    single_probe_recall, full_probe_recall = (
        top_n_recall(matches, scores, 5, tolerance=1e-9) for matches in results
    )
    assert 0.3 < single_probe_recall < 0.9 and full_probe_recall == 1


def test_retrieval_skips_invalid_vectors_and_ignores_magnitude(spark):
    invalid_vectors = [None, [], [1.0], [0.0, 0.0], [NAN, 1.0], [INF, 1.0], [None, 1.0]]
    users = make_vector_df(spark, [[2.0, 0.0], *invalid_vectors])
    books = make_vector_df(
        spark, [[-1.0, 0.0], [30.0, 40.0], [3e-30, 4e-30], *invalid_vectors]
    )
    actual = sorted(retrieve_books(users, books, n_dims=2).collect())
    np.testing.assert_allclose(
        actual, [(0, 1, 1, 0.6, 3.4), (0, 2, 2, 0.6, 3.4), (0, 3, 0, -1.0, 1.0)]
    )


@pytest.mark.parametrize("copies", [0, 400], ids=["scattered", "a third are copies"])
def test_approximate_retrieval_has_high_recall(spark, copies):
    vectors = np.random.default_rng(1).normal(size=(1600, 16))
    vectors[400 : 400 + copies] = vectors[0]
    users, books = np.split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), [400]
    )
    with settings(spark, {limits.TILE_CELLS.setting: 25_000}):
        matches = retrieve_books(
            make_vector_df(spark, users),
            make_vector_df(spark, books),
            16,
            approximate=True,
        )
        assert (
            0.9
            < top_n_recall(matches, pd.DataFrame(users @ books.T), 10, tolerance=1e-9)
            < 1
        )


def test_approximate_similar_books_have_high_recall(spark, medium_dir):
    model = fit_content_model(Dataset(spark, medium_dir))
    scores = cosines(
        model.weights.toPandas()
        .pivot(index="book_id", columns="term")["weight"]
        .fillna(0)
    )
    matches = model.with_options(approximate=True).similar_books()
    assert top_n_recall(matches, scores[scores > 0], 10, tolerance=1e-9) > 0.9


def test_content_recommendations_use_saved_neighbours_without_searching(
    spark, awkward_dir, awkward_split, store
):
    base_model = fit_content_model(Dataset(spark, awkward_dir))
    with pytest.raises(ValueError, match="with_neighbours"):
        base_model.recommend(awkward_split.train)
    model = base_model.with_neighbours().save(store.path("content"))
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(TopKSearch, "run")
        assert not model.recommend(awkward_split.train).isEmpty()
    query_books = create_literal_df(
        spark, [(110,), (110,), (None,), (-99,)], "book_id long"
    )
    expected = model.neighbours.where(
        "book_id = 110 and rank <= 3 and similarity >= 0.3"
    )
    assert (
        to_rank_tuples(model.similar_books(3, 0.3, books=query_books))
        == to_rank_tuples(expected)
        != []
    )
