"""Tests for the shuffle volume and the memory and disk usage of the searches. All vectors are synthetic."""

import numpy as np
import pandas as pd
import pyarrow as pa

from shelfrank.functions.arrays import matrix_to_list_array
from shelfrank.models import SvdModel
from shelfrank.models.factors import VECTOR_DDL
from shelfrank.operators import cells, nearest
from shelfrank.operators.nearest import TopKSearch
from shelfrank.operators.nearest_approx import ApproxSearchParams, search_approximately
from shelfrank.sources.literals import create_literal_df
from shelfrank.sources.scratch import ScratchArea
from tests.brute_force import brute_force_top_n, to_rank_tuples
from tests.building import make_ratings_df
from tests.test_pruned_search import (
    override_block_size,
    make_dense_df,
    make_excluded_pairs_df,
    make_sparse_df,
)
from tests.traffic import is_on_disk, get_executed_plan, record_calls

TILE_COLUMNS = ["id", "vector", "cells", "tile"]


def random_unit_vectors(n: int, seed: int) -> np.ndarray:
    """Return unclustered unit vectors, so that each query has to probe most cones."""
    vectors = np.random.default_rng(seed).normal(size=(n, 5))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_query_is_replicated_per_item_block_not_per_cone(spark, monkeypatch):
    by_tile_calls = record_calls(monkeypatch, cells, "by_tile")
    vectors = random_unit_vectors(400, 0)
    with override_block_size(spark, 160):
        actual = to_rank_tuples(
            TopKSearch(5, 10, skip_self=True).run(
                make_dense_df(spark, vectors), make_dense_df(spark, vectors)
            )
        )
    assert actual == brute_force_top_n(
        pd.DataFrame(vectors @ vectors.T).mask(np.eye(400, dtype=bool)), 10
    )
    assert by_tile_calls[-2][0].count() <= 4 * 400


def check_svd_lists(spark, monkeypatch, rank_on: str, length: float) -> None:
    by_tile_calls = record_calls(monkeypatch, cells, "by_tile")
    users = random_unit_vectors(300, 1)
    books = random_unit_vectors(400, 2)
    entity_factors = ("user", length * users), ("book", books)
    rows = [
        (entity, n, row)
        for entity, factors in entity_factors
        for n, row in enumerate(factors)
    ]
    model = SvdModel(
        create_literal_df(spark, rows, VECTOR_DDL),
        5,
        3.7,
        spark.range(0),
        rank_on=rank_on,
    )
    with override_block_size(spark, 160):
        actual = to_rank_tuples(
            model.recommend(
                make_ratings_df(spark, [(n, n, 4.0) for n in range(300)]), top_n=10
            )
        )
    ratings = pd.DataFrame(length * users @ books.T + 3.7).clip(1, 5)
    assert actual == brute_force_top_n(ratings.mask(np.eye(300, 400, dtype=bool)), 10)
    assert by_tile_calls[-2][0].where("match_id is null").count() <= 4 * 300


def test_user_is_replicated_once_per_book_block(spark, monkeypatch):
    check_svd_lists(spark, monkeypatch, "estimate", length=1.0)


def test_user_with_ties_at_max_rating_is_replicated_once_per_book_block(
    spark, monkeypatch
):
    check_svd_lists(spark, monkeypatch, "clipped", length=3.0)


def test_query_is_not_replicated_per_probed_cell(spark, monkeypatch):
    by_tile_calls = record_calls(monkeypatch, cells, "by_tile")
    queries = random_unit_vectors(300, 3)
    items = random_unit_vectors(100, 4)
    excluded_mask = np.eye(300, 100, dtype=bool)
    search_params = ApproxSearchParams(n_probes=40, cells_per_root=4, centre_rounds=0)
    input_dfs = (
        make_dense_df(spark, queries),
        make_dense_df(spark, items),
        make_excluded_pairs_df(spark, excluded_mask),
    )
    actual = to_rank_tuples(
        search_approximately(TopKSearch(5, 3), *input_dfs, search_params)
    )
    assert actual == brute_force_top_n(
        pd.DataFrame(queries @ items.T).mask(excluded_mask), 3
    )
    assert by_tile_calls[-2][0].where("match_id is null").count() == 300


def test_profile_is_not_replicated_per_term_band(spark, monkeypatch):
    by_tile_calls = record_calls(monkeypatch, cells, "by_tile")
    queries = np.ones((250, 1))
    items = np.arange(1.0, 201)[:, None]
    monkeypatch.setattr(cells, "parallelism", lambda _: 1)
    with override_block_size(spark, 200):
        actual = to_rank_tuples(
            TopKSearch(1, 130, positive_only=True).run(
                make_sparse_df(spark, queries), make_sparse_df(spark, items)
            )
        )
    assert actual == brute_force_top_n(pd.DataFrame(queries @ items.T), 130)
    n_copies, n_probes = (
        by_tile_calls[-2][0].selectExpr("count(*)", "sum(size(cells))").first()
    )
    assert n_copies < n_probes / 2


def test_large_k_uses_smaller_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "parallelism", lambda _: 1)
    with override_block_size(spark, 200):
        matches_df = TopKSearch(5, 128).run(
            make_dense_df(spark, random_unit_vectors(200, 5)),
            make_dense_df(spark, random_unit_vectors(128, 6)),
        )
    rows_per_task = (
        matches_df.selectExpr("spark_partition_id()").toPandas().value_counts()
    )
    assert rows_per_task.sum() == 200 * 128 and rows_per_task.max() < 200 * 48


def test_cell_assignment_and_row_replication_share_one_map_in_arrow(spark, monkeypatch):
    by_tile_calls = record_calls(monkeypatch, cells, "by_tile")
    vectors_df = make_dense_df(spark, random_unit_vectors(40, 7))
    with override_block_size(spark, 20):
        TopKSearch(5, 2).run(vectors_df, vectors_df)
    assert [
        get_executed_plan(df).count("MapInArrow") for df, _, _ in by_tile_calls
    ] == [1] * 4


def test_tile_merges_cell_matches_incrementally(monkeypatch):
    def make_tile_table(vectors: np.ndarray, cell_ids: np.ndarray) -> pa.Table:
        ids = np.arange(len(vectors))
        return pa.table(
            [
                ids,
                matrix_to_list_array(vectors),
                matrix_to_list_array(cell_ids),
                0 * ids,
            ],
            TILE_COLUMNS,
        )

    concat_calls = record_calls(monkeypatch, pa, "concat_tables")
    queries = random_unit_vectors(999, 8)
    items = random_unit_vectors(600, 9)
    tile = make_tile_table(queries, np.tile(np.arange(120), (999, 1))), make_tile_table(
        items, np.arange(600)[:, None] // 5
    )
    matches = nearest._TileSearch(5, 5, False, False, (-np.inf, np.inf)).run_cells(
        *tile
    )
    assert (
        matches["match_id"].to_pylist()
        == np.argsort(-queries @ items.T)[:, :5].ravel().tolist()
    )
    assert max(merged.num_rows for _, merged in concat_calls) < 999 * 600 / 2


def test_only_profile_suffixes_are_shuffled_for_frequent_terms(spark, monkeypatch):
    by_tile_calls = record_calls(monkeypatch, cells, "by_tile")
    vectors = np.abs(random_unit_vectors(60, 10))
    with override_block_size(spark, 60):
        actual = to_rank_tuples(
            TopKSearch(5, 40, positive_only=True).run(
                *(make_sparse_df(spark, vectors) for _ in range(2))
            )
        )
    assert actual == brute_force_top_n(pd.DataFrame(vectors @ vectors.T), 40)
    assert {len(row.vector) for row in by_tile_calls[-1][0].collect()} >= {3, 4, 5}


def test_search_with_little_pruning_replicates_queries_one_batch_at_a_time(
    spark, monkeypatch
):
    by_tile_calls = record_calls(monkeypatch, cells, "by_tile")
    queries = random_unit_vectors(240, 11)
    items = random_unit_vectors(100, 12)
    excluded_mask = np.eye(240, 100, dtype=bool)
    monkeypatch.setattr(cells, "WAVE_COPIES", 1)
    monkeypatch.setattr(cells, "parallelism", lambda _: 1)
    with override_block_size(spark, 80):
        matches_df = TopKSearch(5, 10).run(
            make_dense_df(spark, queries),
            make_dense_df(spark, items),
            make_excluded_pairs_df(spark, excluded_mask),
        )
    assert "Exchange" not in get_executed_plan(matches_df)
    assert to_rank_tuples(matches_df) == brute_force_top_n(
        pd.DataFrame(queries @ items.T).mask(excluded_mask), 10
    )
    assert (
        by_tile_calls[-2][0].where("match_id is null").select("id").distinct().count()
        < 160
    )


def test_only_latest_scratch_tables_stay_on_disk_when_queries_tie_in_every_tier(
    spark, monkeypatch
):
    queries = 99 * np.abs(random_unit_vectors(10, 13))
    items = (
        np.abs(random_unit_vectors(160, 14))
        * np.repeat([1, 2, 4], [120, 20, 20])[:, None]
    )
    materialize_calls = record_calls(monkeypatch, ScratchArea, "materialize")
    with override_block_size(spark, 20):
        matches_df = TopKSearch(5, 3, score_range=(-1, 1)).run(
            make_dense_df(spark, queries), make_dense_df(spark, items)
        )
    assert to_rank_tuples(matches_df) == brute_force_top_n(
        pd.DataFrame(queries @ items.T).clip(-1, 1), 3
    )
    for column in ("bar", "match_id"):
        assert [
            is_on_disk(df) for *_, df in materialize_calls if column in df.columns
        ] == [False, True]
