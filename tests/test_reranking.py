"""Tests for the learned ranker: candidate generation, held-out accuracy, and the fallback without positive labels."""

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfrank.plans import reranking
from shelfrank.queries.fusion import SOURCE_WEIGHTS, lists_rerank_run
from shelfrank.queries.shared_sql import LISTS_CTE, SPLIT_CTE
from shelfrank.sources.store import Store
from tests.building import write_tables
from tests.comparing import run_sql
from tests.traffic import get_executed_plan, record_calls

CANDIDATES = f"""
WITH {SPLIT_CTE}, {LISTS_CTE}
SELECT DISTINCT user_id, book_id, (user_id, book_id) IN (SELECT (user_id, book_id) FROM relevant) AS hit
FROM lists ANTI JOIN train USING (user_id, book_id) WHERE rank <= 20 AND model_name IN {tuple(SOURCE_WEIGHTS)}
"""


def test_resumed_run_scores_all_candidates_and_beats_random_baseline(
    spark, medium_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(reranking, "score_candidates")
        lists_rerank_run(spark, medium_dir, str(tmp_path))
    monkeypatch.delattr(reranking, "fit_ranker")
    reranked = lists_rerank_run(spark, medium_dir, str(tmp_path)).toPandas()
    store = Store(spark, str(tmp_path))

    scored = (
        run_sql(CANDIDATES, medium_dir)
        .to_pandas()
        .merge(store.read("scored_candidates").toPandas(), "outer")
    )
    assert np.isfinite(scored.score).all() and scored.hit.notna().all()
    sorted_candidates = scored.sort_values(
        ["user_id", "score", "book_id"], ascending=[True, False, True]
    )
    expected = sorted_candidates.groupby("user_id").head(10)
    assert (
        reranked.sort_values(["user_id", "rank"])[expected.columns].values.tolist()
        == expected.values.tolist()
    )
    random_baseline_hits = (
        scored.groupby("user_id")
        .hit.agg(lambda hits: hits.mean() * min(len(hits), 10))
        .sum()
    )
    assert reranked.hit.sum() > 1.5 * random_baseline_hits
    recall = dict(store.read("comparison").select("model_name", "recall").collect())
    assert recall["ranker"] > 0.95 * recall["fixed_weights"] > 0


def test_held_out_ratings_do_not_leak_into_scores(spark, small_dir, tmp_path):
    for name in ("model_lists", "books", "book_tags"):
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path)
    flip_ratings_sql = "SELECT * REPLACE (if(seq IN (SELECT seq FROM test), 6 - rating, rating) AS rating) FROM ratings"
    pq.write_table(
        run_sql(f"WITH {SPLIT_CTE} {flip_ratings_sql}", small_dir),
        tmp_path / "ratings.parquet",
    )
    result_dfs = (
        lists_rerank_run(spark, str(folder)) for folder in (small_dir, tmp_path)
    )
    original, flipped = (df.sort("user_id", "rank").toPandas() for df in result_dfs)
    np.testing.assert_allclose(original.score, flipped.score, atol=1e-6)
    assert original.hit.any() and not (original.hit & flipped.hit).any()


def test_falls_back_to_fixed_weights_without_positive_labels(spark, tmp_path):
    # Synthetic recommendation lists for a user with no ratings.
    lists = [
        (1, "chart", 1, 7),
        (1, "shelf", 1, 9),
        (1, "editor", 1, 8),
        (1, "trial", 1, 6),
    ]
    data_dir = write_tables(
        tmp_path, model_lists=lists, ratings=[], books=[], book_tags=[]
    )
    expected = [(1, 1, 8, 0.3, False), (1, 2, 9, 0.3, False), (1, 3, 7, 0.1, False)]
    assert sorted(lists_rerank_run(spark, data_dir).collect()) == expected


def test_candidates_are_materialized_and_labelled_before_feature_generation(
    spark, tmp_path, monkeypatch
):
    # A synthetic user whose fourth rating falls in the later part of the training split, which supplies the labels.
    ratings = [(n, 1, n, 5.0) for n in range(5)]
    lists = [(1, "chart", 1, 0), (1, "chart", 2, 3)]
    data_dir = write_tables(
        tmp_path, model_lists=lists, ratings=ratings, books=[], book_tags=[]
    )
    describe_calls = record_calls(monkeypatch, reranking, "describe_candidates")
    monkeypatch.delattr(reranking, "fit_ranker")
    with pytest.raises(NameError):
        lists_rerank_run(spark, data_dir)
    candidates_df, *_, features_df = describe_calls[0]
    assert "positive" in candidates_df.columns and "Aggregate" not in get_executed_plan(
        candidates_df
    )
    assert features_df.select(
        "book_id", "chart_rank", "user_rating_count", "positive"
    ).collect() == [(3, 2, 3, True)]
