"""Approximate statistics and samples stay within their error bounds."""

import numpy as np
import pandas as pd
import pytest

from shelfrank.operators.splitting import sample_users
from shelfrank.queries.exploration import (
    activity_quantiles_approx,
    dataset_stats_approx,
)
from shelfrank.queries.preparation import user_sample
from shelfrank.sources.dataset import Dataset
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def log(medium_dir):
    return pd.read_parquet(f"{medium_dir}/ratings.parquet")


def test_approximate_counts_are_within_tolerance(spark, medium_dir, log):
    pairs = log[["user_id", "book_id"]].dropna()
    stats = dataset_stats_approx(spark, medium_dir).first()
    assert stats.n_rows == len(pairs)
    assert stats[1:4] == pytest.approx(
        (*pairs.nunique(), len(pairs.drop_duplicates())), rel=0.03
    )
    assert stats.density == pytest.approx(stats.n_pairs / stats.n_users / stats.n_books)


def test_approximate_percentiles_are_within_tolerance(spark, medium_dir, log):
    rows = activity_quantiles_approx(spark, medium_dir).collect()
    assert len(rows) == 12
    for row in rows:
        counts = log[f"{row.entity}_id"].value_counts()
        assert row.n_ids == len(counts) and row.n_ratings in counts.to_numpy()
        assert (
            np.mean(counts < row.n_ratings) - 0.005
            <= row.pct / 100
            <= np.mean(counts <= row.n_ratings) + 0.005
        )


def test_sample_keeps_all_ratings_of_sampled_users(spark, medium_dir):
    sample = user_sample(spark, medium_dir).toArrow()
    user_ids = sample["user_id"].unique().to_pylist()
    ratings = Dataset(spark, medium_dir).ratings
    assert len(user_ids) == 1000
    assert_same_rows(sample, ratings.where(f"user_id in {tuple(user_ids)}"))


def test_sample_is_independent_of_activity_order_and_duplicates(spark, medium_dir, log):
    ratings = Dataset(spark, medium_dir).ratings
    sampled_ids = sample_users(ratings, 400).toPandas().user_id
    assert set(sampled_ids) == set(
        sample_users(ratings.union(ratings).repartition(5), 400).toPandas().user_id
    )
    counts = log.user_id.value_counts()
    for ordered_ids in (counts.index, counts.index.sort_values()):
        assert sampled_ids.isin(
            ordered_ids[: len(ordered_ids) // 2]
        ).mean() == pytest.approx(0.5, abs=0.08)
