"""Dense brute-force reference implementations for validating the distributed models."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def to_dense_ratings(ratings: DataFrame) -> pd.DataFrame:
    """Return the user-by-book rating matrix, with NaN for missing ratings."""
    return (
        ratings.select("user_id", "book_id", "rating")
        .toPandas()
        .pivot(index="user_id", columns="book_id")["rating"]
    )


def to_dense_vectors(vectors: DataFrame, entity: str) -> pd.DataFrame:
    """Return the vectors of one entity type as matrix rows, sorted by ID."""
    rows = sorted(
        vectors.where(f"entity = '{entity}'").select("id", "vector").collect()
    )
    return pd.DataFrame([row.vector for row in rows], index=[row.id for row in rows])


def brute_force_top_n(scores: pd.DataFrame, top_n: int) -> list[tuple[int, int, int]]:
    """Return (row ID, rank, column ID) for each row's top scores, skipping NaN and breaking ties by lowest ID."""
    return [
        (row_id, rank, column_id)
        for row_id, row in scores.sort_index().sort_index(axis=1).iterrows()
        for rank, column_id in enumerate(
            (-row.dropna().round(8)).sort_values(kind="stable").index[:top_n], 1
        )
    ]


def to_rank_tuples(lists: DataFrame) -> list[tuple[int, int, int]]:
    """Collect the first three columns of ``lists`` in the format returned by ``brute_force_top_n``."""
    return sorted(tuple(row[:3]) for row in lists.collect())


def assert_ranked(lists: pd.DataFrame, top_n: int) -> None:
    """Assert that each list has consecutive ranks up to at most ``top_n``, unique items and non-increasing scores.

    The first four columns must be the group key, rank, item and score.
    """
    group_col, rank_col, item_col, score_col = lists.columns[:4]
    ordered = lists.sort_values([group_col, rank_col])
    assert (ordered[rank_col] == ordered.groupby(group_col).cumcount() + 1).all() and (
        ordered[rank_col] <= top_n
    ).all()
    assert not ordered.duplicated([group_col, item_col]).any()
    assert not (ordered.groupby(group_col)[score_col].diff() > 1e-8).any()


def top_n_recall(
    lists: DataFrame | pd.DataFrame,
    scores: pd.DataFrame,
    top_n: int,
    tolerance: float,
    expected_scores: pd.DataFrame | None = None,
) -> float:
    """Return the recall of ``lists`` against the exact top N of ``scores``.

    Also asserts that the lists are correctly ranked and that their fourth column is within ``tolerance`` of
    ``expected_scores``, which defaults to ``scores``.
    """
    lists = lists.toPandas() if isinstance(lists, DataFrame) else lists
    assert_ranked(lists, top_n)
    expected_scores = scores if expected_scores is None else expected_scores
    thresholds = scores.apply(lambda row: row.dropna().nlargest(top_n).min(), axis=1)
    n_hits = 0
    for row_id, _, column_id, score, *_ in lists.itertuples(index=False):
        assert abs(expected_scores.at[row_id, column_id] - score) <= tolerance
        n_hits += scores.at[row_id, column_id] >= thresholds[row_id] - 1e-6
    return n_hits / scores.count(axis=1).clip(upper=top_n).sum()


class LowRankApproximation:
    """Rank-``k`` truncated SVD of the mean-centred rating matrix."""

    def __init__(self, train: DataFrame, k: int):
        self.ratings = to_dense_ratings(train)
        self.mean = np.nanmean(self.ratings)
        self.centred = (self.ratings - self.mean).fillna(0)
        _, singular_values, components = np.linalg.svd(
            self.centred, full_matrices=False
        )
        self.singular_values = singular_values[:k]
        self.books = pd.DataFrame(components[:k].T, index=self.ratings.columns)
        self.estimates = self.centred @ self.books @ self.books.T + self.mean
        self.unseen = self.estimates.where(self.ratings.isna())
        self.explained = (self.centred @ self.books).var(
            ddof=0
        ).cumsum() / self.centred.var(ddof=0).sum()

    def predictions(self, pairs: pd.DataFrame) -> np.ndarray:
        """Return clipped predictions for ``pairs``, falling back to the global mean for unknown users or books."""
        estimates = self.estimates.stack().reindex(
            pd.MultiIndex.from_frame(pairs[["user_id", "book_id"]])
        )
        return estimates.clip(1, 5).fillna(self.mean).to_numpy()


def cosines(vectors: pd.DataFrame) -> pd.DataFrame:
    """Return the pairwise cosine similarity of the rows, with NaN on the diagonal."""
    normalized = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
    return (normalized @ normalized.T).mask(np.eye(len(normalized), dtype=bool))
