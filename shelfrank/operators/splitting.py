"""Per-user train/test splitting that holds out the latest ratings, and user sampling for quick experiments."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lit,
    sort_array,
    when,
    xxhash64,
)

from shelfrank.functions.numeric import LIKED_RATING
from shelfrank.operators.cleaning import PAIR_KEYS, RATING_COLUMNS, current_ratings
from shelfrank.operators.ordering import with_running_totals
from shelfrank.operators.partitioning import join_lookup, split_hot_keys
from shelfrank.sources.scratch import materialize

TRAIN_RATIO = 0.8


class Holdout(NamedTuple):
    """Training ratings and the same users' later ratings held out for testing."""

    train: DataFrame
    test: DataFrame

    @classmethod
    def of(cls, labelled_df: DataFrame) -> "Holdout":
        """Split the materialized output of ``label_split`` into train and test sets."""
        return cls(
            *(
                labelled_df.filter(col("split") == split_name).drop("split")
                for split_name in cls._fields
            )
        )

    @property
    def test_users(self) -> DataFrame:
        """The distinct test users to generate recommendations for."""
        return self.test.select("user_id").distinct()

    @property
    def relevant(self) -> DataFrame:
        """The liked user-book pairs in the test set, used as ground truth."""
        return get_liked_pairs(self.test)


def get_liked_pairs(ratings: DataFrame, threshold: float = LIKED_RATING) -> DataFrame:
    """Return the user-book pairs with a rating of at least ``threshold``."""
    return ratings.filter(col("rating") >= threshold).select(*PAIR_KEYS)


def label_split(ratings_log: DataFrame, train_ratio: float = TRAIN_RATIO) -> DataFrame:
    """Return the current ratings with ``user_pos``, their position in the user's history, and a ``split`` label.

    The first ``floor(train_ratio * n)`` of a user's n ratings in log order are labelled 'train', the
    rest 'test'.
    """
    if not 0 <= train_ratio <= 1:
        raise ValueError(f"train_ratio must lie between 0 and 1, not {train_ratio}")
    histories = split_hot_keys(ratings_log, "user_id").gathered().map(current_ratings)
    numbered_df = with_running_totals(
        histories, ["user_id"], ["seq"], {"user_pos": lit(1)}
    )
    is_train = col("user_pos") <= floor(col("user_pos_total") * train_ratio)
    return numbered_df.select(
        *RATING_COLUMNS,
        "user_pos",
        when(is_train, "train").otherwise("test").alias("split"),
    )


def create_holdout(
    ratings_log: DataFrame, train_ratio: float = TRAIN_RATIO, keep: Sequence[str] = ()
) -> Holdout:
    """Clean, split and materialize the ratings log, so that both sets can be reused without recomputation.

    Both contain ``user_id``, ``book_id`` and ``rating``, plus ``seq`` or ``date_added`` if listed in ``keep``.
    """
    return Holdout.of(
        materialize(
            label_split(ratings_log, train_ratio).select(
                *PAIR_KEYS, "rating", *keep, "split"
            )
        )
    )


def collect_book_sets(
    labelled_df: DataFrame, threshold: float = LIKED_RATING
) -> DataFrame:
    """Collect each user's sorted ``seen_books`` and held-out ``relevant_books`` from the output of ``label_split``.

    This is an export format with one row per user. Filtering and scoring join on user-book pairs instead.
    """
    is_seen = col("split") == "train"
    is_relevant = ~is_seen & (col("rating") >= threshold)
    return labelled_df.groupBy("user_id").agg(
        sort_array(collect_list(when(is_seen, col("book_id")))).alias("seen_books"),
        sort_array(collect_list(when(is_relevant, col("book_id")))).alias(
            "relevant_books"
        ),
    )


def sample_users(
    ratings_log: DataFrame, n_users: int = 1000, seed: int = 42
) -> DataFrame:
    """Sample users uniformly without replacement. Row order and duplicates do not affect the result."""
    users = ratings_log.select("user_id").dropna().distinct()
    return users.orderBy(xxhash64(lit(seed), "user_id"), "user_id").limit(n_users)


def filter_by_users(df: DataFrame, users: DataFrame | None) -> DataFrame:
    """Return the rows belonging to the given users, or all rows if ``users`` is None."""
    if users is None:
        return df
    return join_lookup(df, users.select("user_id"), "user_id", "left_semi").select(
        *df.columns
    )
