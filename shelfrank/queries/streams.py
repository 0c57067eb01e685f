"""Streaming jobs that run until all available input is processed. Each returns the table it maintains.

When rerun with the same ``output``, a query reads only the files that have arrived since the previous run.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.sessions import SESSION_GAP
from shelfrank.plans.ledger import CURRENT_RATINGS_TABLE
from shelfrank.queries.fusion import SOURCE_WEIGHTS
from shelfrank.sources.dataset import Dataset
from shelfrank.sources.store import open_store
from shelfrank.streaming import lists, ratings, sessions


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the current rating per user and book."""
    store = open_store(spark, output)
    ratings.maintain_current_ratings(
        Dataset(spark, data_dir).stream("ratings"), store
    ).awaitTermination()
    return store.read(CURRENT_RATINGS_TABLE)


def stream_rating_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each distinct logged row with its first failed validation rule and whether it was accepted."""
    dataset = Dataset(spark, data_dir)
    store = open_store(spark, output)
    ratings.validate_ratings(
        dataset.stream("ratings"), dataset.books, store
    ).awaitTermination()
    return ratings.read_validated_ratings(store).select(
        "seq", "user_id", "book_id", "status", "accepted"
    )


def stream_book_popularity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute book popularity statistics and scores from the current ratings."""
    store = open_store(spark, output)
    ratings.maintain_book_stats(
        Dataset(spark, data_dir).stream("ratings"), store
    ).awaitTermination()
    return store.read("book_figures").select(
        "book_id", "n_ratings", "mean_rating", "rating_std", "score"
    )


def stream_user_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute user features from the current ratings."""
    store = open_store(spark, output)
    ratings.maintain_user_features(
        Dataset(spark, data_dir).stream("ratings"), store
    ).awaitTermination()
    return store.read("user_features").select(
        "user_id",
        "rating_count",
        "avg_rating",
        "min_rating",
        "max_rating",
        "high_rating_ratio",
        "last_rated",
    )


def stream_daily_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the rating count, average rating and high-rating count per UTC day."""
    store = open_store(spark, output)
    ratings.maintain_daily_stats(
        Dataset(spark, data_dir).stream("ratings"), store
    ).awaitTermination()
    return store.read("daily_ratings").select(
        "rating_day", "n_ratings", "avg_rating", "n_high"
    )


def stream_reader_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    gap: timedelta = SESSION_GAP,
    wait: timedelta = sessions.DEFAULT_ALLOWED_LATENESS,
) -> DataFrame:
    """Sessionize each user's ratings by event time, correcting sessions for late-arriving rows."""
    store = open_store(spark, output)
    sessions.maintain_sessions(
        Dataset(spark, data_dir).stream("ratings"), store, gap, wait
    ).awaitTermination()
    return store.read(sessions.SESSIONS)


def stream_list_hits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each source model's precision@10 and recall@10 against the new ratings."""
    dataset = Dataset(spark, data_dir)
    store = open_store(spark, output)
    lists.maintain_list_metrics(
        dataset.stream("new_ratings"), dataset.model_lists, store
    ).awaitTermination()
    return store.read("list_metrics").drop("recall_sum")


def stream_unseen_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top 10 books of each recommendation list, excluding those in the user's new ratings."""
    dataset = Dataset(spark, data_dir)
    store = open_store(spark, output)
    lists.maintain_unseen_lists(
        dataset.stream("new_ratings"), dataset.model_lists, store
    ).awaitTermination()
    return lists.served_lists(store)


def stream_weight_tuning(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune the source model weights from their hits on the new ratings and return every weight version."""
    dataset = Dataset(spark, data_dir)
    store = open_store(spark, output)
    lists.tune_weights(
        dataset.stream("new_ratings"), dataset.model_lists, SOURCE_WEIGHTS, store
    ).awaitTermination()
    return store.read("weight_versions")
