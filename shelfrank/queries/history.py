"""Time-based queries over the rating history."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.cleaning import PAIR_KEYS, current_ratings, get_dated_ratings
from shelfrank.operators.sessions import summarize_sessions, with_session_start
from shelfrank.operators.subtotals import build_segment_report
from shelfrank.operators.timelines import Timelines, with_event_window_stats
from shelfrank.sources.dataset import Dataset
from shelfrank.sources.scratch import materialize
from shelfrank.sources.store import open_store


def point_in_time_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a training table of timestamped ratings with user and book features as of just before each rating."""
    ratings = materialize(get_dated_ratings(Dataset(spark, data_dir).ratings), "zstd")
    store = open_store(spark, output)
    user_timeline, book_timeline = Timelines.of(ratings)
    timelines = Timelines(
        store.write("user_timeline", user_timeline),
        store.write("book_timeline", book_timeline),
    )
    return store.write("training_table", timelines.describe(ratings))


def book_event_response(
    spark: SparkSession, data_dir: str, window: timedelta = timedelta(weeks=1)
) -> DataFrame:
    """Return a book's rating count and mean rating in the ``window`` before and after each of its one-star ratings."""
    ratings = get_dated_ratings(Dataset(spark, data_dir).ratings)
    events = ratings.filter("rating = 1").selectExpr(
        "seq as event_seq", "book_id", "date_added as event_time"
    )
    return with_event_window_stats(events, ratings, window)


def reader_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the full rating log per user in batch mode, allowing inactivity gaps of up to 30 minutes."""
    return summarize_sessions(
        with_session_start(
            materialize(get_dated_ratings(Dataset(spark, data_dir).ratings))
        )
    )


def rating_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by year and user segment with all subtotals; undated ratings get the year 'unknown'."""
    ratings = current_ratings(Dataset(spark, data_dir).ratings)
    return build_segment_report(
        materialize(ratings.select(*PAIR_KEYS, "rating", "date_added"))
    )
