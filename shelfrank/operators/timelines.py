"""User and book rating statistics over time: point-in-time features and windows around given events."""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from shelfrank.operators.cleaning import PAIR_KEYS
from shelfrank.operators.features import MICROS_PER_DAY
from shelfrank.operators.ordering import forward_fill, with_running_totals
from shelfrank.operators.partitioning import split_hot_keys
from shelfrank.operators.temporal import (
    MICROSECOND,
    as_of_join,
    with_interval_totals,
    shift_timestamp,
)
from shelfrank.sources.scratch import materialize


class Timelines(NamedTuple):
    """Running count and mean of the current ratings per user and per book, as of each ``date_added``."""

    users: DataFrame
    books: DataFrame

    @classmethod
    def of(cls, dated_ratings: DataFrame) -> "Timelines":
        """Build timelines from ``get_dated_ratings`` output. An updated rating replaces the old one as of its own date.

        If a user rates a book more than once at the same timestamp, the row with the highest ``seq`` is used.
        """

        def deduplicate_by_timestamp(ratings: DataFrame) -> DataFrame:
            return ratings.groupBy(*PAIR_KEYS, "date_added").agg(
                max_by("rating", "seq").alias("rating")
            )

        versions = (
            split_hot_keys(dated_ratings, "user_id")
            .gathered()
            .map(deduplicate_by_timestamp)
        )
        with_previous = forward_fill(
            versions, PAIR_KEYS, ["date_added"], col("rating"), "replaced"
        )
        changes = materialize(with_previous.united(), "zstd")
        return cls(
            _build_timeline(changes, "user_id").toDF(
                "user_id", "date_added", "user_history_size", "user_avg_rating"
            ),
            _build_timeline(changes, "book_id").toDF(
                "book_id", "date_added", "book_popularity", "book_avg_rating"
            ),
        )

    def describe(self, df: DataFrame) -> DataFrame:
        """Add point-in-time features to rows that have a ``user_id``, a ``book_id`` and a ``date_added``.

        Only strictly earlier ratings are used, to prevent leakage. With no earlier ratings, counts are 0 and means
        are null. ``recency_days`` is the number of whole days since the user's last rating.
        """
        with_user_stats = as_of_join(
            df, self.users, ["user_id"], "date_added", since="_last_rated"
        )
        idle_days = expr(
            f"int((unix_micros(date_added) - unix_micros(_last_rated)) div {MICROS_PER_DAY})"
        )
        with_user_stats = materialize(
            with_user_stats.withColumn("_idle_days", idle_days).drop("_last_rated"),
            "zstd",
        )
        enriched = as_of_join(
            with_user_stats, self.books, ["book_id"], "date_added", since="_last_read"
        )
        enriched = enriched.withColumn("recency_days", col("_idle_days")).drop(
            "_idle_days", "_last_read"
        )
        return enriched.fillna(0, ["user_history_size", "book_popularity"])


def with_event_window_stats(
    events: DataFrame, dated_ratings: DataFrame, window: timedelta = timedelta(weeks=1)
) -> DataFrame:
    """Add the book's rating count and mean for the ``window`` before and after each distinct event.

    ``events`` has a ``book_id``, an ``event_time`` and any columns that identify an event. Ratings exactly one window
    away are included; ratings at the event time are excluded. An empty window, a null book or a null time gives a
    count of 0 and a null mean.
    """

    def build_interval(side: str, start: timedelta, end: timedelta) -> Column:
        bounds = shift_timestamp("event_time", start).alias("start"), shift_timestamp(
            "event_time", end
        ).alias("end")
        return struct(lit(side).alias("side"), *bounds)

    def build_aggs(side: str) -> tuple[Column, Column]:
        count, rating_sum = (
            F.max(when(col("side") == side, col(column))) for column in ("n", "stars")
        )
        return count.alias(f"n_{side}"), try_divide(rating_sum, count).alias(
            f"avg_{side}"
        )

    intervals = array(
        build_interval("before", -window, timedelta(0)),
        build_interval("after", MICROSECOND, window + MICROSECOND),
    )
    windows = events.select(struct("*").alias("_event"), "book_id", inline(intervals))
    totals = with_interval_totals(
        windows,
        dated_ratings,
        "book_id",
        "date_added",
        window,
        {"n": lit(1), "stars": col("rating")},
    )
    return (
        totals.groupBy("_event")
        .agg(*build_aggs("before"), *build_aggs("after"))
        .select("_event.*", "*")
        .drop("_event")
    )


def _build_timeline(changes: DataFrame, key: str) -> DataFrame:
    def aggregate_deltas(df: DataFrame) -> DataFrame:
        delta = F.sum(col("rating") - coalesce("replaced", lit(0.0)))
        return df.groupBy(key, "date_added").agg(
            count_if(isnull("replaced")).alias("n_new"), delta.alias("gain")
        )

    deltas = split_hot_keys(changes, key).gathered().map(aggregate_deltas)
    totals = with_running_totals(
        deltas, [key], ["date_added"], {"n": col("n_new"), "stars": col("gain")}
    )
    return totals.select(key, "date_added", "n", col("stars") / col("n"))
