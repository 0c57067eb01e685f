"""Sessionize each user's ratings by inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    when,
)

from shelfrank.operators.ordering import forward_fill
from shelfrank.operators.partitioning import split_hot_keys
from shelfrank.operators.temporal import shift_timestamp

SESSION_KEYS = ["user_id", "session_start"]
SESSION_GAP = timedelta(minutes=30)


def with_session_start(
    dated_ratings: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Add ``session_start`` to the output of ``get_dated_ratings``. A gap of exactly ``gap`` continues the session.

    Session length is unbounded, and a single session does not have to fit in one task.
    """
    order_cols = ["date_added", "seq"]
    event_time = col("date_added")
    with_previous = forward_fill(
        split_hot_keys(dated_ratings, "user_id").gathered(),
        ["user_id"],
        order_cols,
        event_time,
        "previous",
    )
    new_session_start = when(
        isnull("previous") | (event_time > shift_timestamp("previous", gap)), event_time
    )
    filled_df = forward_fill(
        with_previous, ["user_id"], order_cols, new_session_start, "earlier_start"
    ).united()
    return filled_df.select(
        *dated_ratings.columns,
        coalesce(new_session_start, "earlier_start").alias("session_start")
    )


def summarize_sessions(ratings: DataFrame) -> DataFrame:
    """Aggregate the output of ``with_session_start`` to one row per session."""
    return ratings.groupBy(*SESSION_KEYS).agg(
        F.max("date_added").alias("session_end"),
        count("*").alias("n_ratings"),
        count_distinct("book_id").alias("n_books"),
        avg("rating").alias("avg_rating"),
    )
