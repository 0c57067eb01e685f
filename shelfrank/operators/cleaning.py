"""Validate the raw rating log and deduplicate it to one current rating per user and book."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_first,
    isnan,
    lit,
    max_by,
    when,
)

from shelfrank.functions.numeric import MAX_RATING, MIN_RATING
from shelfrank.operators.ordering import top_k
from shelfrank.sources.scratch import materialize

logger = logging.getLogger(__name__)

PAIR_KEYS = ["user_id", "book_id"]
RATING_COLUMNS = [*PAIR_KEYS, "rating", "seq", "date_added"]


def has_ids() -> Column:
    """Check that both ``user_id`` and ``book_id`` are non-null."""
    return col("user_id").isNotNull() & col("book_id").isNotNull()


def has_rating() -> Column:
    """Check that the rating is neither null nor NaN."""
    return col("rating").isNotNull() & ~isnan("rating")


def filter_valid_ratings(
    log: DataFrame, low: float = MIN_RATING, high: float = MAX_RATING
) -> DataFrame:
    """Keep rows with both IDs and a rating from ``low`` to ``high``. NaN sorts above any bound, so it is dropped."""
    return log.filter(has_ids() & col("rating").between(low, high))


def get_dated_ratings(log: DataFrame) -> DataFrame:
    """Return the distinct valid ratings that have a date. An updated rating counts as a separate one."""
    return (
        filter_valid_ratings(log)
        .select("seq", *PAIR_KEYS, "rating", "date_added")
        .dropna()
        .distinct()
    )


def get_latest_by_seq(log: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the row with the highest ``seq`` per user-book pair, plus any ``extra_aggs`` over the pair's rows.

    Rows that share a ``seq`` are duplicates, so each column can be aggregated independently. That keeps this a
    hash aggregate, which pre-aggregates heavily repeated pairs before the shuffle and also supports streaming.
    """
    return log.groupBy(*PAIR_KEYS).agg(
        max_by("rating", "seq").alias("rating"),
        F.max("seq").alias("seq"),
        max_by("date_added", "seq").alias("date_added"),
        *extra_aggs,
    )


def current_ratings(
    log: DataFrame, low: float = MIN_RATING, high: float = MAX_RATING
) -> DataFrame:
    """Return the latest valid rating per user-book pair. This is the input to features and models."""
    return get_latest_by_seq(filter_valid_ratings(log, low, high))


def deduplicate_ratings(log: DataFrame) -> DataFrame:
    """Return the latest logged rating per user-book pair, even if out of range, with its version count."""
    return get_latest_by_seq(
        log.filter(has_ids() & has_rating()), count_distinct("seq").alias("n_versions")
    )


def get_latest_by_date(
    log: DataFrame, low: float = MIN_RATING, high: float = MAX_RATING
) -> DataFrame:
    """Return the valid rating with the latest ``date_added`` per user-book pair. A null date counts as the latest."""
    newest_first = [desc_nulls_first("date_added"), desc("seq")]
    return top_k(
        filter_valid_ratings(log, low, high), PAIR_KEYS, newest_first, 1
    ).select(*RATING_COLUMNS)


def check_catalogue(log: DataFrame, books: DataFrame) -> DataFrame:
    """Return the rated books missing from the catalogue, and log a warning with their count if there are any."""
    missing = materialize(
        log.select("book_id").dropna().distinct().join(books, "book_id", "left_anti")
    )
    if n_missing := missing.count():
        logger.warning("%d rated books are missing from the catalogue", n_missing)
    return missing


def summarize_uncatalogued_books(log: DataFrame, books: DataFrame) -> DataFrame:
    """Count the rows and distinct users for each book returned by ``check_catalogue``."""
    return (
        log.join(check_catalogue(log, books), "book_id", "left_semi")
        .groupBy("book_id")
        .agg(count("*").alias("n_rows"), count_distinct("user_id").alias("n_users"))
    )


def with_validation_status(log: DataFrame, books: DataFrame) -> DataFrame:
    """Add a ``status`` column with the first validation rule that each row fails, and an ``accepted`` flag.

    A book missing from the catalogue is only a warning, so its ratings are still accepted.
    """
    catalogue = books.select("book_id", lit(True).alias("catalogued"))
    status = (
        when(~has_ids(), "missing_id")
        .when(~has_rating(), "missing_rating")
        .when(~col("rating").between(MIN_RATING, MAX_RATING), "out_of_range")
        .when(col("catalogued").isNull(), "unknown_book")
        .otherwise("ok")
    )
    return (
        log.join(catalogue, "book_id", "left")
        .select(*log.columns, status.alias("status"))
        .withColumn("accepted", col("status").isin("ok", "unknown_book"))
    )
