"""Streaming jobs that maintain the current ratings and their aggregates.

Late, duplicate and out-of-order ratings must all be handled, so no watermarks are used and results do
not depend on batch boundaries. See ``running.start_foreach_batch`` for ``interval``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfrank.operators.cleaning import (
    PAIR_KEYS,
    current_ratings,
    filter_valid_ratings,
    with_validation_status,
)
from shelfrank.plans.derived import update_book_figures, update_daily_figures
from shelfrank.plans.ledger import CURRENT_RATINGS_TABLE, MergeContext, update_ledger
from shelfrank.plans.reader_figures import update_user_features
from shelfrank.sources.store import Store
from shelfrank.streaming.changes import deduplicate_by_seq, capture_rating_changes
from shelfrank.streaming.running import start_foreach_batch, start_table_updates


def maintain_current_ratings(
    ratings: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert into ``current_ratings``. Streaming state tracks the latest ratings, so no table lookup is needed."""
    ratings_table = store.table(CURRENT_RATINGS_TABLE, PAIR_KEYS)
    return start_foreach_batch(
        current_ratings(ratings),
        lambda batch, _: ratings_table.upsert(batch),
        store,
        interval,
    )


def maintain_book_stats(
    ratings: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``book_figures``, the popularity model. A user's new rating replaces their old one."""
    return start_table_updates(
        capture_rating_changes(ratings, store), [update_book_figures], store, interval
    )


def maintain_user_features(
    ratings: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``user_features``. Superseded ratings are fully retracted."""
    return start_table_updates(
        capture_rating_changes(ratings, store),
        [update_user_features, update_ledger],
        store,
        interval,
    )


def maintain_daily_stats(
    ratings: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain rating count and mean per UTC day in ``daily_ratings``. Late rows count towards their event date."""
    dated_ratings = (
        filter_valid_ratings(ratings).select("seq", "rating", "date_added").dropna()
    )
    return start_table_updates(
        deduplicate_by_seq(dated_ratings), [update_daily_figures], store, interval
    )


def validate_ratings(
    ratings: DataFrame, books: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate ratings and route each, with its ``status``, to ``accepted_ratings`` or ``quarantine``.

    The catalogue is joined to each materialized batch, because Spark handles join skew from hot books in batch
    queries but not in streaming ones.
    """

    def validate_batch(update: MergeContext) -> None:
        validated = update.scratch.materialize(
            with_validation_status(update.changes, books)
        )
        update.table("accepted_ratings", ["seq"]).upsert(validated.filter("accepted"))
        update.table("quarantine", ["seq"]).upsert(validated.filter("not accepted"))

    return start_table_updates(
        deduplicate_by_seq(ratings), [validate_batch], store, interval
    )


def read_validated_ratings(store: Store) -> DataFrame:
    """Return all rows stored by ``validate_ratings``, both accepted and quarantined."""
    return store.read("accepted_ratings").unionByName(store.read("quarantine"))
