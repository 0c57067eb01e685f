"""Streaming jobs that evaluate and update served recommendation lists as new ratings arrive.

``model_lists`` is a static table of lists ordered by ``list_pos``.
See ``running.start_foreach_batch`` for ``interval``.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct
from pyspark.sql.streaming import StreamingQuery

from shelfrank.operators.cleaning import PAIR_KEYS
from shelfrank.operators.fusion import Weights
from shelfrank.operators.lists import LIST_KEYS, list_heads
from shelfrank.plans.derived import update_hybrid_weights, update_list_metrics
from shelfrank.plans.ledger import MergeContext
from shelfrank.sources.store import Store
from shelfrank.streaming.changes import capture_rating_changes
from shelfrank.streaming.running import start_table_updates


def maintain_list_metrics(
    ratings: DataFrame,
    model_lists: DataFrame,
    store: Store,
    k: int = 10,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``list_metrics``. Lowering a rating can retract a previously counted hit."""
    update_fn = partial(
        update_list_metrics,
        heads=store.stage("list_heads", lambda: list_heads(model_lists, k)),
        k=k,
    )
    return start_table_updates(
        capture_rating_changes(ratings, store), [update_fn], store, interval
    )


def tune_weights(
    ratings: DataFrame,
    model_lists: DataFrame,
    start: Weights,
    store: Store,
    depth: int = 20,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a version to ``weight_versions`` for every batch that changes a rating."""
    heads = store.stage("list_heads", lambda: list_heads(model_lists, depth))
    update_fn = partial(update_hybrid_weights, heads=heads, start=start)
    return start_table_updates(
        capture_rating_changes(ratings, store), [update_fn], store, interval
    )


def maintain_unseen_lists(
    ratings: DataFrame,
    model_lists: DataFrame,
    store: Store,
    top_n: int = 10,
    interval: str | None = None,
) -> StreamingQuery:
    """Store each list's top ``top_n`` books in ``served_lists``, replacing books as users rate them.

    Only ratings of listed books are tracked, in ``struck_books``, so the state is bounded by the size of the lists.
    """
    served_table = store.table("served_lists", LIST_KEYS)
    seen_table = store.table("struck_books", PAIR_KEYS)
    if not served_table.exists():
        served_table.replace(_collect_lists(list_heads(model_lists, top_n)))

    def replace_seen_books(update: MergeContext) -> None:
        batch_users = update.changes.select("user_id").distinct()
        entries = update.scratch.materialize(
            model_lists.join(batch_users, "user_id", "left_semi")
        )
        seen_pairs = update.scratch.materialize(
            update.changes.distinct().join(entries, PAIR_KEYS, "left_semi")
        )
        seen_table.upsert(seen_pairs)
        affected_users = update.scratch.materialize(
            seen_pairs.select("user_id").distinct()
        )
        entries = entries.join(affected_users, "user_id", "left_semi")
        updated_lists = _collect_lists(
            list_heads(entries, top_n, seen=seen_table.read(matching=affected_users))
        )
        # The left join gives exhausted lists null book_ids, so the upsert clears their previous books.
        served_table.upsert(
            entries.select(*LIST_KEYS).distinct().join(updated_lists, LIST_KEYS, "left")
        )

    return start_table_updates(
        ratings.select(*PAIR_KEYS).dropna(), [replace_seen_books], store, interval
    )


def served_lists(store: Store) -> DataFrame:
    """Return the lists stored by ``maintain_unseen_lists``, exploded to one row per ``rank``."""
    entries = store.read("served_lists").select(
        *LIST_KEYS, posexplode("book_ids").alias("rank", "book_id")
    )
    return entries.withColumn("rank", col("rank") + 1)


def _collect_lists(heads: DataFrame) -> DataFrame:
    sorted_entries = sort_array(collect_list(struct("rank", "book_id")))
    return heads.groupBy(*LIST_KEYS).agg(sorted_entries["book_id"].alias("book_ids"))
