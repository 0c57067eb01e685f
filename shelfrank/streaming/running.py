"""Helpers for starting streaming queries that checkpoint alongside their output."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfrank.plans.ledger import MergeContext, apply_changes
from shelfrank.sources.store import Store


def start_table_updates(
    changes: DataFrame,
    update_fns: Sequence[Callable[[MergeContext], None]],
    store: Store,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that applies ``update_fns`` to the new or changed rows of each micro-batch.

    Each batch is one step of the store's tables, so a retried batch starts from the same table versions.
    """
    return start_foreach_batch(
        changes,
        lambda batch, step: apply_changes(batch, store, step, update_fns),
        store,
        interval,
    )


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    store: Store,
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` at least once per micro-batch, with its new or updated rows and 1-based batch number.

    ``interval`` is a processing-time trigger such as '1 minute'. Without it, the query processes all available input
    and stops. Each query needs its own store; restarting on the same store resumes from the checkpoint.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: process_batch(batch, batch_id + 1)
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", store.path("stream_progress"))
        .trigger(**trigger)
        .start()
    )
