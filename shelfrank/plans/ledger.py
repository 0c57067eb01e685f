"""Merge batches into the current ratings table and keep its derived tables in sync.

A batch is first reduced to the ratings that it actually changes. Derived tables are updated from those
changes, and the ratings table is written last. If the merge fails before that write, a retry detects the
same changes and starts from the previous state of the derived tables. If it fails afterwards, replaying
the batch is a no-op. Either way, every change is applied exactly once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelfrank.operators.cleaning import PAIR_KEYS, RATING_COLUMNS, current_ratings
from shelfrank.sources.scratch import ScratchArea
from shelfrank.sources.store import Store, StoredTable

CURRENT_RATINGS_TABLE = "current_ratings"


@dataclass(frozen=True)
class MergeContext:
    """State of a running merge. ``changes`` holds new ratings with the ``old_rating`` and ``old_date`` they replace."""

    changes: DataFrame
    store: Store
    step: int
    scratch: ScratchArea

    def table(self, name: str, keys: Sequence[str] = ()) -> StoredTable:
        """Return a table that reads the pre-merge snapshot and writes under this merge's step."""
        return self.store.table(name, keys, self.step)

    def upsert_hashed(self, name: str, keys: Sequence[str], df: DataFrame) -> DataFrame:
        """Upsert and return the rows, hash-partitioned by the first key so that later merges can skip files."""
        df = self.scratch.materialize(df)
        self.table(name, keys).hashed().upsert(df)
        return df

    def added_to_stored(
        self, name: str, keys: Sequence[str], deltas: DataFrame
    ) -> DataFrame:
        """For each key in ``deltas``, return the sums of the non-key columns plus the totals stored in the table."""
        table = self.table(name, keys)
        value_dtypes = deltas.drop(*keys).dtypes
        if table.exists():
            deltas = deltas.unionByName(
                table.read(matching=deltas.select(*keys).distinct()).select(
                    *deltas.columns
                )
            )
        return deltas.groupBy(*keys).agg(
            *(F.sum(column).cast(dtype).alias(column) for column, dtype in value_dtypes)
        )

    def histories(self, users: DataFrame) -> DataFrame:
        """Return all post-merge ratings of ``users``. Unlike the other methods, this reads the stored ratings."""
        changed = self.changes.select(*RATING_COLUMNS).join(
            users, "user_id", "left_semi"
        )
        return (
            self.table(CURRENT_RATINGS_TABLE, PAIR_KEYS)
            .read(matching=users)
            .join(changed, PAIR_KEYS, "left_anti")
            .unionByName(changed)
        )


def update_ledger(update: MergeContext) -> None:
    """Upsert the changes into ``current_ratings``, hash-partitioned by user so that small batches can skip files."""
    update.table(CURRENT_RATINGS_TABLE, PAIR_KEYS).hashed().upsert(
        update.changes.select(*RATING_COLUMNS)
    )


def upsert_ratings(
    batch: DataFrame,
    store: Store,
    derived_updaters: Sequence[Callable[[MergeContext], None]] = (),
) -> None:
    """Merge raw rating rows into ``current_ratings``. Invalid, replayed and superseded rows are ignored."""
    ratings_table = store.table(CURRENT_RATINGS_TABLE, PAIR_KEYS)
    apply_changes(
        _detect_changes(current_ratings(batch), ratings_table),
        store,
        ratings_table.last_step() + 1,
        [*derived_updaters, update_ledger],
    )


def apply_changes(
    changes: DataFrame,
    store: Store,
    step: int,
    updaters: Sequence[Callable[[MergeContext], None]],
) -> None:
    """Run the ``updaters`` for one step (1-based). A step without changes is skipped unless it is the first."""
    with ScratchArea(store.spark) as scratch:
        update = MergeContext(scratch.materialize(changes), store, step, scratch)
        if step == 1 or not update.changes.isEmpty():
            for updater in updaters:
                updater(update)


def get_or_assign_batch_step(store: Store, batch_name: str) -> int:
    """Return the step at which a batch was first submitted, assigning the next step if the batch is new.

    Tables opened at that step read the snapshot from before the batch, however often it is replayed.
    """
    metadata_dir = store.folder / "deliveries"
    if not (metadata_dir / f"{batch_name}.json").exists():
        metadata_dir.write_json(
            f"{batch_name}.json",
            {"step": store.table(CURRENT_RATINGS_TABLE).last_step() + 1},
        )
    return metadata_dir.read_json(f"{batch_name}.json")["step"]


def label_merge_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each post-merge rating with its ``outcome``: 'inserted', 'updated' or 'unchanged'."""
    outcome = (
        when(col("old_seq").isNull(), "inserted")
        .when(col("old_seq") < col("seq"), "updated")
        .otherwise("unchanged")
    )
    joined = after.join(
        before.select(*PAIR_KEYS, col("seq").alias("old_seq")), PAIR_KEYS, "left"
    )
    return joined.select(*RATING_COLUMNS, outcome.alias("outcome"))


def _detect_changes(incoming: DataFrame, ratings_table: StoredTable) -> DataFrame:
    if not ratings_table.exists():
        return incoming.selectExpr(
            "*", "double(null) as old_rating", "timestamp(null) as old_date"
        )
    stored = ratings_table.read(matching=incoming.select(*PAIR_KEYS)).toDF(
        *PAIR_KEYS, "old_rating", "old_seq", "old_date"
    )
    return (
        incoming.join(stored, PAIR_KEYS, "left")
        .filter("old_seq is null or seq > old_seq")
        .drop("old_seq")
    )
