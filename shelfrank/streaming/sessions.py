"""Event-time sessionization of user ratings, with bounded working state and no dropped late data.

The *watermark* is the latest event time seen so far minus the allowed lateness. A session stays open until the
watermark passes its end by more than the gap. Only the ratings of open sessions are kept as working state; the rest
move to an archive that is read only for batches with late rows.

A row older than the watermark is late. Spark's built-in session windows would drop it, so the state is kept in stored
tables instead: a late row reopens the sessions within one gap of it, which are recomputed and replaced. All tables
written by a batch share its step, so a retried batch starts from the same state.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from shelfrank.concurrency import run_concurrently
from shelfrank.operators.cleaning import RATING_COLUMNS, filter_valid_ratings
from shelfrank.operators.sessions import (
    SESSION_KEYS,
    SESSION_GAP,
    summarize_sessions,
    with_session_start,
)
from shelfrank.operators.temporal import MICROSECOND, interval_join, shift_timestamp
from shelfrank.plans.ledger import MergeContext
from shelfrank.sources.literals import create_literal_df
from shelfrank.sources.store import Store, StoredTable
from shelfrank.streaming.running import start_table_updates

SESSIONS = "sessions"
OPEN_RATINGS = "open_ratings"
RELEASED_RATINGS = "released_ratings"
WATERMARK = "watermark"
DEFAULT_ALLOWED_LATENESS = timedelta(days=1)


def maintain_sessions(
    ratings: DataFrame,
    store: Store,
    gap: timedelta = SESSION_GAP,
    wait: timedelta = DEFAULT_ALLOWED_LATENESS,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``sessions``.

    ``wait`` is the allowed lateness. It trades state size against late-data corrections and does not affect results.
    A restart may change ``wait`` but not ``gap``. See ``running.start_foreach_batch`` for ``interval``.
    """
    if gap <= timedelta(0) or wait < timedelta(0):
        raise ValueError("The gap must be positive, and the waiting time not negative")
    store.pin({"gap": gap})
    dated_ratings = filter_valid_ratings(ratings).select(*RATING_COLUMNS).dropna()
    return start_table_updates(
        dated_ratings, [partial(update_sessions, gap=gap, wait=wait)], store, interval
    )


def update_sessions(update: MergeContext, gap: timedelta, wait: timedelta) -> None:
    """Merge valid, timestamped ratings into the stored sessions, handling duplicate and late rows."""
    sessions_table = update.table(SESSIONS, SESSION_KEYS).hashed()
    archive_table = update.table(RELEASED_RATINGS, ["user_id", "seq"]).hashed()
    open_ratings_table = update.table(OPEN_RATINGS)
    watermark_table = update.table(WATERMARK)
    event_micros = unix_micros("date_added")
    earliest, latest = update.changes.agg(
        F.min(event_micros), F.max(event_micros)
    ).first()
    old_watermark = (
        watermark_table.read().first()[0] if watermark_table.exists() else -(2**63)
    )
    new_watermark = (
        old_watermark
        if latest is None
        else max(old_watermark, latest - wait // MICROSECOND)
    )

    # Previously sessionized ratings keep their session_start, which is used to find stale sessions.
    ratings = update.changes.withColumn("session_start", lit(None).cast("timestamp"))
    if open_ratings_table.exists():
        ratings = ratings.unionByName(open_ratings_table.read())
    if earliest is not None and earliest < old_watermark:
        ratings = ratings.unionByName(
            _read_reopened_session_ratings(
                update.changes.filter(event_micros < old_watermark),
                sessions_table,
                archive_table,
                gap,
                update,
            )
        )
    ratings = update.scratch.materialize(
        ratings.groupBy(*RATING_COLUMNS).agg(
            F.max("session_start").alias("session_start")
        )
    )

    sessionized = update.scratch.materialize(
        with_session_start(ratings.drop("session_start"), gap)
    )
    sessions = update.scratch.materialize(summarize_sessions(sessionized))
    stale_keys = update.scratch.materialize(
        ratings.select(*SESSION_KEYS)
        .dropna()
        .distinct()
        .join(sessions, SESSION_KEYS, "left_anti")
    )
    open_sessions = sessions.filter(
        unix_micros(shift_timestamp("session_end", gap)) >= new_watermark
    )
    run_concurrently(
        update.store.spark,
        lambda: sessions_table.upsert(sessions, deleted=stale_keys),
        lambda: archive_table.upsert(
            sessionized.join(open_sessions, SESSION_KEYS, "left_anti")
        ),
        lambda: open_ratings_table.replace(
            sessionized.join(open_sessions, SESSION_KEYS, "left_semi")
        ),
        lambda: watermark_table.replace(
            create_literal_df(
                update.store.spark, [(new_watermark,)], "unix_micros bigint"
            )
        ),
    )


def _read_reopened_session_ratings(
    late_ratings: DataFrame,
    sessions_table: StoredTable,
    archive_table: StoredTable,
    gap: timedelta,
    update: MergeContext,
) -> DataFrame:
    """Return the archived ratings of sessions within ``gap`` of a late row, reading only those users' files."""
    sessions = sessions_table.read(matching=late_ratings.select("user_id").distinct())
    intervals = sessions.select(
        *SESSION_KEYS,
        shift_timestamp("session_start", -gap),
        shift_timestamp("session_end", gap + MICROSECOND)
    )
    reopened = interval_join(
        intervals.toDF(*SESSION_KEYS, "start", "end"),
        late_ratings,
        "user_id",
        "date_added",
        8 * gap,
    )
    reopened = update.scratch.materialize(reopened.select(*SESSION_KEYS).distinct())
    return archive_table.read(matching=reopened.select("user_id").distinct()).join(
        reopened, SESSION_KEYS, "left_semi"
    )
