"""Tests for state eviction and late data handling in the session stream. All rows are synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from shelfrank.queries import history_sql, streams
from shelfrank.sources.store import Store, StoredTable
from shelfrank.streaming.sessions import OPEN_RATINGS, RELEASED_RATINGS
from tests.building import make_arrow_table
from tests.comparing import assert_same_rows, run_sql
from tests.test_streaming import deliver, delete_last_commit


def rating(user: int, minute: int) -> tuple:
    return (
        1000 * minute + user,
        user,
        minute % 7,
        3.0,
        datetime(2024, 1, 1, tzinfo=UTC) + timedelta(minutes=minute),
    )


def test_state_is_evicted_and_late_rows_reopen_only_affected_sessions(
    spark, tmp_path, monkeypatch
):
    original_read = StoredTable.read
    tables_read = []
    store = Store(spark, str(tmp_path / "output"))

    def spy_read(table, matching=None):
        tables_read.append(Path(table.folder.path).name)
        return original_read(table, matching)

    def process_batch(rows):
        """Stream ``rows`` and return the session count, the open rating count, and whether the archive was read."""
        tables_read.clear()
        deliver(tmp_path, "ratings", make_arrow_table("ratings", rows))
        sessions_df = streams.stream_reader_sessions(
            spark, str(tmp_path), store.folder.path, wait=timedelta(hours=1)
        )
        assert_same_rows(
            sessions_df, run_sql(history_sql.HALF_HOUR_SESSIONS, str(tmp_path))
        )
        return (
            sessions_df.count(),
            store.read(OPEN_RATINGS).count(),
            RELEASED_RATINGS in tables_read,
        )

    monkeypatch.setattr(StoredTable, "read", spy_read)
    # Minute 410 is exactly the session gap plus the allowed lateness before the latest row, so its session stays open.
    first_batch = [
        rating(1, 100),
        rating(1, 160),
        rating(1, 191),
        rating(2, 409),
        rating(3, 410),
        rating(4, 500),
    ]
    assert process_batch(first_batch) == (6, 2, False)
    assert process_batch(
        [rating(3, 440), rating(4, 500), *(rating(5, 600 + 40 * n) for n in range(200))]
    ) == (206, 3, False)
    # Late rows: one merges two evicted sessions, one moves a session start, and one is a duplicate.
    assert process_batch([rating(1, 130), rating(2, 400), rating(1, 191)]) == (
        205,
        3,
        True,
    )
    delete_last_commit(tmp_path / "output")
    assert process_batch([rating(1, 161)]) == (204, 3, True)
    with pytest.raises(ValueError, match="gap"):
        streams.stream_reader_sessions(
            spark, str(tmp_path), store.folder.path, gap=timedelta(minutes=5)
        )
