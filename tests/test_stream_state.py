"""Tests that the rating streams keep one version per (user, book) pair in state. All ratings are synthetic."""

from datetime import UTC, datetime

import numpy as np
import pytest

from shelfrank import limits
from shelfrank.queries import streams
from shelfrank.sources.dataset import Dataset
from shelfrank.sources.literals import create_literal_df
from shelfrank.streaming.changes import VERSION_DTYPE, capture_rating_changes
from shelfrank.streaming.running import start_foreach_batch
from tests.building import make_arrow_table, settings
from tests.test_lookup import corrupt_files_without_value
from tests.test_streaming import deliver, delete_last_commit

COMPARED_COLUMNS = (
    "user_id",
    "book_id",
    "seq",
    "rating",
    "unix_seconds(date_added)",
    "old_rating",
    "unix_seconds(old_date)",
)


def random_ratings(n_rows: int) -> list[tuple]:
    """Generate ratings in which a third of the rows share one (user, book) pair.

    User ids and sequence numbers exceed double precision, and some dates are null.
    """
    rng, rows = np.random.default_rng(3), []
    for n in range(n_rows):
        user, book = rng.integers(-4, 5, 2).tolist() if n % 3 else (1, 1)
        date = datetime.fromtimestamp(3600 * (n - 50), UTC) if n % 5 else None
        rows.append((2**60 + n, 2**60 + user, book, float(rng.integers(0, 7)), date))
    return rows


def reference_upsert(state: dict, rows: list[tuple]) -> list[tuple]:
    """Upsert the valid ``rows`` into ``state`` in place and return the change records."""
    previous_state = dict(state)
    for seq, user, book, rating, date in rows:
        if 1 <= rating <= 5 and (
            (user, book) not in state or seq > state[user, book][0]
        ):
            state[user, book] = seq, rating, date and int(date.timestamp())
    changed_pairs = (
        pair for pair in sorted(state) if state[pair] != previous_state.get(pair)
    )
    return [
        (*pair, *state[pair], *previous_state.get(pair, [None] * 3)[1:])
        for pair in changed_pairs
    ]


def collect_streamed_changes(folder, store) -> list[tuple]:
    collected_rows = []
    changes_df = capture_rating_changes(
        Dataset(store.spark, str(folder)).stream("ratings"), store
    ).selectExpr(*COMPARED_COLUMNS)
    start_foreach_batch(
        changes_df,
        lambda batch_df, _: collected_rows.extend(batch_df.collect()),
        store,
        None,
    ).awaitTermination()
    return sorted(map(tuple, collected_rows))


def test_changes_and_state_match_reference_across_replays_and_config_changes(
    spark, tmp_path, store
):
    ratings = random_ratings(600)
    expected_state = {}
    rng = np.random.default_rng(4)
    for n_slots in (1, 50, 3):
        rows = [ratings[n] for n in rng.integers(0, len(ratings), 300)]
        deliver(tmp_path, "ratings", make_arrow_table("ratings", rows))
        expected_changes = reference_upsert(expected_state, rows)
        with settings(
            spark,
            {
                limits.STATE_SLOTS.setting: n_slots,
                "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
            },
        ):
            assert collect_streamed_changes(tmp_path, store) == expected_changes != []

    delete_last_commit(tmp_path / "store")
    assert collect_streamed_changes(tmp_path, store) == expected_changes
    deliver(tmp_path, "ratings", make_arrow_table("ratings", rows))
    assert collect_streamed_changes(tmp_path, store) == []

    slots_df = (
        spark.read.format("statestore")
        .load(store.path("stream_progress"))
        .select("value.groupState.versions")
    )
    actual_state = np.frombuffer(
        b"".join(slot.versions for slot in slots_df.collect()), VERSION_DTYPE
    )
    assert sorted(actual_state[["user_id", "book_id", "seq"]].tolist()) == [
        (*pair, expected_state[pair][0]) for pair in sorted(expected_state)
    ]


@pytest.mark.parametrize(
    ("query", "tables", "key", "mean"),
    [
        (streams.stream_book_popularity, ["book_figures"], "book_id", "mean_rating"),
        (
            streams.stream_user_features,
            ["user_features", "reader_extremes"],
            "user_id",
            "avg_rating",
        ),
    ],
    ids=["books", "readers"],
)
def test_small_batch_reads_only_files_containing_its_keys(
    spark, tmp_path, store, query, tables, key, mean
):
    deliver(
        tmp_path,
        "ratings",
        make_arrow_table("ratings", [(n, n, n, 2.0) for n in range(200)]),
    )
    query(spark, str(tmp_path), store.folder.path)
    # Corrupt the files that hold only other keys, so that reading any of them would fail the stream.
    assert all(
        corrupt_files_without_value(tmp_path / "store" / name, key, 7) < 0.1
        for name in tables
    )
    deliver(tmp_path, "ratings", make_arrow_table("ratings", [(500, 7, 7, 5.0)]))
    query(spark, str(tmp_path), store.folder.path)
    updated_df = store.table(tables[0]).read(
        matching=create_literal_df(spark, [(7,)], f"{key} bigint")
    )
    assert [row[mean] for row in updated_df.collect()] == [5.0]
