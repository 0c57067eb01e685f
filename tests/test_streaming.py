"""Tests that streaming queries match the batch result regardless of micro-batch boundaries, restarts and replays."""

import shutil
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfrank.plans.ledger import CURRENT_RATINGS_TABLE
from shelfrank.queries import streams
from shelfrank.sources.store import StoredTable
from tests.building import make_arrow_table, write_tables
from tests.comparing import assert_same_rows, run_sql
from tests.sql_forms import SQL_EQUIVALENTS

STREAMING_QUERIES = [
    query for query in SQL_EQUIVALENTS if query.__module__ == streams.__name__
]


def deliver(folder: Path, name: str, rows) -> None:
    source_dir = folder / f"{name}.parquet"
    source_dir.mkdir(exist_ok=True)
    pq.write_table(rows, source_dir / f"{len(list(source_dir.iterdir()))}.parquet")


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the last batch's writes, forcing a replay."""
    commits_dir = output_dir / "stream_progress" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*")).name
    for name in (last_commit, f".{last_commit}.crc", f"{last_commit}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("query", STREAMING_QUERIES, ids=lambda query: query.__name__)
def test_stream_matches_batch_result_with_out_of_order_input_and_replay(
    spark, awkward_dir, tmp_path, query
):
    for name in ("books", "model_lists"):
        shutil.copy(f"{awkward_dir}/{name}.parquet", tmp_path)
    for batch_index in range(3):
        for name in ("ratings", "new_ratings"):
            ratings = pq.read_table(f"{awkward_dir}/{name}.parquet")
            deliver(
                tmp_path,
                name,
                ratings.take(
                    np.random.default_rng(0).permutation(ratings.num_rows)[
                        batch_index::3
                    ]
                ),
            )
        if batch_index == 2:
            delete_last_commit(tmp_path / "output")
        result_df = query(spark, str(tmp_path), str(tmp_path / "output"))
    assert_same_rows(result_df, run_sql(SQL_EQUIVALENTS[query], awkward_dir))


def test_weights_increase_with_hits_and_revert_when_hits_are_retracted(spark, tmp_path):
    lists = [
        (user, model, 1, book)
        for user in range(50)
        for model, book in (("chart", 7), ("shelf", 8))
    ]
    write_tables(tmp_path, model_lists=lists)
    for first_seq, rating in ((0, 5.0), (100, 2.0)):
        deliver(
            tmp_path,
            "new_ratings",
            make_arrow_table(
                "ratings", [(first_seq + n, n, 7, rating) for n in range(50)]
            ),
        )
        versions_df = streams.stream_weight_tuning(
            spark, str(tmp_path), str(tmp_path / "output")
        )
    weights = versions_df.toPandas().pivot(index="version", columns="model_name")[
        "weight"
    ]
    np.testing.assert_allclose(weights.sum(axis=1), [1, 1])
    assert (
        weights.at[1, "chart"] > 0.1
        and weights.at[1, "shelf"] < weights.at[1, "editor"]
    )
    assert weights.loc[2].to_dict() == pytest.approx(
        {"chart": 0.1, "shelf": 0.3, "friends": 0.3, "editor": 0.3}
    )


def test_stored_ratings_are_read_only_when_all_latest_dates_of_a_user_are_replaced(
    spark, tmp_path, monkeypatch
):
    original_read, tables_read = StoredTable.read, []

    def spy_read(table, matching=None):
        tables_read.append(Path(table.folder.path).name)
        return original_read(table, matching)

    def batch_reads_stored_ratings(rows):
        deliver(tmp_path, "ratings", make_arrow_table("ratings", rows))
        features_df = streams.stream_user_features(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        assert_same_rows(
            features_df,
            run_sql(SQL_EQUIVALENTS[streams.stream_user_features], str(tmp_path)),
        )
        return CURRENT_RATINGS_TABLE in tables_read

    monkeypatch.setattr(StoredTable, "read", spy_read)
    assert not batch_reads_stored_ratings(
        [
            (day, 1, day, 1 + day / 7, datetime(2024, 1, day, tzinfo=UTC))
            for day in range(1, 29)
        ]
    )
    assert not batch_reads_stored_ratings(
        [(100 + book, 1, book, 3.0, None) for book in (1, 27, 28)]
    )
    assert batch_reads_stored_ratings(
        [(200 + book, 1, book, 3.0, None) for book in range(15, 29)]
    )
