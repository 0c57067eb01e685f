"""Lookups and small upserts read only the files they need. To verify this, all other files are corrupted on purpose."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfrank import limits
from shelfrank.operators.splitting import create_holdout
from shelfrank.plans.ledger import CURRENT_RATINGS_TABLE, upsert_ratings
from shelfrank.sources.literals import create_literal_df
from shelfrank.sources.store import get_latest_version
from tests.building import settings, table


def corrupt_files_without_value(directory: Path, column: str, value: int) -> float:
    """Zero out every Parquet file whose `column` lacks `value`, and return the fraction of files left intact."""
    files = list(directory.rglob("*.parquet"))
    unmatched_files = [
        path
        for path in files
        if value not in pq.ParquetFile(path).read([column])[column].to_pylist()
    ]
    for path in unmatched_files:
        path.write_bytes(bytes(path.stat().st_size))
    return 1 - len(unmatched_files) / len(files)


def test_small_upsert_reads_only_files_of_affected_users(spark, store):
    upsert_ratings(
        table(spark, "ratings", [(n, n % 200, n // 200, 3.0) for n in range(600)]),
        store,
    )
    assert (
        corrupt_files_without_value(
            Path(store.path(CURRENT_RATINGS_TABLE)), "user_id", 7
        )
        < 0.1
    )
    upsert_ratings(
        table(spark, "ratings", [(900, 7, 1, 5.0), (0, 7, 2, 1.0), (901, 7, 3, 4.0)]),
        store,
    )
    user_ratings = store.table(CURRENT_RATINGS_TABLE).read(
        matching=create_literal_df(spark, [(7,)], "user_id int")
    )
    assert sorted(user_ratings.select("book_id", "rating").collect()) == [
        (0, 3.0),
        (1, 5.0),
        (2, 3.0),
        (3, 4.0),
    ]


def test_read_merges_layers_with_different_bucketing_and_deleted_keys(spark, store):
    bucketed_table = store.table("numbers", ["id"]).hashed()
    with settings(spark, {limits.BUCKET_ROWS.setting: 20}):
        bucketed_table.replace(spark.range(500).selectExpr("id", "0 as version"))
    assert get_latest_version(bucketed_table.folder).info["layout"] == ["id", 32]
    bucketed_table.upsert(
        spark.range(490, 510).selectExpr("id", "1 as version"),
        deleted=spark.range(480, 490),
    )
    store.table("numbers", ["id"]).upsert(
        spark.range(489, 491).selectExpr("id", "2 as version")
    )
    expected = (
        dict.fromkeys(range(480), 0)
        | dict.fromkeys(range(490, 510), 1)
        | {489: 2, 490: 2}
    )
    assert dict(bucketed_table.read().collect()) == expected
    for key_range in (range(0), range(488, 492), range(400, 600)):
        actual = bucketed_table.read(
            matching=spark.range(key_range.start, key_range.stop)
        )
        assert dict(actual.collect()) == {
            key: expected[key] for key in key_range if key in expected
        }
