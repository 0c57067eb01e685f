"""Tests for stored tables, the scratch area, and rating upserts."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from shelfrank.plans.derived import update_book_figures
from shelfrank.plans.ledger import CURRENT_RATINGS_TABLE, upsert_ratings
from shelfrank.queries.popularity import popularity_refresh
from shelfrank.queries.preparation import ratings_upsert
from shelfrank.sources import store as store_module
from shelfrank.sources.literals import create_literal_df
from shelfrank.sources.scratch import ScratchArea, get_checkpoint_root, materialize
from shelfrank.sources.store import NotStoredError, get_latest_version
from tests.building import table
from tests.comparing import assert_same_rows, run_sql
from tests.sql_forms import SQL_EQUIVALENTS


def pairs(spark, rows):
    return create_literal_df(spark, rows, "key long, value string")


def test_reading_missing_table_raises_not_stored_error(store):
    with pytest.raises(NotStoredError, match="nothing"):
        store.read("nothing")


def test_failed_write_preserves_previous_version(spark, store):
    previous_df = store.write("table", pairs(spark, [(1, "old")]))
    with pytest.raises(PySparkException):
        store.write(
            "table",
            previous_df.withColumn("value", raise_error("stopped").cast("string")),
        )
    assert store.read("table").collect() == [(1, "old")]
    assert store.write("table", pairs(spark, [(2, "new")])).collect() == [(2, "new")]
    assert previous_df.collect() == [(1, "old")]


@pytest.mark.parametrize("n_base_rows", [3, 5000], ids=["small base", "large base"])
def test_upserts_survive_compaction(spark, store, monkeypatch, n_base_rows):
    monkeypatch.setattr(store_module, "MAX_UPSERTS", 2)
    stored_table = store.table("table", ["key"])
    expected = {}
    for updates in [
        dict.fromkeys(range(n_base_rows), "base"),
        *({0: f"step {n}", -n: None} for n in range(1, 5)),
    ]:
        stored_table.upsert(pairs(spark, updates.items()))
        expected |= updates
    assert sorted(store.read("table").collect()) == sorted(expected.items())
    assert stored_table.read(matching=spark.range(1).toDF("key")).collect() == [
        (0, "step 4")
    ]
    assert len(get_latest_version(stored_table.folder).info["builds_on"]) <= 2


def test_scratch_tables_are_written_to_checkpoint_dir_and_cleaned_up(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(str(root) in path for path in materialize(spark.range(3)).inputFiles())
    paths_before = set(root.iterdir())
    with ScratchArea(spark) as scratch:
        assert scratch.materialize(spark.range(3)).count() == 3
    assert set(root.iterdir()) == paths_before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,1024]"])
def test_checkpoint_dir_is_required_on_a_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_upserting_same_batch_twice_writes_no_new_version(spark, store):
    batch_df = table(spark, "ratings", [(1, 1, 7, 5.0), (2, 2, 7, 3.0)])
    upsert_ratings(batch_df, store, [update_book_figures])
    versions = [
        get_latest_version(store.folder / name)
        for name in (CURRENT_RATINGS_TABLE, "book_figures")
    ]
    upsert_ratings(batch_df, store, [update_book_figures])
    assert versions == [
        get_latest_version(store.folder / name)
        for name in (CURRENT_RATINGS_TABLE, "book_figures")
    ]


def test_interrupted_upsert_does_not_affect_next_upsert(spark, store):
    def raise_interrupted(update):
        raise InterruptedError

    upsert_ratings(
        table(spark, "ratings", [(1, 1, 7, 4.1), (2, 2, 7, 3.0)]),
        store,
        [update_book_figures],
    )
    with pytest.raises(InterruptedError):
        upsert_ratings(
            table(spark, "ratings", [(3, 3, 7, 5.0), (4, 3, 8, 5.0)]),
            store,
            [update_book_figures, raise_interrupted],
        )
    assert store.read(CURRENT_RATINGS_TABLE).count() == 2
    upsert_ratings(
        table(spark, "ratings", [(5, 1, 7, 3.0), (0, 2, 7, 1.0)]),
        store,
        [update_book_figures],
    )
    book_stats_df = store.read("book_figures").select(
        "book_id", "n_ratings", "mean_rating", "rating_std"
    )
    assert book_stats_df.collect() == [(7, 2, 3.0, 0.0)]


@pytest.mark.parametrize("query", [ratings_upsert, popularity_refresh])
def test_rerun_reports_same_changes(spark, small_dir, store, query):
    for _ in range(2):
        assert_same_rows(
            query(spark, small_dir, store.folder.path),
            run_sql(SQL_EQUIVALENTS[query], small_dir),
        )
