"""Tests for the outputs and resume behaviour of the end-to-end jobs."""

from dataclasses import replace
from pathlib import Path

import pytest
from shelfrank.models import SvdModel
from shelfrank.operators.splitting import create_holdout
from shelfrank.plans.training import load_model
from shelfrank.queries.preparation import prepare_train_test
from shelfrank.sources.store import NotStoredError, Store


def commits(store: Store) -> set[str]:
    root = Path(store.folder.path)
    return {str(marker.relative_to(root)) for marker in root.rglob("_commit.json")}


def test_loading_unfitted_model_raises_clear_error(store):
    with pytest.raises(NotStoredError, match="No fitted SvdModel"):
        load_model(store, "svd")


def test_rerunning_preparation_overwrites_outputs(spark, small_dir, awkward_dir, store):
    prepare_train_test(spark, small_dir, store.folder.path)
    train_stats = (
        prepare_train_test(spark, awkward_dir, store.folder.path)
        .filter("split = 'train'")
        .first()
    )
    row_counts = [
        store.read(name).count()
        for name in ("train_matrix", "user_index", "book_index")
    ]
    assert row_counts == [
        train_stats.n_ratings,
        train_stats.n_users,
        train_stats.n_books,
    ]
