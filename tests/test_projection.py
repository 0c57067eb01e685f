"""User ratings are projected onto the book vectors within tiles."""

import numpy as np
import pytest

from shelfrank import limits
from shelfrank.models import SvdModel, svd
from shelfrank.models.factors import VECTOR_DDL
from shelfrank.sources.literals import create_literal_df
from tests.building import settings
from tests.test_blocks import RATINGS, train_ratings
from tests.traffic import get_executed_plan, record_calls


@pytest.mark.parametrize("tile_cells", [9, 1_000])
def test_fold_in_does_not_join_vectors_to_ratings(spark, monkeypatch, tile_cells):
    materialize_calls = record_calls(monkeypatch, svd, "materialize")
    book_factors = np.random.default_rng(0).normal(size=(10, 3))
    vectors = create_literal_df(
        spark, [("book", i, vec) for i, vec in enumerate(book_factors)], VECTOR_DDL
    )
    with settings(spark, {limits.TILE_CELLS.setting: tile_cells}):
        model = SvdModel(vectors, 3, 3.0, spark.range(0)).fold_in(train_ratings(spark))
    assert "Join" not in get_executed_plan(materialize_calls[0][0])
    centred_ratings = np.where(RATINGS > 0, RATINGS - 3.0, 0)[:, :10]
    user_ids, user_factors = zip(*sorted(model.side("user").collect()))
    assert list(user_ids) == np.flatnonzero(centred_ratings.any(axis=1)).tolist()
    np.testing.assert_allclose(
        user_factors, (centred_ratings @ book_factors)[list(user_ids)], atol=1e-12
    )
