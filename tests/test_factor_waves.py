"""Factor models score pairs in waves to limit the vectors on disk at any one time. The vectors are synthetic."""

import numpy as np
import pytest

from shelfrank import limits
from shelfrank.models import SvdModel
from shelfrank.models.factors import VECTOR_DDL
from shelfrank.sources.literals import create_literal_df
from tests.building import settings
from tests.traffic import get_executed_plan

USERS, BOOKS = np.random.default_rng(0).normal(size=(2, 6, 3))
KNOWN_ID_RATINGS = [(user, book, 4.0) for user in range(6) for book in range(6)] + [
    (2, 2, 4.0)
]
UNKNOWN_ID_RATINGS = [(None, 1, 4.0), (1, None, 4.0), (9, 1, 4.0), (1, 9, 4.0)]
THREE_WAVES = {limits.TILE_CELLS.setting: 25}


def expected_predictions(n_factors: int) -> np.ndarray:
    dot_products = [
        USERS[user, :n_factors] @ BOOKS[book, :n_factors]
        for user, book, _ in KNOWN_ID_RATINGS
    ]
    return np.clip(np.array(dot_products + [0.0] * len(UNKNOWN_ID_RATINGS)) + 3.5, 1, 5)


def test_waves_preserve_duplicate_and_unknown_pairs_and_materialize_predictions(spark):
    rows = [
        (entity, i, vec)
        for entity, matrix in (("user", USERS), ("book", BOOKS))
        for i, vec in enumerate(matrix)
    ]
    model = SvdModel(create_literal_df(spark, rows, VECTOR_DDL), 3, 3.5, spark.range(0))
    indexed_pairs = [
        (i, *pair) for i, pair in enumerate(KNOWN_ID_RATINGS + UNKNOWN_ID_RATINGS)
    ]
    pairs = create_literal_df(
        spark, indexed_pairs, "n int, user_id int, book_id int, rating double"
    )
    with settings(spark, THREE_WAVES):
        predictions = model.predict(pairs)
        errors = model.sweep_factors(pairs, (0, 2))
    assert "Join" not in get_executed_plan(predictions) + get_executed_plan(errors)
    actual = sorted(predictions.collect())
    assert [row[:5] for row in actual] == [
        (*pair, pair[0] < len(KNOWN_ID_RATINGS)) for pair in indexed_pairs
    ]
    assert [row.prediction for row in actual] == pytest.approx(expected_predictions(3))
    rmse = {n: np.sqrt(np.mean((expected_predictions(n) - 4) ** 2)) for n in (0, 2)}
    assert list(map(tuple, errors.collect())) == [
        (n, len(indexed_pairs), pytest.approx(rmse[n])) for n in (0, 2)
    ]
