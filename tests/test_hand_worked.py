"""Query tests on tables small enough to compute the expected results by hand. All rows are synthetic."""

from math import log, log2, sqrt

import pytest

from shelfrank.queries import exploration
from tests.building import write_tables


def with_seq(ratings, first_seq: int = 0) -> list[tuple]:
    return [(seq, *rating) for seq, rating in enumerate(ratings, first_seq)]


def with_test_rating(train: list[tuple]) -> list[tuple]:
    """Append one test rating per user so that the train split equals `train`. Assumes 1 to 4 train ratings per user."""
    return with_seq(
        train + [(user, 99, 5.0) for user in sorted({user for user, _, _ in train})]
    )


def assert_rows(result, expected: list[tuple]) -> None:
    assert sorted(map(tuple, result.collect())) == [
        pytest.approx(row) for row in expected
    ]


@pytest.fixture
def five_books(tmp_path) -> str:
    """Five books with 1, 2, 3, 6 and 8 ratings, from eight users with 5, 4, 3, 2, 2, 2, 1 and 1 ratings."""
    return write_tables(
        tmp_path,
        ratings=with_seq(
            (user, book, 3.0) for book in (1, 2, 3, 6, 8) for user in range(book)
        ),
    )


def test_long_tail(spark, five_books):
    # The quartiles are 2 and 6. The 10th and 90th percentiles are 1.4 and 7.2, which are rounded down in the output.
    expected = [
        (10, 90, 1, 3, 7, 1, 2, 1, 1, 20.0, 5.0),
        (25, 75, 2, 3, 6, 2, 1, 1, 1, 20.0, 5.0),
    ]
    assert_rows(exploration.long_tail(spark, five_books), expected)


def test_sparsity_and_cold_start(spark, five_books):
    user_stats = (2, 2, 1, 2, 25.0)
    book_stats = (3, 4, 1, 1, 20.0)
    most_rated_stats = (1, 8, 40.0)
    expected = [
        (bias_pct, *user_stats, *book_stats, *most_rated_stats, 1 - 20 / (8 * 5))
        for bias_pct in (90, 95)
    ]
    assert_rows(exploration.sparsity_cold_start(spark, five_books), expected)
