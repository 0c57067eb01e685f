"""Numeric column expressions shared by operators that must compute consistent results."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    log2,
    stddev_samp,
    try_divide,
    when,
)

# The star rating scale, and the minimum rating that counts as a like.
MIN_RATING = 1.0
MAX_RATING = 5.0
NEUTRAL_RATING = 3.0
LIKED_RATING = 4.0

# Scores are compared at eight decimal places, because distributed sums differ in their last bits.
SCORE_SCALE = 1e8

# Relative tolerance below which differences are treated as floating-point error.
ROUNDING_TOLERANCE = 1e-13


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def settled(score: Column | str) -> Column:
    """Round a score to the precision used for ranking. Much cheaper than Spark's decimal ``round``."""
    return floor(as_column(score) * SCORE_SCALE + 0.5) / SCORE_SCALE


def order_by_score_desc(
    score: Column | str, *tie_breakers: Column | str
) -> list[Column]:
    """Return sort keys that order by rounded score descending, then by the tie breakers."""
    return [settled(score).desc(), *map(as_column, tie_breakers)]


def round_half_even(value: Column | str, places: int) -> Column:
    """Apply banker's rounding, detecting ties despite floating-point error from summation."""
    return bround(F.round(value, 12), places)


def safe_divide(
    numerator: Column | str, denominator: Column | str, fill: float = 0.0
) -> Column:
    """Return the quotient, or ``fill`` where the denominator is 0. Nulls propagate."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    divides_by_zero = (denominator == 0) & numerator.isNotNull()
    return when(divides_by_zero, fill).otherwise(try_divide(numerator, denominator))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(as_column(part) * 100.0, total)


def density(
    n_cells: Column | str, n_rows: Column | str, n_columns: Column | str
) -> Column:
    """Return the fraction of matrix cells that are filled, or null for an empty matrix.

    The matrix size is computed as a double because it may overflow a 64-bit integer.
    """
    return try_divide(n_cells, as_column(n_rows).cast("double") * as_column(n_columns))


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.abs(value) < float("inf")


def sample_std(value: Column | str) -> Column:
    """Aggregate to the sample standard deviation, returning 0 for a single value."""
    return coalesce(stddev_samp(value), lit(0.0))


def clip_rating(value: Column | str) -> Column:
    """Clip a non-null value to the rating scale."""
    return greatest(lit(MIN_RATING), least(lit(MAX_RATING), value))


def normalize_rating(rating: Column | str) -> Column:
    """Rescale a rating to [0, 1]."""
    return (as_column(rating) - MIN_RATING) / (MAX_RATING - MIN_RATING)


def denormalize_rating(score: Column | str) -> Column:
    """Rescale a score in [0, 1] to the rating scale, clipping out-of-range values."""
    return clip_rating(as_column(score) * (MAX_RATING - MIN_RATING) + MIN_RATING)


def rank_discount(rank: Column | str) -> Column:
    """Return the logarithmic DCG discount for a rank, which is 1 at rank 1."""
    return 1.0 / log2(as_column(rank) + 1)
