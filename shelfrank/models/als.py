"""Matrix factorization by alternating least squares (ALS), fitted on observed ratings only."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, expr, stddev_pop

from shelfrank.concurrency import run_concurrently
from shelfrank.functions.numeric import NEUTRAL_RATING, clip_rating
from shelfrank.models.factors import VECTOR_DDL, FactorModel
from shelfrank.operators.least_squares import RidgeProblems
from shelfrank.sources.literals import create_literal_df
from shelfrank.sources.scratch import ScratchArea, materialize


@dataclass(frozen=True)
class ObservedFactorModel(FactorModel):
    """ALS factor model. Unlike the SVD model, it does not treat missing ratings as average ratings."""

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        n_factors: int = 50,
        regularization: float = 0.1,
        iterations: int = 6,
        seed: int = 42,
    ) -> "ObservedFactorModel":
        """Initialize book vectors randomly, then alternately solve for users and books ``iterations`` times.

        ``regularization`` is scaled by the standard deviation of the ratings, so it never dominates their signal.
        """
        if iterations < 1 or regularization <= 0:
            raise ValueError("iterations and regularization must be positive")
        spark = train.sparkSession
        n_ratings, mean, stddev = train.agg(
            count("*"), avg("rating"), stddev_pop("rating")
        ).first()
        if n_ratings == 0:
            return cls(
                create_literal_df(spark, [], VECTOR_DDL), n_factors, NEUTRAL_RATING
            )
        penalty = regularization * (stddev if stddev > 1e-6 else 1.0)
        with ScratchArea(spark) as scratch:
            user_problems, book_problems = run_concurrently(
                spark,
                lambda: RidgeProblems.build(train, "user_id", "book_id", scratch),
                lambda: RidgeProblems.build(train, "book_id", "user_id", scratch),
            )
            book_factors = (
                train.selectExpr("book_id as id")
                .distinct()
                .withColumn("vector", _random_vector(n_factors, seed))
            )
            previous_factors = []
            for _ in range(iterations):
                user_factors = user_problems.solve(book_factors, penalty)
                scratch.release(*previous_factors)
                book_factors = book_problems.solve(user_factors, penalty)
                previous_factors = [user_factors, book_factors]
            vectors = user_factors.selectExpr("'user' as entity", "*").union(
                book_factors.selectExpr("'book'", "*")
            )
            return cls(materialize(vectors), n_factors, mean)

    def to_rating(self, dot_product: Column) -> Column:
        """Clip the dot product to the rating scale."""
        return clip_rating(dot_product)


def _random_vector(n_factors: int, seed: int) -> Column:
    """Build a pseudorandom vector with roughly unit norm that is deterministic for each id.

    Components are positive so that the initial factors already capture the mean rating.
    """
    uniform = f"abs(xxhash64(id, factor, {seed:d}) / pow(2, 63))"
    return expr(
        f"transform(sequence(1, {n_factors:d}), factor -> {uniform} * sqrt(3 / {n_factors:d}))"
    )
