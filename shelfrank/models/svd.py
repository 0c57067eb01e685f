"""Truncated singular value decomposition of the mean-centred rating matrix A, with missing entries treated as 0."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
)

from shelfrank.functions.numeric import (
    MAX_RATING,
    MIN_RATING,
    NEUTRAL_RATING,
    clip_rating,
)
from shelfrank.models.factors import VECTOR_DDL, FactorModel
from shelfrank.operators.evaluation import rmse
from shelfrank.operators.projection import project_users
from shelfrank.operators.shards import ShardedRatings, get_min_shard_count
from shelfrank.operators.subspace import Ritz, SubspaceIteration
from shelfrank.sources.literals import create_literal_df
from shelfrank.sources.scratch import ScratchArea, materialize

SPECTRUM_DDL = "component int, singular_value double, cumulative_ratio double"

# Oversample the basis relative to the target rank. Extra columns are cheaper than extra passes.
OVERSAMPLING = 2.5
MIN_EXTRA_COLUMNS = 10


@dataclass(frozen=True)
class SvdModel(FactorModel):
    """Truncated SVD model. Book vectors form V, which has orthonormal columns, and user vectors are the rows of AV.

    ``default_rating`` is the training mean. ``spectrum`` holds each component's singular value and the
    cumulative explained variance ratio. ``rank_on`` selects whether recommendations are ordered by the raw
    'estimate' or by the 'clipped' rating reported as their score.
    """

    spectrum: DataFrame
    rank_on: str = "estimate"

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        n_factors: int = 50,
        tolerance: float = 2e-4,
        max_passes: int = 100,
        seed: int = 42,
    ) -> "SvdModel":
        """Iterate until the estimated relative error of the squared singular values is within ``tolerance``."""
        spark = train.sparkSession
        stats = _MatrixFigures.of(train)
        if stats.n_cells == 0:
            return cls(
                create_literal_df(spark, [], VECTOR_DDL),
                0,
                NEUTRAL_RATING,
                create_literal_df(spark, [], SPECTRUM_DDL),
            )
        k = min(n_factors, stats.n_users, stats.n_books)
        basis_size = min(
            stats.n_books, max(math.ceil(OVERSAMPLING * k), k + MIN_EXTRA_COLUMNS)
        )
        centred = train.select(
            "user_id", "book_id", (col("rating") - stats.mean).alias("value")
        )
        with ScratchArea(spark) as scratch:
            shards = ShardedRatings.build(
                centred,
                stats.n_cells,
                get_min_shard_count(centred, stats.n_cells),
                scratch,
            )
            iteration = SubspaceIteration(shards, scratch, basis_size, seed)
            ritz = iteration.converge(k, tolerance, max_passes)
            vectors = materialize(
                iteration.vectors(k).withColumnRenamed("kind", "entity")
            )
        return cls(
            vectors,
            k,
            stats.mean,
            create_literal_df(
                spark, _build_spectrum_rows(ritz, stats, k), SPECTRUM_DDL
            ),
        )

    def to_rating(self, product: Column) -> Column:
        """Add the training mean to the dot product and clip it to the rating range."""
        return clip_rating(product + self.default_rating)

    def to_score(self, product: Column) -> Column:
        """Use the predicted rating as the recommendation score."""
        return self.to_rating(product)

    def ranked_range(self) -> tuple[float, float]:
        """Return the dot product bounds for ranking: the full range, or the centred rating range if 'clipped'."""
        if self.rank_on not in ("estimate", "clipped"):
            raise ValueError(
                f"rank_on must be 'estimate' or 'clipped', not '{self.rank_on}'"
            )
        if self.rank_on == "estimate":
            return super().ranked_range()
        return MIN_RATING - self.default_rating, MAX_RATING - self.default_rating

    def fold_in(self, history: DataFrame) -> "SvdModel":
        """Return a model with the users in ``history``, known or new, projected onto the existing book vectors.

        Nothing is refitted. A user gets no vector if they rated no known books, or rated them all at exactly the mean.
        """
        deviations = history.select(
            "user_id", "book_id", (col("rating") - self.default_rating).alias("value")
        )
        projections = project_users(
            deviations.filter("value <> 0"), self.side("book"), self.n_factors
        )
        user_vectors = projections.select(lit("user"), "*")
        return self.with_options(
            vectors=materialize(
                self.vectors.filter("entity = 'book'").union(user_vectors)
            )
        )

    def sweep_factors(
        self, test: DataFrame, sizes: Iterable[int] = (0, 5, 10, 20, 50)
    ) -> DataFrame:
        """Compute the test ``rmse`` for each ``n_factors`` in ``sizes``. A lower-rank SVD is a prefix of this one."""
        sizes = sorted({min(size, self.n_factors) for size in sizes})
        predictions = self._from_vectors(
            test, "rating", *(self._prediction(n).alias(f"with_{n}") for n in sizes)
        )
        errors = (
            struct(
                lit(n).alias("n_factors"),
                count("*").alias("n_test"),
                rmse(f"with_{n}").alias("rmse"),
            )
            for n in sizes
        )
        return predictions.agg(array(*errors).alias("errors")).select(inline("errors"))


class _MatrixFigures(NamedTuple):
    """Statistics of A: its size, the mean used for centring, and the sum of its column variances."""

    n_cells: int
    n_users: int
    n_books: int
    mean: float
    total_variance: float

    @classmethod
    def of(cls, train: DataFrame) -> "_MatrixFigures":
        n_cells, n_users, mean, min_rating, max_rating = train.agg(
            count("*"),
            count_distinct("user_id"),
            avg("rating"),
            F.min("rating"),
            F.max("rating"),
        ).first()
        if n_cells == 0:
            return cls(0, 0, 0, NEUTRAL_RATING, 0.0)
        # Constant ratings must centre to exactly 0, but their computed mean may have floating-point error.
        mean = min_rating if min_rating == max_rating else mean
        centred = col("rating") - mean
        variance = F.sum(centred * centred) / n_users - F.pow(
            F.sum(centred) / n_users, 2
        )
        book_variances = train.groupBy("book_id").agg(variance.alias("variance"))
        n_books, total_variance = book_variances.agg(
            count("*"), F.sum("variance")
        ).first()
        return cls(n_cells, n_users, n_books, mean, total_variance)


def _build_spectrum_rows(ritz: Ritz, stats: _MatrixFigures, k: int) -> list[tuple]:
    variances = (
        ritz.values / stats.n_users - (ritz.user_sums / stats.n_users) ** 2
    ).clip(min=0)
    has_variance = stats.total_variance > 1e-12
    return [
        (
            index + 1,
            math.sqrt(ritz.values[index]),
            explained / stats.total_variance if has_variance else None,
        )
        for index, explained in enumerate(np.cumsum(variances[:k]))
    ]
