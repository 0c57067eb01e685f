"""Latent factor models, which score a user-book pair by the dot product of their vectors."""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from shelfrank import limits
from shelfrank.functions.numeric import settled
from shelfrank.functions.vectors import dot
from shelfrank.models.base import FittedModel, resolve_target_users
from shelfrank.operators.nearest import (
    TopKSearch,
    as_recommendations,
    as_similar_books,
    to_valid_unit_vectors,
)
from shelfrank.operators.nearest_approx import ApproxSearchParams, search_approximately
from shelfrank.operators.partitioning import materialize_in_waves, n_pieces, assign_wave
from shelfrank.sources.scratch import ScratchArea, materialize

VECTOR_DDL = "entity string, id long, vector array<double>"

# Book vectors with a smaller norm have no meaningful direction.
MIN_VECTOR_NORM = 5e-7

# Target number of vector elements per wave (batch of pairs), as a multiple of ``limits.TILE_CELLS``. Every wave
# reshuffles the book vectors, so the wave count is capped and waves grow larger beyond that.
WAVE_TILES, MAX_WAVES = 2, 8


@dataclass(frozen=True)
class FactorModel(FittedModel, ABC):
    """Base factor model. ``vectors`` has one row per ``entity`` ('user' or 'book') and ``id`` seen in training.

    If ``approximate`` is set, the model uses approximate nearest neighbour search with the parameters in ``effort``
    instead of scoring every book.
    """

    LOOKUP_KEYS = {"vectors": ("entity", "id")}

    vectors: DataFrame
    n_factors: int
    default_rating: float
    approximate: bool = field(default=False, kw_only=True)
    effort: ApproxSearchParams = field(default=ApproxSearchParams(), kw_only=True)

    @abstractmethod
    def to_rating(self, dot_product: Column) -> Column:
        """Convert a dot product to a predicted rating."""

    def to_score(self, dot_product: Column) -> Column:
        """Convert a dot product to the output score. Ranking uses the dot product, clipped to ``ranked_range``."""
        return dot_product

    def ranked_range(self) -> tuple[float, float]:
        """Return the dot product range used for ranking. Books beyond either bound tie and sort by ascending id."""
        return -math.inf, math.inf

    def side(self, entity: str, ids: DataFrame | None = None) -> DataFrame:
        """Return ``id`` and ``vector`` for all users or all books, optionally filtered by single-column ``ids``."""
        vectors = (
            self.vectors if ids is None else self.rows_for("vectors", ids.toDF("id"))
        )
        return vectors.filter(col("entity") == entity).select("id", "vector")

    def look_up(self, ids: DataFrame) -> DataFrame:
        """Look up each ``entity`` and ``id``, returning a ``known`` flag and the ``vector`` (null if unknown)."""
        joined = ids.join(
            self.rows_for("vectors", ids.select("entity", "id")),
            ["entity", "id"],
            "left",
        )
        return joined.select(
            "entity", "id", col("vector").isNotNull().alias("known"), "vector"
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``known`` (both user and book have vectors) and ``prediction`` (the default rating if not known)."""
        prediction = self._prediction(self.n_factors).alias("prediction")
        return self._from_vectors(pairs, *pairs.columns, "known", prediction)

    def recommend(
        self,
        history: DataFrame,
        users: DataFrame | None = None,
        top_n: int = 20,
        exclude_seen: bool = True,
    ) -> DataFrame:
        """Return the books with the highest dot product for each target user known to the model."""
        user_vectors = self.side("user", resolve_target_users(history, users))
        seen = (
            history.selectExpr("user_id as id", "book_id as match_id")
            if exclude_seen
            else None
        )
        search = TopKSearch(self.n_factors, top_n, score_range=self.ranked_range())
        matches = self._find(search, user_vectors, self.side("book"), seen)
        return as_recommendations(matches).withColumn(
            "score", self.to_score(settled("score"))
        )

    def similar_books(self, top_n: int = 10) -> DataFrame:
        """Return each book's nearest neighbours by cosine similarity, excluding the book itself."""
        book_vectors = materialize(
            to_valid_unit_vectors(self.side("book"), self.n_factors, MIN_VECTOR_NORM)
        )
        matches = self._find(
            TopKSearch(self.n_factors, top_n, skip_self=True),
            book_vectors,
            book_vectors,
        )
        return as_similar_books(matches.withColumn("score", settled("score")))

    def _find(
        self,
        search: TopKSearch,
        queries: DataFrame,
        items: DataFrame,
        seen: DataFrame | None = None,
    ) -> DataFrame:
        if self.approximate:
            return search_approximately(
                search, queries, items, seen, ApproxSearchParams(*self.effort)
            )
        return search.run(queries, items, seen)

    def _from_vectors(self, pairs: DataFrame, *columns: Column | str) -> DataFrame:
        """Select narrow ``columns`` for each pair, which may reference ``user_vector``, ``book_vector`` and ``known``.

        Each pair carries its user vector through the join with books, so large inputs are split into waves by user.
        """
        user_vectors = self.side("user")
        book_vectors = self.side("book")
        n_elements = 0 if pairs.isStreaming else pairs.count() * self.n_factors
        n_waves = min(
            MAX_WAVES, n_pieces(n_elements, WAVE_TILES * limits.TILE_CELLS.of(pairs))
        )
        if n_waves == 1:
            return _join_vectors(pairs, user_vectors, book_vectors).select(*columns)

        def process_wave(wave_index: int) -> DataFrame:
            wave_pairs = materialized_pairs.filter(
                assign_wave("user_id", n_waves) == wave_index
            )
            return _join_vectors(
                wave_pairs,
                user_vectors.filter(assign_wave("id", n_waves) == wave_index),
                book_vectors,
            ).select(*columns)

        with ScratchArea(pairs.sparkSession) as scratch:
            materialized_pairs = scratch.materialize(pairs)
            return materialize_in_waves(n_waves, process_wave)

    def _prediction(self, n_factors: int) -> Column:
        dot_product = dot("user_vector", "book_vector", n_factors)
        return when(col("known"), self.to_rating(dot_product)).otherwise(
            self.default_rating
        )


def _join_vectors(
    pairs: DataFrame, user_vectors: DataFrame, book_vectors: DataFrame
) -> DataFrame:
    for entity, vectors in (("user", user_vectors), ("book", book_vectors)):
        pairs = pairs.join(
            vectors.toDF(f"{entity}_id", f"{entity}_vector"), f"{entity}_id", "left"
        )
    return pairs.withColumn(
        "known", col("user_vector").isNotNull() & col("book_vector").isNotNull()
    )
