"""Item-based collaborative filtering: predict a rating from the most similar books that the user has rated."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, size, struct

from shelfrank import limits
from shelfrank.models.base import FittedModel
from shelfrank.operators.blocks import BookBlocks
from shelfrank.operators.cleaning import PAIR_KEYS
from shelfrank.operators.corating import (
    SimilarityRows,
    explode_similarity_rows,
    compute_book_scales,
    nearest_books,
    scale_ratings,
    compute_similarity_rows,
)
from shelfrank.operators.corating_approx import approximate_nearest_books
from shelfrank.operators.evaluation import rmse
from shelfrank.operators.exact_lists import compute_exact_recommendations
from shelfrank.operators.neighbourhoods import (
    aggregate_nearest_rated,
    sum_similarities,
    weighted_rating,
)
from shelfrank.operators.pair_listing import compute_similarity_pairs
from shelfrank.operators.partitioning import n_pieces
from shelfrank.operators.splitting import filter_by_users
from shelfrank.operators.votes import VotingRule, aggregate_votes
from shelfrank.sources.scratch import materialize


@dataclass(frozen=True)
class ItemBasedModel(FittedModel):
    """Item-item model that stores the similarity of every co-rated book pair, in the ``corating`` layout."""

    scales: DataFrame
    similarities: DataFrame
    max_entries: float
    n_parts: int
    metric: str
    n_neighbours: int
    blocks: BookBlocks | None = field(
        default=None, kw_only=True, compare=False, repr=False
    )

    @classmethod
    def fit(
        cls, train: DataFrame, metric: str = "cosine", n_neighbours: int = 10
    ) -> "ItemBasedModel":
        """Fit the model using 'cosine' or 'pearson' similarity."""
        scales, n_parts = _compute_catalogue_stats(train, metric)
        scaled_ratings = scale_ratings(train, scales)
        matrix = compute_similarity_rows(
            scaled_ratings, scaled_ratings, scales, n_parts
        )
        return cls(
            scales,
            matrix.rows,
            matrix.max_entries,
            n_parts,
            metric,
            n_neighbours,
            blocks=matrix.blocks,
        )

    def n_pairs(self) -> int:
        """Return the number of co-rated book pairs, excluding self-pairs."""
        n_entries = self.similarities.agg(F.sum(size("other_ids"))).first()[0] or 0
        return (n_entries - self.scales.count()) // 2

    def predict(self, pairs: DataFrame, history: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to distinct user-book pairs, defaulting to 0 where none is available."""
        prediction = weighted_rating(self.n_neighbours).alias("prediction")
        predictions = self._over_neighbours(
            pairs, history, self.n_neighbours, prediction
        )
        return pairs.join(predictions, PAIR_KEYS, "left").fillna(0.0, "prediction")

    def sweep_neighbours(
        self, test: DataFrame, history: DataFrame, ks: Sequence[int] = (5, 10, 20, 50)
    ) -> DataFrame:
        """Compute the RMSE for each neighbourhood size in one pass, over the test ratings that have a prediction."""
        prediction_cols = (weighted_rating(k).alias(f"with_{k}") for k in ks)
        predictions = self._over_neighbours(test, history, max(ks), *prediction_cols)
        errors = (
            struct(
                lit(k).alias("k"),
                count("*").alias("n_test"),
                count(f"with_{k}").alias("n_predicted"),
                rmse(f"with_{k}").alias("rmse"),
            )
            for k in ks
        )
        return (
            test.join(predictions, PAIR_KEYS, "left")
            .agg(array(*errors).alias("errors"))
            .select(inline("errors"))
        )

    def similarity_to_history(self, pairs: DataFrame, history: DataFrame) -> DataFrame:
        """Return the ``similarity_sum`` over the user's history for distinct pairs with a known user and book."""
        return sum_similarities(
            self._known(pairs), self._known(history), self._stored, self.scales
        )

    def recommend(
        self,
        history: DataFrame,
        users: DataFrame | None = None,
        top_n: int = 20,
        exclude_seen: bool = True,
    ) -> DataFrame:
        """Return exact recommendations in up to O(ratings * books). Use ``PrunedItemModel`` for large catalogues."""
        rated = self._known(filter_by_users(history, users), "rating")
        is_written = self.is_written("similarities")
        return compute_exact_recommendations(
            rated,
            self._stored,
            self.scales,
            self.n_neighbours,
            top_n,
            exclude_seen,
            is_written,
        )

    @property
    def _stored(self) -> SimilarityRows:
        return SimilarityRows(
            self.similarities, self.max_entries, self.n_parts, self.blocks
        )

    def _known(self, rows: DataFrame, *columns: str) -> DataFrame:
        return rows.join(self.scales, "book_id").select(*PAIR_KEYS, "centre", *columns)

    def _over_neighbours(
        self, pairs: DataFrame, history: DataFrame, k: int, *agg_exprs: Column
    ) -> DataFrame:
        targets = self._known(pairs)
        rated = self._known(history, "rating")
        is_non_negative = self.metric == "cosine"
        return aggregate_nearest_rated(
            targets,
            rated,
            self._stored,
            self.scales,
            k,
            *agg_exprs,
            related_only=is_non_negative,
        )


@dataclass(frozen=True)
class PrunedItemModel(FittedModel):
    """Item-item model pruned to each book's nearest neighbours, so scoring is linear in the number of ratings."""

    neighbours: DataFrame
    n_neighbours: int

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        keep: int = 50,
        metric: str = "cosine",
        n_neighbours: int = 10,
    ) -> "PrunedItemModel":
        """Fit each book's exact top ``keep`` neighbours: ``book_id``, ``rank``, ``similar_book_id``, ``similarity``."""
        scales, n_parts = _compute_catalogue_stats(train, metric)
        scaled_ratings = scale_ratings(train, scales)
        matrix = compute_similarity_rows(
            scaled_ratings, scaled_ratings, scales, n_parts, keep
        )
        return cls(
            materialize(nearest_books(explode_similarity_rows(matrix.rows), keep)),
            n_neighbours,
        )

    @classmethod
    def fit_approximately(
        cls,
        train: DataFrame,
        keep: int = 50,
        metric: str = "cosine",
        n_neighbours: int = 10,
        **effort: int,
    ) -> "PrunedItemModel":
        """Fit approximate nearest neighbours in time linear in the ratings. See ``approximate_nearest_books``."""
        return cls(
            approximate_nearest_books(
                train, *_compute_catalogue_stats(train, metric), keep, **effort
            ),
            n_neighbours,
        )

    def recommend(
        self,
        history: DataFrame,
        users: DataFrame | None = None,
        top_n: int = 20,
        exclude_seen: bool = True,
    ) -> DataFrame:
        """Recommend books, scoring each from the user's most similar rated books that have it as a neighbour."""
        history = filter_by_users(history, users)
        return aggregate_votes(
            _build_vote_aggregation(self.n_neighbours),
            history,
            self.neighbours,
            top_n,
            exclude_seen,
        )


def compute_item_similarities(train: DataFrame, metric: str = "cosine") -> DataFrame:
    """Compute ``similarity`` and ``n_common`` users once per co-rated pair, with ``book_a`` < ``book_b``."""
    return compute_similarity_pairs(
        train, materialize(compute_book_scales(train, metric))
    )


def _compute_catalogue_stats(train: DataFrame, metric: str) -> tuple[DataFrame, int]:
    scales = materialize(compute_book_scales(train, metric))
    return scales, n_pieces(scales.count(), limits.PARTITION_BOOKS.of(train))


def _build_vote_aggregation(n_neighbours: int) -> VotingRule:
    return VotingRule(
        lambda similarity, rating: (similarity * rating, similarity), n_neighbours
    )
