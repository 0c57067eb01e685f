"""Popularity baseline: recommend the highest-rated books that each user has not yet rated."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    size,
)

from shelfrank import limits
from shelfrank.functions.numeric import (
    order_by_score_desc,
    sample_std,
    normalize_rating,
)
from shelfrank.models.base import FittedModel, resolve_target_users
from shelfrank.operators.lists import LIST_COLUMNS
from shelfrank.operators.ordering import with_row_numbers, top_k, get_top_rows
from shelfrank.operators.partitioning import each_of
from shelfrank.sources.scratch import materialize


def book_figures(ratings: DataFrame) -> DataFrame:
    """Compute each book's ``n_ratings``, ``mean_rating``, ``rating_std`` and ``score`` in [0, 1]."""
    return ratings.groupBy("book_id").agg(
        count("*").alias("n_ratings"),
        avg("rating").alias("mean_rating"),
        sample_std("rating").alias("rating_std"),
        normalize_rating(avg("rating")).alias("score"),
    )


def _order_by_popularity() -> list[Column]:
    return order_by_score_desc("mean_rating", desc("n_ratings"), "book_id")


@dataclass(frozen=True)
class PopularityModel(FittedModel):
    """Ranks books by mean rating, breaking ties by rating count."""

    figures: DataFrame

    @classmethod
    def fit(cls, train: DataFrame, min_ratings: int = 1) -> "PopularityModel":
        """Compute rating statistics for books with at least ``min_ratings`` ratings."""
        return cls(book_figures(train).filter(col("n_ratings") >= min_ratings))

    def ranking(self) -> DataFrame:
        """Return the book statistics with each book's global ``rank``."""
        return with_row_numbers(self.figures, _order_by_popularity(), "rank")

    def score_catalogue(self, books: DataFrame) -> DataFrame:
        """Return the ranking plus any unranked ``books``, which get a score of 0 and a null rank."""
        return (
            self.ranking()
            .join(books.select("book_id"), "book_id", "full")
            .fillna(0, ["n_ratings", "score"])
        )

    def recommend(
        self,
        history: DataFrame,
        users: DataFrame | None = None,
        top_n: int = 20,
        exclude_seen: bool = True,
    ) -> DataFrame:
        """Recommend from a broadcast of the top books; the few users who exhaust it fall back to the full ranking."""
        depth = top_n + limits.LITERAL_VALUES.of(history)
        top_books = broadcast(
            materialize(
                get_top_rows(self.figures, _order_by_popularity(), depth, "place")
            )
        )
        seen = history if exclude_seen else history.limit(0)
        seen_ranks = (
            seen.join(top_books, "book_id")
            .groupBy("user_id")
            .agg(collect_list("place").alias("seen"))
        )
        target_users = resolve_target_users(history, users).join(
            seen_ranks, "user_id", "left"
        )
        target_users = materialize(
            target_users.withColumn(
                "seen", coalesce("seen", array().cast("array<int>"))
            )
        )

        required_depth = size("seen") + top_n
        unseen_ranks = F.slice(
            array_except(sequence(lit(1), required_depth), "seen"), 1, top_n
        )
        recs = (
            target_users.filter(required_depth <= depth)
            .select("user_id", posexplode(unseen_ranks).alias("index", "place"))
            .withColumn("rank", col("index") + 1)
            .join(top_books, "place")
            .select(*LIST_COLUMNS)
        )
        fallback_users = target_users.filter(required_depth > depth).select("user_id")
        return (
            recs
            if fallback_users.isEmpty()
            else recs.unionByName(self._beyond_head(seen, fallback_users, top_n, depth))
        )

    def _beyond_head(
        self, history: DataFrame, users: DataFrame, top_n: int, chunk_size: int
    ) -> DataFrame:
        """Recommend from the full ranking in chunks. A user with n ratings needs only the first ``n + top_n`` ranks."""
        ranking = materialize(
            self.ranking().selectExpr("book_id", "rank as place", "score")
        )
        seen = (
            history.join(users, "user_id", "left_semi")
            .join(ranking, "book_id")
            .select("user_id", "place")
        )
        offset = col("stride") * chunk_size
        candidate_ranks = (
            seen.groupBy("user_id")
            .agg((count("*") + top_n).alias("reach"))
            .withColumn("stride", each_of(ceil(col("reach") / chunk_size)))
            .repartition("user_id", "stride")
            .select(
                "user_id",
                explode(
                    sequence(offset + 1, least(offset + chunk_size, "reach"))
                ).alias("place"),
            )
        )
        unseen = candidate_ranks.join(seen, ["user_id", "place"], "left_anti")
        return (
            top_k(unseen, ["user_id"], ["place"], top_n)
            .join(ranking, "place")
            .select(*LIST_COLUMNS)
        )
