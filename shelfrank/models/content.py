"""Content-based recommender that suggests books with titles and tags similar to those a user liked."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfrank.functions.numeric import LIKED_RATING, order_by_score_desc
from shelfrank.models.base import FittedModel
from shelfrank.operators.matrix import compute_matrix_shape
from shelfrank.operators.nearest import TopKSearch, as_similar_books
from shelfrank.operators.nearest_approx import ApproxSearchParams, search_approximately
from shelfrank.operators.ordering import top_k
from shelfrank.operators.partitioning import join_lookup
from shelfrank.operators.splitting import filter_by_users
from shelfrank.operators.terms import count_terms
from shelfrank.operators.tfidf import (
    fit_vocabulary,
    to_sparse_vectors,
    compute_tfidf_weights,
)
from shelfrank.operators.votes import VotingRule, aggregate_votes
from shelfrank.sources.scratch import materialize


@dataclass(frozen=True)
class ContentModel(FittedModel):
    """TF-IDF model over all catalogue books. It needs no ratings, so it also covers unrated books.

    Recommendations use each book's precomputed ``neighbours``; see ``with_neighbours``. If ``approximate``
    is set, the model uses approximate nearest neighbour search with the parameters in ``effort``.
    """

    vocabulary: DataFrame
    weights: DataFrame
    n_books: int
    neighbours: DataFrame | None = None
    min_score: float = 0.1
    liked_rating: float = LIKED_RATING
    approximate: bool = False
    effort: ApproxSearchParams = ApproxSearchParams()

    @classmethod
    def fit(
        cls, terms: DataFrame, n_books: int, **vocabulary_options
    ) -> "ContentModel":
        """Fit on a catalogue's ``TermSplitter.split_profiles`` output. Options are passed to ``fit_vocabulary``."""
        term_counts = materialize(count_terms(terms, "book_id"))
        vocabulary = materialize(
            fit_vocabulary(term_counts, n_books, **vocabulary_options)
        )
        return cls(
            vocabulary,
            materialize(compute_tfidf_weights(term_counts, "book_id", vocabulary)),
            n_books,
        )

    def with_neighbours(self, n_neighbours: int = 20) -> "ContentModel":
        """Return a copy of the model with each book's nearest neighbours precomputed and materialized."""
        return self.with_options(
            neighbours=materialize(self.similar_books(n_neighbours))
        )

    def shape(self) -> DataFrame:
        """Return one row with the dimensions and density of the book-term matrix."""
        return compute_matrix_shape(self.weights, self.n_books, self.vocabulary)

    def similar_books(
        self,
        top_n: int = 10,
        min_similarity: float = 0.0,
        books: DataFrame | None = None,
    ) -> DataFrame:
        """Return the most similar other books with positive cosine similarity, for all books or only ``books``.

        ``books`` is any DataFrame with a ``book_id`` column; unknown ids produce no rows. Identical vectors are
        deduplicated and queried once. Since ties break on the lower id, only the first ``top_n + 1`` books with
        each vector are kept as candidates, so a large group of duplicates costs no more than a small one.
        """
        vector_cols = ["indices", "vector"]
        queries = materialize(to_sparse_vectors(self.weights, "book_id"))
        ranked = materialize(top_k(queries, vector_cols, ["id"], top_n + 1))
        candidates = ranked.drop("rank")
        distinct_queries = ranked.filter(col("rank") == 1).drop("rank")
        if books is not None:
            queries = materialize(
                queries.join(
                    books.selectExpr("book_id as id").distinct(), "id", "left_semi"
                )
            )
            distinct_queries = distinct_queries.join(
                queries.select(*vector_cols).distinct(), vector_cols, "left_semi"
            )
        idf = (
            self.vocabulary.select("term_idx", "idf")
            .toArrow()
            .sort_by("term_idx")["idf"]
            .to_numpy()
        )
        search = TopKSearch(len(idf), top_n + 1, positive_only=True)
        if self.approximate:
            matches = search_approximately(
                search,
                distinct_queries,
                candidates,
                effort=ApproxSearchParams(*self.effort),
            )
        else:
            matches = search.run(distinct_queries, candidates, units=idf)
        id_mapping = queries.join(
            distinct_queries.withColumnRenamed("id", "original"), vector_cols
        ).select("id", "original")
        expanded_matches = join_lookup(
            id_mapping, matches.withColumnRenamed("id", "original"), "original"
        ).filter((col("id") != col("match_id")) & (col("score") >= min_similarity))
        return as_similar_books(
            top_k(
                expanded_matches,
                ["id"],
                order_by_score_desc("score", "match_id"),
                top_n,
            )
        )

    def recommend(
        self,
        history: DataFrame,
        users: DataFrame | None = None,
        top_n: int = 20,
        exclude_seen: bool = True,
    ) -> DataFrame:
        """Score each candidate by its mean similarity to the user's liked books that have it as a neighbour."""
        if self.neighbours is None:
            raise ValueError(
                "This model holds only vectors; call with_neighbours before recommending"
            )
        voting_rule = VotingRule(
            lambda similarity, rating: (similarity, 1),
            None,
            self.liked_rating,
            self.min_score,
        )
        return aggregate_votes(
            voting_rule,
            filter_by_users(history, users),
            self.neighbours,
            top_n,
            exclude_seen,
        )
