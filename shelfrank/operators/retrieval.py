"""Retrieve recommendations from precomputed user and book vectors."""

from pyspark.sql import DataFrame

from shelfrank.functions.numeric import denormalize_rating
from shelfrank.operators.nearest import (
    TopKSearch,
    as_recommendations,
    to_valid_unit_vectors,
)
from shelfrank.operators.nearest_approx import ApproxSearchParams, search_approximately
from shelfrank.sources.scratch import materialize


def retrieve_books(
    users: DataFrame,
    books: DataFrame,
    n_dims: int = 64,
    top_n: int = 10,
    approximate: bool = False,
    search_params: ApproxSearchParams = ApproxSearchParams(),
) -> DataFrame:
    """Return each user's top books by cosine ``score``, with the corresponding star rating as ``prediction``.

    Both inputs have ``id`` and ``vector`` columns. Zero vectors and vectors without exactly ``n_dims``
    finite elements cannot be normalized and are dropped.
    """
    search = TopKSearch(n_dims, top_n)
    users, books = (
        materialize(to_valid_unit_vectors(vectors, n_dims))
        for vectors in (users, books)
    )
    matches = (
        search_approximately(search, users, books, effort=search_params)
        if approximate
        else search.run(users, books)
    )
    return as_recommendations(matches).withColumn(
        "prediction", denormalize_rating("score")
    )
