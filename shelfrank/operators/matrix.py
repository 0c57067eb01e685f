"""Ratings as a sparse user-book matrix in coordinate format, with one row per stored entry."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import avg, col, count, lit

from shelfrank.functions.numeric import density
from shelfrank.operators.activity import ENTITIES, rating_counts
from shelfrank.operators.ordering import with_range_partitioned_totals
from shelfrank.sources.scratch import materialize

logger = logging.getLogger(__name__)


class IndexedMatrix(NamedTuple):
    """Matrix entries with contiguous ``user_idx`` and ``book_idx``, plus the two id-to-index lookup tables."""

    cells: DataFrame
    user_index: DataFrame
    book_index: DataFrame

    def shape(self) -> DataFrame:
        """Return a single row with the matrix dimensions and density."""
        return compute_matrix_shape(self.cells, self.user_index, self.book_index)


def index_ratings(ratings: DataFrame) -> IndexedMatrix:
    """Assign zero-based indices to users and books in ascending id order, and join them to the ratings."""
    ids = rating_counts(ratings).drop("n_ratings")
    indexed_ids = materialize(
        with_range_partitioned_totals(ids, ["entity"], ["id"], {"position": lit(1)})
    )
    user_index, book_index = (
        indexed_ids.filter(col("entity") == entity).selectExpr(
            f"id as {entity}_id", f"position - 1 as {entity}_idx"
        )
        for entity in ENTITIES
    )
    cells = ratings.join(user_index, "user_id").join(book_index, "book_id")
    return IndexedMatrix(
        cells.select("user_id", "book_id", "user_idx", "book_idx", "rating"),
        user_index,
        book_index,
    )


def compute_matrix_shape(
    cells: DataFrame, rows: DataFrame | int, columns: DataFrame | int
) -> DataFrame:
    """Return a sparse matrix's dimensions and density as a single row. Each axis is a DataFrame or a count."""

    def get_axis_size(axis: DataFrame | int) -> Column:
        return (
            lit(axis).cast("long")
            if isinstance(axis, int)
            else axis.agg(count("*")).scalar()
        )

    return (
        cells.agg(count("*").alias("n_cells"))
        .select(
            get_axis_size(rows).alias("n_rows"),
            get_axis_size(columns).alias("n_columns"),
            "n_cells",
        )
        .withColumn("filled_pct", 100 * density("n_cells", "n_rows", "n_columns"))
    )


def log_matrix_shape(name: str, shape: DataFrame) -> Row:
    """Log the result of ``compute_matrix_shape`` and return its row."""
    row = shape.first()
    logger.info(
        "%s: %d x %d, %.2f%% filled",
        name,
        row.n_rows,
        row.n_columns,
        row.filled_pct or 0.0,
    )
    return row


def centre_ratings(ratings: DataFrame) -> DataFrame:
    """Subtract the global mean from each rating. Missing entries stay missing and do not affect the mean."""
    with_mean = ratings.withColumn("global_mean", ratings.agg(avg("rating")).scalar())
    centred = col("rating") - col("global_mean")
    return with_mean.select(
        "user_id", "book_id", "global_mean", centred.alias("centred")
    )
