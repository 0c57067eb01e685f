"""Aggregate book vectors by user without shuffling one vector per rating.

Each tile holds a block of book vectors and a block of users' ratings of those books, and yields one partial sum per
user. This avoids skew: a popular book is split across user blocks, and a long history across book blocks.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col
from pyspark.sql.pandas.types import from_arrow_schema

from shelfrank import limits
from shelfrank.functions.arrays import (
    flatten_list_array,
    lookup_sorted,
    matrix_to_list_array,
    sparse_dense_matmul,
)
from shelfrank.operators.partitioning import (
    bucket,
    by_tile,
    each_of,
    n_pieces,
    parallelism,
)

SUM_SCHEMA = pa.schema([("id", pa.int64()), ("vector", pa.list_(pa.float64()))])


def project_users(cells: DataFrame, books: DataFrame, n_dims: int) -> DataFrame:
    """Return each user's ``id`` and ``vector``, the sum of the book vectors in their ``cells`` weighted by ``value``.

    Cells whose book is not in ``books`` are dropped, as are users with no remaining cells.
    """
    cells = cells.selectExpr(
        "bigint(user_id) as user_id", "bigint(book_id) as book_id", "value"
    )
    cells = cells.dropna(subset="book_id")
    n_book_blocks = n_pieces(books.count() * n_dims, limits.TILE_CELLS.of(books))
    min_tiles = max(
        parallelism(cells), n_pieces(cells.count(), limits.TILE_RATINGS.of(cells))
    )
    n_user_blocks = n_pieces(min_tiles, n_book_blocks)
    n_tiles = n_user_blocks * n_book_blocks
    tile_offset = bucket("user_id", n_user_blocks) * n_book_blocks
    tiled_cells = cells.withColumn(
        "tile", tile_offset + bucket("book_id", n_book_blocks)
    )
    replicated_books = books.withColumn("tile", each_of(n_user_blocks))
    replicated_books = replicated_books.withColumn(
        "tile", col("tile") * n_book_blocks + bucket("id", n_book_blocks)
    )
    tiles = by_tile(tiled_cells, n_tiles).cogroup(by_tile(replicated_books, n_tiles))
    partial_sums = tiles.applyInArrow(_sum_tile, from_arrow_schema(SUM_SCHEMA))
    if n_book_blocks == 1:
        return partial_sums
    vector_sum = array(*(F.sum(col("vector")[dim]) for dim in range(n_dims)))
    return (
        partial_sums.repartition(n_tiles, "id")
        .groupBy("id")
        .agg(vector_sum.alias("vector"))
    )


def _sum_tile(cells: pa.Table, books: pa.Table) -> pa.Table:
    if cells.num_rows == 0 or books.num_rows == 0:
        return SUM_SCHEMA.empty_table()
    books = books.sort_by("id")
    book_indices, is_matched = lookup_sorted(
        books["id"].to_numpy(), cells["book_id"].to_numpy()
    )
    if not is_matched.any():
        return SUM_SCHEMA.empty_table()
    cells = cells.filter(is_matched)
    vectors = flatten_list_array(books["vector"]).reshape(books.num_rows, -1)
    encoded_users = (
        cells["user_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    sums = sparse_dense_matmul(
        encoded_users.indices.to_numpy(),
        book_indices[is_matched],
        cells["value"].to_numpy(),
        vectors,
    )
    return pa.table(
        [encoded_users.dictionary, matrix_to_list_array(sums)], schema=SUM_SCHEMA
    )
