"""List all pairs of co-rated books in an order that compresses well.

Pairs far outnumber ratings, and their similarities do not compress in arbitrary order. However, most pairs share only
one user, so their similarity depends only on two low-cardinality ratings and the two books' scales (see ``corating``).
Blocks are therefore partitioned by scale instead of by id hash. Equal similarities then fall in the same batch of the
same tile and are emitted consecutively. This layout affects only the row order.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, when

from shelfrank import limits
from shelfrank.functions.arrays import batch_slices, weighted_batch_slices
from shelfrank.operators.blocks import (
    COMPARISONS_PER_STEP,
    RatingPairs,
    TileBlock,
    get_block_size_limits,
    map_block_pairs,
    write_blocks,
)
from shelfrank.operators.corating import compute_split_book_pairs, scale_ratings
from shelfrank.operators.ordering import with_global_running_totals
from shelfrank.operators.partitioning import (
    broadcast_if_small,
    bucket,
    n_pieces,
    parallelism,
)

# Sized so that the ids of two blocks fit within Parquet's 1 MB limit for dictionary encoding.
BOOKS_PER_BLOCK = 65_000

# Number of comparisons per sorted batch. A batch may exceed this by one book's comparisons.
SORTED_COMPARISONS = 1_000_000

# Sorting by similarity breaks up runs of book ids, so it pays off only if at least this fraction of values repeat.
MIN_REPEAT_RATIO = 0.25

PAIR_SCHEMA = pa.schema(
    [
        ("book_a", pa.int64()),
        ("book_b", pa.int64()),
        ("n_common", pa.int64()),
        ("similarity", pa.float64()),
    ]
)


def compute_similarity_pairs(ratings: DataFrame, scales: DataFrame) -> DataFrame:
    """Return ``PAIR_SCHEMA`` rows with ``book_a < book_b``, given ratings and materialized ``compute_book_scales`` output."""
    blocks, n_unsplit_blocks, n_slices = _build_blocks_by_scale(ratings, scales)
    unsplit = blocks.filter(col("block") < n_unsplit_blocks)
    split = blocks.filter(col("block") >= n_unsplit_blocks)
    pairs = map_block_pairs(
        unsplit,
        unsplit,
        partial(_compute_tile_pairs, step=SORTED_COMPARISONS),
        PAIR_SCHEMA,
        one_way=True,
    )
    if not n_slices:
        return pairs
    split_pairs = compute_split_book_pairs(
        [(split, blocks), (unsplit, split)], scales, upwards_only=True
    )
    return pairs.union(
        split_pairs.select("book_id", "other_id", "n_common", "similarity")
    )


def _build_blocks_by_scale(
    ratings: DataFrame, scales: DataFrame
) -> tuple[DataFrame, int, int]:
    """The written blocks, the number of those with whole books, and the number of slices of divided books after them.

    Whole books are cut by running totals, so a block stays bounded however many books share a scale.
    """
    max_block_ratings, max_book_ratings = get_block_size_limits(ratings)
    max_books = min(BOOKS_PER_BLOCK, limits.PARTITION_BOOKS.of(ratings))
    is_unsplit = col("n_readers") <= max_book_ratings
    unsplit_count = when(is_unsplit, col("n_readers")).otherwise(0)
    stats = scales.agg(count("*"), F.sum("n_readers"), F.sum(unsplit_count))
    n_books, n_ratings, n_unsplit_ratings = (value or 0 for value in stats.first())
    n_ranges = max(
        n_pieces(n_unsplit_ratings, max_block_ratings),
        math.ceil(2 * math.sqrt(parallelism(ratings))),
    )
    n_unsplit_blocks = n_ranges + n_pieces(n_books, max_books) - 1
    n_slices = math.ceil((n_ratings - n_unsplit_ratings) / max_block_ratings)

    ranked_books = with_global_running_totals(
        scales, ["scale", "book_id"], {"place": lit(1), "end": unsplit_count}
    )
    range_idx = floor(
        (col("end") - unsplit_count) / n_pieces(n_unsplit_ratings, n_ranges)
    )
    block = when(is_unsplit, range_idx + floor((col("place") - 1) / max_books))
    books = broadcast_if_small(
        ranked_books.select(
            "book_id", "scale", "centre", "place", block.alias("block")
        ),
        n_books,
    )
    scaled_ratings = scale_ratings(
        ratings.dropna(subset="user_id"), books, "place", "block"
    )
    assigned_ratings = scaled_ratings.withColumn(
        "block",
        coalesce("block", n_unsplit_blocks + bucket("user_id", max(1, n_slices))),
    )
    return (
        write_blocks(
            assigned_ratings,
            n_unsplit_blocks + n_slices,
            number_by="place",
            compression="zstd",
        ),
        n_unsplit_blocks,
        n_slices,
    )


def _compute_tile_pairs(one: TileBlock, other: TileBlock, step: int) -> Iterator[list]:
    """Yield all co-rated pairs between two unsplit blocks, or within one, about ``step`` comparisons at a time."""
    left, right = one.ratings, other.ratings
    rating_pairs = RatingPairs(left, right)
    for book_slice in weighted_batch_slices(rating_pairs.per_book, step):
        cells, n_common, products = rating_pairs.sums(
            book_slice, upwards_only=one.number == other.number
        )
        rows, columns = np.divmod(cells, len(right.book_ids))
        similarities = (products - left.centres[rows] * right.centres[columns]).clip(
            -1, 1
        )
        ids, other_ids = left.book_ids[rows], right.book_ids[columns]
        if np.count_nonzero(
            np.diff(np.sort(similarities)) == 0
        ) >= MIN_REPEAT_RATIO * len(cells):
            order = np.argsort(similarities)
        else:
            order = np.argsort(2 * rows + (ids < other_ids), kind="stable")
        for batch in batch_slices(len(order), COMPARISONS_PER_STEP):
            left_ids, right_ids, *metrics = (
                column[order[batch]]
                for column in (ids, other_ids, n_common, similarities)
            )
            yield [
                np.minimum(left_ids, right_ids),
                np.maximum(left_ids, right_ids),
                *metrics,
            ]
