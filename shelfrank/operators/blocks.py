"""Pack ratings into size-bounded blocks of books, for computations over the users that two books have in common.

Each block is materialized once, as a single row. A *tile* is one row of the cross join of two block tables, which Spark
computes by re-reading the blocks. User histories are therefore never replicated per book pair, and each rating is
stored on disk once, regardless of the number of tiles. A hot book with too many users for one block is *divided*: it is
salted across extra blocks that each hold a slice of the users, so its partial sums must be aggregated across them.
"""

import io
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from shelfrank import limits
from shelfrank.functions.arrays import lookup_sorted, ranges, starts
from shelfrank.operators.activity import rating_counts
from shelfrank.operators.partitioning import (
    bucket,
    by_tile,
    each_of,
    find_hot_keys,
    n_pieces,
    parallelism,
    with_salt_counts,
)
from shelfrank.sources.scratch import dropping_shuffles, materialize

# Rating comparisons that a task processes per batch. A batch may exceed this by one book's comparisons.
COMPARISONS_PER_STEP = 200_000

_PACKED_SCHEMA = pa.schema(
    [("block", pa.int32()), ("ratings", pa.binary()), ("attached", pa.binary())]
)


class Block(NamedTuple):
    """Ratings sorted by user, then book. ``sizes`` holds per-user counts, and ``books`` indexes into ``book_ids``."""

    book_ids: np.ndarray
    centres: np.ndarray
    user_ids: np.ndarray
    sizes: np.ndarray
    books: np.ndarray
    values: np.ndarray
    by_book: np.ndarray

    @classmethod
    def of(cls, ratings: pa.Table, reference: "Block | None" = None) -> "Block":
        """Build a block from rating rows, reusing the book indices of ``reference``, which must have all the books."""
        users, ids, values = (
            ratings[name].to_numpy() for name in ("user_id", "book_id", "value")
        )
        if reference is None:
            book_ids, first_idx = np.unique(ids, return_index=True)
            centres = ratings["centre"].to_numpy()[first_idx]
        else:
            book_ids = reference.book_ids
            centres = reference.centres
        order = np.lexsort((ids, users))
        books = np.searchsorted(book_ids, ids[order]).astype(np.int32)
        user_ids, sizes = np.unique(users, return_counts=True)
        by_book = np.argsort(books, kind="stable").astype(np.int32)
        return cls(
            book_ids,
            centres,
            user_ids,
            sizes.astype(np.int32),
            books,
            values[order],
            by_book,
        )

    def n_readers(self) -> np.ndarray:
        """Return the number of ratings for each book."""
        return np.bincount(self.books, minlength=len(self.book_ids))

    def numbered_by(self, keys: np.ndarray) -> "Block":
        """Return a copy with the books reindexed in ``keys`` order. Its ``book_ids`` are no longer sorted."""
        order = np.argsort(keys, kind="stable")
        books = np.argsort(order).astype(np.int32)[self.books]
        by_book = np.argsort(books, kind="stable").astype(np.int32)
        return self._replace(
            book_ids=self.book_ids[order],
            centres=self.centres[order],
            books=books,
            by_book=by_book,
        )


class TileBlock(NamedTuple):
    """One of a tile's two blocks, with any arrays added by ``BookBlocks.attach``."""

    number: int
    ratings: Block
    attached: list[np.ndarray]


class RatingPairs:
    """An inner join of the ratings of two blocks on user ID."""

    def __init__(self, left: Block, right: Block):
        self._left, self._right = left, right
        user_idx, is_common = lookup_sorted(right.user_ids, left.user_ids)
        self._first = np.repeat(starts(right.sizes)[user_idx], left.sizes)
        self._counts = np.repeat(right.sizes[user_idx] * is_common, left.sizes)
        self._bounds = np.append(0, np.cumsum(left.n_readers()))
        self.per_book = np.bincount(left.books, self._counts, len(left.book_ids))

    def of(self, books: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right rating indices of every pair for a slice of the left books."""
        left_idx = self._left.by_book[
            self._bounds[books.start] : self._bounds[books.stop]
        ]
        counts = self._counts[left_idx]
        return np.repeat(left_idx, counts), ranges(self._first[left_idx], counts)

    def sums(
        self, books: slice, upwards_only: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted ``cells`` where these books have common users, with user counts and dot products."""
        left, right = self._left, self._right
        left_idx, right_idx = self.of(books)
        if upwards_only:
            is_ascending = (
                left.book_ids[left.books[left_idx]]
                < right.book_ids[right.books[right_idx]]
            )
            left_idx = left_idx[is_ascending]
            right_idx = right_idx[is_ascending]
        cells, cell_idx, n_common = np.unique(
            self.cells(left_idx, right_idx), return_inverse=True, return_counts=True
        )
        return (
            cells,
            n_common,
            np.bincount(cell_idx, left.values[left_idx] * right.values[right_idx]),
        )

    def cells(self, left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        """Return each rating pair's row-major index in the matrix of left books by right books."""
        return (
            self._left.books[left_idx].astype(np.int64) * len(self._right.book_ids)
            + self._right.books[right_idx]
        )


@dataclass(frozen=True)
class BookBlocks:
    """Ratings packed into blocks. The first ``n_whole`` hold undivided books; block ID mod ``n_parts`` is the part."""

    n_ratings: int
    n_books: int
    typical_history: float
    n_parts: int
    n_whole: int
    n_slices: int
    divided_books: DataFrame | None
    packed: DataFrame | None = None

    @classmethod
    def of(cls, ratings: DataFrame, n_parts: int = 1) -> "BookBlocks":
        """Materialize rows of ``user_id``, ``book_id``, ``value`` and the book's ``centre`` as blocks."""
        ratings = ratings.select("user_id", "book_id", "value", "centre").dropna(
            subset=["user_id", "book_id"]
        )
        block_size, hot_threshold = get_block_size_limits(ratings)
        per_book, per_user = (
            when(col("entity") == entity, col("n_ratings"))
            for entity in ("book", "user")
        )
        stats = rating_counts(ratings).agg(
            F.sum(per_book),
            count(per_book),
            F.sum(F.pow(per_user, 2)) / F.sum(per_user),
            F.sum(when(per_book > hot_threshold, per_book)),
        )
        with dropping_shuffles(ratings.sparkSession):
            n_ratings, n_books, typical_history, n_divided = (
                value or 0 for value in stats.first()
            )
            divided_books = (
                find_hot_keys(ratings, ["book_id"], hot_threshold)
                if n_divided
                else None
            )
        min_blocks = max(
            n_pieces(n_ratings - n_divided, block_size),
            math.ceil(math.sqrt(2 * parallelism(ratings))),
        )
        n_whole = n_parts * n_pieces(min_blocks, n_parts)
        n_slices = math.ceil(n_divided / block_size)
        layout = cls(
            n_ratings,
            n_books,
            typical_history,
            n_parts,
            n_whole,
            n_slices,
            divided_books,
        )
        assigned = layout._placed(ratings, partial(bucket, "user_id"))
        return replace(layout, packed=write_blocks(assigned, layout.n_blocks))

    @property
    def n_blocks(self) -> int:
        """The total number of whole and divided blocks."""
        return self.n_whole + self.n_parts * self.n_slices

    @property
    def whole(self) -> DataFrame:
        """The blocks that hold all ratings of their books."""
        return self.packed.where(col("block") < self.n_whole)

    @property
    def divided(self) -> DataFrame:
        """The blocks that have a slice of the readers of the divided books."""
        return self.packed.where(col("block") >= self.n_whole)

    def attach(
        self,
        rows: DataFrame,
        to_arrays: Callable[[pa.Table, Block], Iterable],
        write: Callable[[DataFrame], DataFrame] = materialize,
    ) -> tuple[DataFrame, int]:
        """Attach ``rows`` as arrays to the blocks for their ``book_id``. Return those blocks and the row count.

        A block with too many rows is replicated, and each replica gets a subset of the rows.
        """
        assigned = self._placed(rows, each_of)
        n_blocks = self.n_blocks
        with dropping_shuffles(rows.sparkSession):
            n_rows, max_block_rows = (
                assigned.groupBy("block")
                .count()
                .agg(F.sum("count"), F.max("count"))
                .first()
            )
        n_replicas = n_pieces(max_block_rows or 0, limits.TILE_PAIRS.of(rows))
        salted = assigned.withColumn(
            "copy", bucket(xxhash64(*rows.columns), n_replicas)
        )
        salted, replicas = (
            by_tile(
                side.withColumn("tile", col("copy") * n_blocks + col("block")),
                n_replicas * n_blocks,
            )
            for side in (salted, self.packed.withColumn("copy", each_of(n_replicas)))
        )

        def attach_arrays(block_rows: pa.Table, block: pa.Table) -> pa.Table:
            if block_rows.num_rows == 0 or block.num_rows == 0:
                return _PACKED_SCHEMA.empty_table()
            arrays = to_arrays(
                block_rows, Block(*_deserialize_arrays(block["ratings"][0].as_py()))
            )
            return pa.table(
                [block["block"], block["ratings"], [_pack(arrays)]],
                schema=_PACKED_SCHEMA,
            )

        return (
            write(
                salted.cogroup(replicas).applyInArrow(
                    attach_arrays, from_arrow_schema(_PACKED_SCHEMA)
                )
            ),
            n_rows or 0,
        )

    def _placed(
        self, rows: DataFrame, assign_slice: Callable[[Column], Column]
    ) -> DataFrame:
        is_divided = col("pieces") > 1
        book_id = col("book_id").cast("long")
        slice_block = (
            self.n_whole + col("slice") * self.n_parts + bucket(book_id, self.n_parts)
        )
        return (
            with_salt_counts(rows, self.divided_books, "book_id")
            .withColumn(
                "slice", assign_slice(when(is_divided, self.n_slices).otherwise(1))
            )
            .select(
                *rows.columns,
                when(is_divided, slice_block)
                .otherwise(bucket(book_id, self.n_whole))
                .alias("block"),
            )
        )


def get_block_size_limits(ratings: DataFrame) -> tuple[int, int]:
    """Return the target number of ratings per block and the rating count above which a book is divided."""
    n_pairs = limits.TILE_PAIRS.of(ratings)
    return n_pieces(n_pairs, 2), n_pieces(n_pairs, 4)


def write_blocks(
    ratings: DataFrame,
    n_blocks: int,
    number_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Materialize each ``block`` as one row, indexing its books in ID order or by the ``number_by`` column."""

    def pack_block(block_rows: pa.Table) -> pa.Table:
        block = Block.of(block_rows)
        if number_by is not None:
            first_idx = np.unique(block_rows["book_id"].to_numpy(), return_index=True)[
                1
            ]
            block = block.numbered_by(block_rows[number_by].to_numpy()[first_idx])
        return pa.table(
            [[block_rows["block"][0].as_py()], [_pack(block)], [b""]],
            schema=_PACKED_SCHEMA,
        )

    return materialize(
        by_tile(ratings, n_blocks, "block").applyInArrow(
            pack_block, from_arrow_schema(_PACKED_SCHEMA)
        ),
        compression,
    )


def map_block_pairs(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[TileBlock, TileBlock], Iterable[list]],
    schema: pa.Schema,
    one_way: bool = False,
) -> DataFrame:
    """Cross join two block tables and apply ``func`` to each pair. ``func`` yields one list of columns per batch.

    With ``one_way``, only pairs whose left block ID is at most the right block ID are processed.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                for columns in func(_side(*row[:3]), _side(*row[3:])):
                    yield pa.record_batch(columns, schema=schema)

    # Without the hint, Spark would broadcast an entire block table if it compresses well.
    right = right.toDF(*(f"right_{name}" for name in right.columns)).hint(
        "shuffle_replicate_nl"
    )
    tiles = left.crossJoin(right)
    return (tiles.where("block <= right_block") if one_way else tiles).mapInArrow(
        process_batches, from_arrow_schema(schema)
    )


def _side(block_id: pa.Scalar, ratings: pa.Scalar, attached: pa.Scalar) -> TileBlock:
    return TileBlock(
        block_id.as_py(),
        Block(*_deserialize_arrays(ratings.as_py())),
        _deserialize_arrays(attached.as_py()),
    )


def _pack(arrays: Iterable[np.ndarray]) -> bytes:
    stream = io.BytesIO()
    for array in arrays:
        np.save(stream, array, allow_pickle=False)
    return stream.getvalue()


def _deserialize_arrays(content: bytes) -> list[np.ndarray]:
    stream, arrays = io.BytesIO(content), []
    while stream.tell() < len(content):
        arrays.append(np.load(stream))
    return arrays
