"""Exact item-based recommendations: score every book with non-zero similarity to a book the user has rated.

Each tile holds a bounded block of users in memory and streams the similarity rows of a block of candidate books,
so task memory is independent of catalogue size. For each candidate, the task gathers the ratings of the
candidate's neighbours, and it emits only each user's top scores. A history too long for one tile is split into
salted chunks. Each chunk emits its nearest neighbours for every candidate, and these are merged afterwards.

Candidates are processed in waves of ascending id, so a later one must score strictly above a user's last entry. No
prediction exceeds the maximum rating or, if no similarity is negative, the user's own highest rating. A user whose
top N all reach this upper bound is finished and is excluded from later waves.

Each wave has a bounded number of tiles and computes only the similarities it needs, and only the recommendations are
retained. The full similarity matrix and its replicas are therefore never on disk at once, although the total work is
still users times books. A book's similarity count grows with its ratings, so waves are balanced by ratings, not books.
"""

import logging
import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    ceil,
    col,
    collect_list,
    forall,
    lit,
    percentile_approx,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfrank import limits
from shelfrank.functions.arrays import (
    top_k_per_group,
    flatten_list_array,
    lengths,
    lookup_sorted,
    ranges,
    quantize_scores,
    starts,
)
from shelfrank.functions.numeric import (
    MAX_RATING,
    MIN_RATING,
    order_by_score_desc,
    clip_rating,
    settled,
)
from shelfrank.operators.cleaning import PAIR_KEYS
from shelfrank.operators.corating import (
    SimilarityRows,
    compute_split_book_rows,
    whole_rows,
)
from shelfrank.operators.lists import select_top_books
from shelfrank.operators.neighbourhoods import (
    MIN_DIVISOR,
    SCORE_SCHEMA,
    weighted_rating,
)
from shelfrank.operators.ordering import top_k
from shelfrank.operators.partitioning import (
    bucket,
    deal_tiles,
    each_of,
    n_pieces,
    parallelism,
    split_hot_keys,
    with_salt_counts,
)
from shelfrank.sources.scratch import ScratchArea, materialize

logger = logging.getLogger(__name__)

# Fractions of the candidates after which finished users are pruned, if the wave is large enough to keep all cores busy.
WAVE_END_FRACTIONS = (1 / 32, 1 / 8, 1 / 2)

# Target number of tiles per wave, increased if needed to give each core TILES_PER_CORE tiles.
WAVE_TILES, TILES_PER_CORE = 32, 4

# Weight of a book with the mean number of ratings when computing wave boundaries.
MEAN_BOOK_WEIGHT = 4

# Each row holds either a final score for an unsplit user or one nearest neighbour from a chunk of a split history.
TILE_RESULT_SCHEMA = pa.schema(
    [
        *SCORE_SCHEMA,
        ("other_id", pa.int64()),
        ("similarity", pa.float64()),
        ("rating", pa.float64()),
    ]
)


def compute_exact_recommendations(
    history: DataFrame,
    similarities: SimilarityRows,
    scales: DataFrame,
    k: int,
    top_n: int,
    exclude_seen: bool,
    is_materialized: bool = False,
) -> DataFrame:
    """Return each user's ``top_n`` books, scoring each candidate from the ``k`` most similar books they rated.

    ``history`` must include each book's ``centre``. Set ``is_materialized`` if the similarity rows are cheap to reread.
    """
    skew_split = split_hot_keys(history, "user_id")
    users = (
        with_salt_counts(history, skew_split.hot_keys, "user_id")
        .groupBy("user_id", "pieces", bucket("book_id", col("pieces")).alias("piece"))
        .agg(
            collect_list(struct("book_id", "rating", "centre")).alias("rated"),
            lit(0.0).alias("bar"),
        )
    )

    def score_wave(
        users: DataFrame,
        n_ratings: int,
        candidates: DataFrame,
        fraction: float,
        materialize_fn: Callable,
    ) -> DataFrame:
        logger.debug(
            "Predicting from %d ratings for %f of the books", n_ratings, fraction
        )
        tile_results = _build_tiles(
            users, n_ratings, candidates, fraction * similarities.max_entries
        ).mapInArrow(
            lambda batches: _score_tiles(batches, k, top_n, exclude_seen),
            from_arrow_schema(TILE_RESULT_SCHEMA),
        )
        if skew_split.hot is not None:
            tile_results = _merge_partial_results(
                materialize_fn(tile_results),
                k,
                skew_split.hot if exclude_seen else None,
            )
        return tile_results.select(*SCORE_SCHEMA.names)

    end_fractions = _wave_ends(history, skew_split.n_rows, similarities.max_entries)
    if not end_fractions:
        return select_top_books(
            score_wave(users, skew_split.n_rows, similarities.rows, 1, materialize),
            top_n,
        )

    boundaries = _compute_wave_boundaries(scales, end_fractions)
    with ScratchArea(history.sparkSession) as scratch:
        users, recommendations, n_ratings = (
            scratch.materialize(users),
            None,
            skew_split.n_rows,
        )
        for (start, end), rows in zip(
            pairwise([0, *end_fractions, 1]),
            _split_by_id_range(
                similarities, scales, boundaries, is_materialized, scratch
            ),
        ):
            if recommendations is not None:
                unfinished_users = scratch.materialize(
                    _filter_unfinished_users(
                        users, recommendations.where(col("rank") == top_n)
                    )
                )
                scratch.release(users)
                users, n_ratings = (
                    unfinished_users,
                    unfinished_users.agg(F.sum(F.size("rated"))).first()[0],
                )
            if n_ratings is None:
                break
            with ScratchArea(history.sparkSession) as wave_scratch:
                wave_scores = score_wave(
                    users, n_ratings, rows, end - start, wave_scratch.materialize
                )
                scores = (
                    wave_scores
                    if recommendations is None
                    else wave_scores.unionByName(recommendations.drop("rank"))
                )
                previous_recommendations, recommendations = (
                    recommendations,
                    scratch.materialize(select_top_books(scores, top_n)),
                )
            scratch.release(previous_recommendations)
        return materialize(recommendations)


def _wave_ends(history: DataFrame, n_ratings: int, n_entries: float) -> list[float]:
    """Return the cumulative fractions of the candidates at which one wave ends and the next begins."""
    n_book_blocks = n_entries / limits.TILE_PAIRS.of(history)
    n_cores = parallelism(history)
    n_tiles = n_pieces(n_ratings, limits.TILE_RATINGS.of(history)) * n_book_blocks
    min_waves = min(
        n_pieces(n_tiles, max(WAVE_TILES, TILES_PER_CORE * n_cores)),
        n_pieces(n_book_blocks, 1),
    )
    # Round up to a power of two so these boundaries align with WAVE_END_FRACTIONS instead of creating tiny waves.
    n_waves = 2 ** math.ceil(math.log2(min_waves))
    early_ends = (
        fraction for fraction in WAVE_END_FRACTIONS if fraction * n_tiles >= n_cores
    )
    return sorted({*early_ends, *(i / n_waves for i in range(1, n_waves))})


def _compute_wave_boundaries(
    scales: DataFrame, end_fractions: list[float]
) -> list[int]:
    """Return the approximate ``book_id`` quantiles at ``end_fractions``, weighted by training rating count."""
    mean_readers = scales.agg(avg("n_readers")).first()[0]
    if mean_readers is None:
        return [0] * len(end_fractions)
    weighted_books = scales.select(
        "book_id", each_of(ceil(MEAN_BOOK_WEIGHT * col("n_readers") / mean_readers))
    )
    return weighted_books.agg(
        percentile_approx(
            "book_id", end_fractions, max(10_000, 10 * len(end_fractions))
        )
    ).first()[0]


def _split_by_id_range(
    similarities: SimilarityRows,
    scales: DataFrame,
    boundaries: list[int],
    is_materialized: bool,
    scratch: ScratchArea,
) -> Iterator[DataFrame]:
    """Yield the similarity rows for each id range ending at one of the ascending ``boundaries``, then the remainder."""
    blocks = None if is_materialized else similarities.blocks
    if blocks is None:
        materialized_rows = (
            similarities.rows
            if is_materialized
            else scratch.materialize(similarities.rows)
        )
    else:
        materialized_rows = (
            scratch.materialize(compute_split_book_rows(blocks, blocks, scales))
            if blocks.n_slices
            else similarities.rows.limit(0)
        )
    bound_filters = [
        lit(False),
        *(col("book_id") <= boundary for boundary in boundaries),
        lit(True),
    ]
    for (previous_filter, current_filter), id_range in zip(
        pairwise(bound_filters), pairwise([-math.inf, *boundaries, math.inf])
    ):
        rows = materialized_rows.where(~previous_filter & current_filter)
        yield (
            rows if blocks is None else rows.unionByName(whole_rows(blocks, *id_range))
        )


def _filter_unfinished_users(users: DataFrame, last_entries: DataFrame) -> DataFrame:
    """Return the users whose top N can still improve, with the score threshold (``bar``) a later book must exceed."""
    # Only books with a non-zero centre can have negative similarities.
    has_nonnegative_weights = forall("rated.centre", lambda centre: centre == 0)
    upper_bound = when(
        has_nonnegative_weights, clip_rating(array_max("rated.rating"))
    ).otherwise(MAX_RATING)
    upper_bounds = users.groupBy("user_id").agg(F.max(upper_bound).alias("ceiling"))
    thresholds = upper_bounds.join(
        last_entries.selectExpr("user_id", "score as bar"), "user_id", "left"
    ).fillna(0.0, "bar")
    return users.drop("bar").join(
        thresholds.where(settled("bar") < settled("ceiling")).drop("ceiling"), "user_id"
    )


def _build_tiles(
    users: DataFrame, n_ratings: int, candidates: DataFrame, n_entries: float
) -> DataFrame:
    """Pair every user block with every block of similarity rows, sorted within partitions in processing order."""
    n_user_blocks = n_pieces(n_ratings, limits.TILE_RATINGS.of(users))
    n_book_blocks = max(
        n_pieces(n_entries, limits.TILE_PAIRS.of(users)),
        n_pieces(parallelism(users), n_user_blocks),
    )
    user_block = (bucket("user_id", n_user_blocks) + col("piece")) % n_user_blocks
    users = (
        users.withColumn("block", each_of(n_book_blocks))
        .withColumn("tile", user_block * n_book_blocks + col("block"))
        .selectExpr(
            "tile",
            "false",
            "user_id",
            "pieces > 1",
            "bar",
            "rated.book_id",
            "rated.rating",
            "rated.centre",
        )
    )
    candidates = (
        candidates.withColumn("block", each_of(n_user_blocks))
        .withColumn(
            "tile", col("block") * n_book_blocks + bucket("book_id", n_book_blocks)
        )
        .selectExpr(
            "tile",
            "true",
            "book_id",
            "false",
            "0d",
            "other_ids",
            "similarities",
            "array(centre)",
        )
    )
    rows = deal_tiles(
        users.union(candidates).toDF(*_TileRow._fields), n_user_blocks * n_book_blocks
    )
    return rows.sortWithinPartitions("tile", "is_candidate", "id")


def _merge_partial_results(
    tile_results: DataFrame, k: int, seen: DataFrame | None
) -> DataFrame:
    neighbours = top_k(
        tile_results.where("score is null"),
        PAIR_KEYS,
        order_by_score_desc("similarity", "other_id"),
        k,
        "place",
    )
    scores = (
        neighbours.groupBy(*PAIR_KEYS).agg(weighted_rating(k).alias("score")).dropna()
    )
    if seen is not None:
        scores = scores.join(seen, PAIR_KEYS, "left_anti")
    return tile_results.select(*scores.columns).dropna().union(scores)


class _TileRow(NamedTuple):
    """A user row (rated books, ratings and book centres) or a candidate row (neighbours, similarities and centre)."""

    tile: int
    is_candidate: bool
    id: int
    is_piece: bool
    bar: float
    book_ids: np.ndarray
    values: np.ndarray
    centres: np.ndarray


class _TileRatings:
    """The ratings of a tile's users, indexed by book."""

    def __init__(self, user_rows: Iterable[_TileRow]):
        columns = _TileRow(*zip(*user_rows))
        self.user_ids = np.array(columns.id)
        self.is_piece = np.array(columns.is_piece)
        self.n_readers = len(columns.id)
        self.bars = np.array(columns.bar)
        self.book_ids, first_idx, book_idx, self._counts = np.unique(
            np.concatenate(columns.book_ids),
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )
        self.centres = np.concatenate(columns.centres)[first_idx]
        self._values, value_idx = np.unique(
            np.concatenate(columns.values), return_inverse=True
        )
        book_order = np.argsort(book_idx)
        self._starts = starts(self._counts)
        self._readers = np.repeat(
            np.arange(self.n_readers),
            [len(rated_ids) for rated_ids in columns.book_ids],
        )[book_order]
        # Each rating is bit-packed into one integer as (user, rank, value). ``nearest`` fills in the book's rank
        # among the candidate's neighbours, so that a plain sort puts each user's most similar books first.
        self._place_shift = len(self._values).bit_length()
        self._reader_shift = self._place_shift + len(self.book_ids).bit_length()
        code_dtype = (
            np.uint32 if self.n_readers << self._reader_shift <= 2**32 else np.int64
        )
        self._codes = (
            self._readers << self._reader_shift | value_idx[book_order]
        ).astype(code_dtype)

    def readers_of(self, book_id: int) -> np.ndarray:
        book_idx, is_rated = lookup_sorted(self.book_ids, book_id)
        return self._readers[self._starts[book_idx] :][
            : self._counts[book_idx] if is_rated else 0
        ]

    def similarities(
        self, candidate_rows: Iterable[_TileRow]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge one candidate's rows into the indices and similarities of rated books with non-zero similarity."""
        parts = []
        for row in candidate_rows:
            book_idx, is_rated = lookup_sorted(self.book_ids, row.book_ids)
            if is_rated.any() or not parts:
                parts.append((book_idx[is_rated], row.values[is_rated]))
        book_idx, stored_similarities = map(np.concatenate, zip(*parts))
        if row.centres[0] == 0:
            return book_idx, stored_similarities
        # Pearson correlation is non-zero even for books with no users in common.
        similarities = -row.centres[0] * self.centres
        similarities[book_idx] = stored_similarities
        return np.arange(len(similarities)), similarities

    def nearest(
        self, books: np.ndarray, similarities: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each user's ``k`` most similar rated books as (user indices, indices into ``books``, ratings)."""
        similarity_order = np.lexsort((books, -quantize_scores(similarities)))
        books = books[similarity_order]
        codes = self._codes[ranges(self._starts[books], self._counts[books])]
        codes |= np.repeat(
            np.arange(len(books), dtype=codes.dtype) << self._place_shift,
            self._counts[books],
        )
        codes.sort()
        user_idx = codes >> self._reader_shift
        in_top_k = np.ones(len(codes), bool)
        in_top_k[k:] = user_idx[k:] != user_idx[:-k]
        codes = codes[in_top_k].astype(np.int64, copy=False)
        ranks = (codes & (2**self._reader_shift - 1)) >> self._place_shift
        return (
            codes >> self._reader_shift,
            similarity_order[ranks],
            self._values[codes & (2**self._place_shift - 1)],
        )

    def predict(
        self, user_idx: np.ndarray, weights: np.ndarray, ratings: np.ndarray
    ) -> np.ndarray:
        """Return each user's weighted mean rating, or 0 if their history is split or the weights sum to about 0."""
        weighted_sums, weight_sums = (
            np.bincount(user_idx, terms, self.n_readers)
            for terms in (weights * ratings, weights)
        )
        is_valid = (np.abs(weight_sums) > MIN_DIVISOR) & ~self.is_piece
        return (weighted_sums / np.where(is_valid, weight_sums, 1)).clip(
            MIN_RATING, MAX_RATING
        ) * is_valid


class _TopNAccumulator:
    """Track each user's top N scores. Books must be added in ascending id order so that lower ids win ties."""

    def __init__(self, thresholds: np.ndarray, top_n: int):
        self._top_n, self._bars = top_n, thresholds.copy()
        self._entries, self._n_new = [], 0

    def offer(self, book_id: int, scores: np.ndarray) -> None:
        user_idx = np.flatnonzero(scores > self._bars)
        self._entries.append(
            (user_idx, np.full(len(user_idx), book_id), scores[user_idx])
        )
        self._n_new += len(user_idx)
        if self._n_new > 2 * self._top_n * len(self._bars):
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prune the buffer to each user's top N entries and return them as (user indices, book ids, scores)."""
        user_idx, book_ids, scores = map(np.concatenate, zip(*self._entries))
        top_idx, ranks = top_k_per_group(user_idx, scores, self._top_n)
        cutoff_idx = top_idx[ranks == self._top_n]
        self._bars[user_idx[cutoff_idx]] = scores[cutoff_idx]
        self._entries, self._n_new = [
            (user_idx[top_idx], book_ids[top_idx], scores[top_idx])
        ], 0
        return self._entries[0]


def _score_tiles(
    batches: Iterator[pa.RecordBatch], k: int, top_n: int, exclude_seen: bool
) -> Iterator[pa.RecordBatch]:
    for _, tile_rows in groupby(_rows(batches), attrgetter("tile")):
        ratings = None
        for is_candidate, rows in groupby(tile_rows, attrgetter("is_candidate")):
            if not is_candidate:
                ratings = _TileRatings(rows)
            elif ratings is not None:
                yield from _score_candidates(ratings, rows, k, top_n, exclude_seen)


def _score_candidates(
    ratings: _TileRatings,
    rows: Iterable[_TileRow],
    k: int,
    top_n: int,
    exclude_seen: bool,
) -> Iterator[pa.RecordBatch]:
    accumulator = _TopNAccumulator(ratings.bars, top_n)
    has_split_users = ratings.is_piece.any()
    for book_id, candidate_rows in groupby(rows, attrgetter("id")):
        book_idx, similarities = ratings.similarities(candidate_rows)
        user_idx, neighbour_idx, values = ratings.nearest(book_idx, similarities, k)
        scores = ratings.predict(user_idx, similarities[neighbour_idx], values)
        if exclude_seen:
            scores[ratings.readers_of(book_id)] = 0.0
        accumulator.offer(book_id, scores)
        if has_split_users:
            user_idx, neighbour_idx, values = (
                array[ratings.is_piece[user_idx]]
                for array in (user_idx, neighbour_idx, values)
            )
            neighbour_cols = {
                "other_id": ratings.book_ids[book_idx[neighbour_idx]],
                "similarity": similarities[neighbour_idx],
                "rating": values,
            }
            yield _build_result_batch(
                user_id=ratings.user_ids[user_idx],
                book_id=np.full(len(user_idx), book_id),
                **neighbour_cols,
            )
    user_idx, book_ids, scores = accumulator.settle()
    yield _build_result_batch(
        user_id=ratings.user_ids[user_idx], book_id=book_ids, score=scores
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[_TileRow]:
    def column_to_list(column: pa.Array) -> list:
        if not pa.types.is_list(column.type):
            return column.to_numpy(zero_copy_only=False).tolist()
        elements = flatten_list_array(column)
        sizes = lengths(column)
        return [
            elements[start : start + size]
            for start, size in zip(starts(sizes).tolist(), sizes.tolist())
        ]

    for batch in batches:
        yield from map(_TileRow, *map(column_to_list, batch.columns))


def _build_result_batch(**columns: np.ndarray) -> pa.RecordBatch:
    nulls = pa.nulls(len(columns["user_id"]))
    return pa.record_batch(
        [columns.get(name, nulls) for name in TILE_RESULT_SCHEMA.names],
        schema=TILE_RESULT_SCHEMA,
    )
