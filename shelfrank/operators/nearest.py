"""Exact top-k search by dot product between two DataFrames of vectors.

Each DataFrame has an ``id`` and a ``vector`` of doubles; sparse vectors also have ``indices``. Queries and items are
cogrouped into tiles of bounded size, each scored with a few matrix products in one task. A tile emits only each
query's top matches, so the full score matrix is never shuffled.

Most pairs can be pruned. A few good matches give each query a score threshold (the ``bar`` column), a lower bound on
its k-th best score. The query is then routed only to items whose upper bound reaches that threshold:

- sparse items are bounded per term (see ``term_bounds``);
- dense items are processed in descending norm order, as no score exceeds the product of the two norms (Teflioudi,
  Gemulla and Mykytiuk, 2015);
- dense items of similar norm are bounded by direction (see ``cones``), unless they all fit in one tile.
"""

import logging
from dataclasses import astuple, dataclass
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    floor,
    greatest,
    lit,
    log,
    size,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfrank import limits
from shelfrank.functions.arrays import (
    top_k_per_group,
    top_k_candidates,
    lengths,
    lookup_sorted,
    batch_slices,
)
from shelfrank.functions.numeric import SCORE_SCALE, order_by_score_desc
from shelfrank.functions.vectors import MIN_NORM, all_finite, norm, unit_vector
from shelfrank.operators.cells import (
    CellAssignments,
    cogroup_by_cell,
    append_exclusion_rows,
)
from shelfrank.operators.cones import ConeIndex
from shelfrank.operators.ordering import top_k
from shelfrank.operators.partitioning import (
    bucket,
    by_tile,
    each_of,
    n_pieces,
    parallelism,
)
from shelfrank.operators.products import DenseProduct, SparseProduct, to_matrix
from shelfrank.operators.term_bounds import TermBoundsIndex
from shelfrank.sources.scratch import ScratchArea, materialize

logger = logging.getLogger(__name__)

MATCH_SCHEMA = pa.schema(
    [
        ("id", pa.int64()),
        ("rank", pa.int32()),
        ("match_id", pa.int64()),
        ("score", pa.float64()),
    ]
)

# Number of scores a task computes per batch.
SCORES_PER_BATCH = 2_000_000

# Number of matches buffered across a tile's cells before they are reduced to the top k per query.
MATCHES_PER_BATCH = 250_000

# Dimension assumed for low-dimensional and sparse vectors when sizing blocks, to keep batched products efficient.
MIN_COUNTED_DIMS = 256

# Matches per query assumed when sizing query blocks. A larger k results in smaller blocks.
COUNTED_MATCHES = 32

# Items are bucketed into norm bands; this is the ratio between the upper bounds of consecutive bands.
BAND_RATIO = 1.1


def normalize_vectors(rows: DataFrame, column: str) -> DataFrame:
    """Add the ``norm`` and ``unit_vector`` of a column; both are null if any element is not finite."""
    return rows.withColumn("norm", when(all_finite(column), norm(column))).withColumn(
        "unit_vector", when(col("norm").isNotNull(), unit_vector(column, "norm"))
    )


def to_valid_unit_vectors(
    vectors: DataFrame, n_dims: int, min_norm: float = 0.0
) -> DataFrame:
    """Keep dense vectors with ``n_dims`` finite elements and a norm above ``min_norm``, and L2-normalize them."""
    return (
        vectors.where((size("vector") == n_dims) & all_finite("vector"))
        .withColumn("norm", norm("vector"))
        .where(col("norm") > min_norm)
        .select(
            "id",
            zip_with("vector", array_repeat("norm", n_dims), try_divide).alias(
                "vector"
            ),
        )
    )


@dataclass(frozen=True)
class TopKSearch:
    """Search for the ``k`` highest-scoring items of each query.

    Results are rows of ``id``, ``rank``, ``match_id`` and ``score``; ties go to the lower ``match_id``.
    ``positive_only`` is for non-negative vectors, and excludes items that have no non-zero dimension in common
    with the query. ``skip_self`` excludes the item with the query's own id. Scores are clipped to
    ``score_range`` before ranking, so scores beyond the same bound tie.
    """

    n_dims: int
    k: int
    positive_only: bool = False
    skip_self: bool = False
    score_range: tuple[float, float] = (-np.inf, np.inf)

    def run(
        self,
        queries: DataFrame,
        items: DataFrame,
        excluded: DataFrame | None = None,
        units: np.ndarray | None = None,
    ) -> DataFrame:
        """Return the top-k items for each query, skipping the (``id``, ``match_id``) pairs in ``excluded``.

        ``units`` are the term weights, such as the IDF, that were applied to the sparse vectors. They reduce
        shuffle size and never change the result.
        """
        is_sparse = "indices" in items.columns
        block_size = self.block_size(items)
        if is_sparse and self.positive_only:
            return self._search_index(
                TermBoundsIndex(items, self.n_dims, units), queries, excluded
            )
        matches = scratch = None
        for tier, n_items, max_norm in _split_into_norm_tiers(items, block_size):
            if matches is not None:
                # Keep only the latest matches and queries on disk; the result is read from them.
                scratch = scratch or ScratchArea(items.sparkSession).keep_until_exit()
                stale_dfs = (matches, queries)
                matches = scratch.materialize(matches)
                can_improve = col("bar").isNull() | (
                    norm("vector") * max_norm >= col("bar")
                )
                queries = scratch.materialize(
                    self._with_bars(queries, matches).where(can_improve)
                )
                scratch.release(*stale_dfs)
                if queries.isEmpty():
                    break
            if is_sparse or n_items <= block_size:
                tier_matches = self._compare_all(queries, tier, n_items, excluded)
            else:
                tier_matches = self._search_index(
                    ConeIndex(tier, n_items, self.n_dims, block_size), queries, excluded
                )
            matches = (
                tier_matches
                if matches is None
                else self.merge(matches.union(tier_matches))
            )
        return matches

    def block_size(self, vectors: DataFrame) -> int:
        """Return the number of vectors that fit on one side of a tile."""
        effective_dims = (
            MIN_COUNTED_DIMS
            if "indices" in vectors.columns
            else max(MIN_COUNTED_DIMS, self.n_dims)
        )
        return max(1, limits.TILE_CELLS.of(vectors) // effective_dims)

    def run_tiles(
        self,
        queries: DataFrame,
        items: DataFrame,
        excluded: DataFrame | None,
        n_tiles: int | None = None,
    ) -> DataFrame:
        """Return each query's top matches among the items with the same ``tile``."""
        if excluded is not None:
            queries = append_exclusion_rows(queries, excluded)
        tiles = by_tile(queries, n_tiles).cogroup(by_tile(items, n_tiles))
        task = _TileSearch(*astuple(self))
        return tiles.applyInArrow(
            lambda left, right: task.run(left, right), from_arrow_schema(MATCH_SCHEMA)
        )

    def visit(
        self, assignments: CellAssignments, excluded: DataFrame | None
    ) -> DataFrame:
        """Return each query's top matches among the items in its assigned cells."""
        task = _TileSearch(*astuple(self))
        block_size = self.block_size(assignments.items.rows)
        return assignments.search(
            task.run_cells,
            from_arrow_schema(MATCH_SCHEMA),
            block_size,
            excluded,
            self._merge_tiles,
        )

    def merge(self, matches: DataFrame) -> DataFrame:
        """Merge per-tile matches into the overall top k for each query."""
        return top_k(matches, ["id"], order_by_score_desc("score", "match_id"), self.k)

    def _merge_tiles(self, tile_matches: DataFrame) -> DataFrame:
        # A pair can be scored in several tiles. Each emits at most k rows per query, so partitioning by query is safe.
        deduplicated = (
            tile_matches.repartition("id")
            .groupBy("id", "match_id")
            .agg(F.max("score").alias("score"))
        )
        return self.merge(deduplicated).select(*MATCH_SCHEMA.names)

    def _search_index(
        self,
        index: TermBoundsIndex | ConeIndex,
        queries: DataFrame,
        excluded: DataFrame | None,
    ) -> DataFrame:
        if "bar" not in queries.columns:
            queries = materialize(
                self._with_bars(queries, self.visit(index.likely(queries), excluded))
            )
        return self.visit(index.possible(queries), excluded)

    def _with_bars(self, queries: DataFrame, matches: DataFrame) -> DataFrame:
        """Set each query's threshold (``bar``) just below its k-th score so ties pass; null if any score would pass."""
        thresholds = matches.where(col("rank") == self.k).select(
            "id", (col("score") - 2 / SCORE_SCALE).alias("bar")
        )
        return queries.drop("bar").join(
            thresholds.where(col("bar") > self.score_range[0]), "id", "left"
        )

    def _compare_all(
        self,
        queries: DataFrame,
        items: DataFrame,
        n_items: int,
        excluded: DataFrame | None,
    ) -> DataFrame:
        n_queries = queries.count()
        logger.debug("Scoring %d queries against %d items", n_queries, n_items)
        n_item_blocks = n_pieces(n_items, self.block_size(items))
        n_query_slots = n_queries * n_pieces(min(self.k, n_items), COUNTED_MATCHES)
        n_query_blocks = max(
            n_pieces(n_query_slots, self.block_size(queries)),
            n_pieces(parallelism(items), n_item_blocks),
        )
        first_tile = bucket("id", n_query_blocks) * n_item_blocks
        queries = queries.withColumn("tile", each_of(n_item_blocks)).withColumn(
            "tile", first_tile + col("tile")
        )
        items = items.withColumn("tile", each_of(n_query_blocks)).withColumn(
            "tile", col("tile") * n_item_blocks + bucket("id", n_item_blocks)
        )
        if excluded is not None:
            excluded = excluded.withColumn(
                "tile", first_tile + bucket("match_id", n_item_blocks)
            )
        matches = self.run_tiles(
            queries, items, excluded, n_query_blocks * n_item_blocks
        )
        return matches if n_item_blocks == 1 else self.merge(matches)


@dataclass(frozen=True)
class _TileSearch:
    """The executor-side part of a ``TopKSearch``."""

    n_dims: int
    k: int
    positive_only: bool
    skip_self: bool
    score_range: tuple[float, float]

    def run_cells(self, tile_queries: pa.Table, tile_items: pa.Table) -> pa.Table:
        """Return each query's top distinct matches across all cells of a tile, pruned by its score threshold."""
        batches = [MATCH_SCHEMA.empty_table()]
        n_buffered = 0
        for matches in starmap(self.run, cogroup_by_cell(tile_queries, tile_items)):
            batches.append(matches)
            n_buffered += matches.num_rows
            if n_buffered > max(MATCHES_PER_BATCH, batches[0].num_rows):
                batches, n_buffered = [self._best(batches)], 0
        return self._best(batches)

    def _best(self, batches: list[pa.Table]) -> pa.Table:
        pairs = (
            pa.concat_tables(batches)
            .group_by(["id", "match_id"], use_threads=False)
            .aggregate([("score", "max")])
        )
        pairs = pairs.sort_by("match_id")
        ids, match_ids, scores = (
            pairs[name].to_numpy() for name in ("id", "match_id", "score_max")
        )
        top_idx, ranks = top_k_per_group(
            np.unique(ids, return_inverse=True)[1], scores, self.k
        )
        return pa.table(
            [ids[top_idx], ranks, match_ids[top_idx], scores[top_idx]],
            schema=MATCH_SCHEMA,
        )

    def run(self, query_rows: pa.Table, items: pa.Table) -> pa.Table:
        """Return each query's top-k items. Items clearly below its threshold (``bar``), if any, skip exact scoring."""
        queries = query_rows.filter(lengths(query_rows["vector"]) > 0).sort_by("id")
        if queries.num_rows == 0 or items.num_rows == 0:
            return MATCH_SCHEMA.empty_table()
        items = items.sort_by("id")
        query_ids = queries["id"].to_numpy()
        item_ids = items["id"].to_numpy()
        product = (SparseProduct if "indices" in items.schema.names else DenseProduct)(
            items, self.n_dims
        )
        excluded_rows, excluded_columns = self._barred_cells(
            query_rows, query_ids, item_ids
        )
        error_bound = (
            (self.n_dims + 4) * np.finfo(np.float32).eps * product.greatest_length
        )
        thresholds = (
            queries["bar"].fill_null(-np.inf).to_numpy()
            if "bar" in queries.schema.names
            else None
        )
        min_score = 0.0 if self.positive_only else -np.inf
        results = []
        for batch in batch_slices(
            len(query_ids), SCORES_PER_BATCH // max(len(item_ids), self.n_dims)
        ):
            query_matrix = to_matrix(queries[batch], self.n_dims)
            # Selecting candidates in float32 is twice as fast. The tolerance covers its rounding error.
            approx_scores = product.rough(query_matrix)
            if np.isfinite(self.score_range).any():
                approx_scores = approx_scores.clip(*self.score_range)
            tolerance = 2 / SCORE_SCALE + error_bound * np.linalg.norm(
                query_matrix, axis=1
            )
            exclusion_slice = slice(
                *np.searchsorted(excluded_rows, [batch.start, batch.stop])
            )
            approx_scores[
                excluded_rows[exclusion_slice] - batch.start,
                excluded_columns[exclusion_slice],
            ] = -np.inf
            cutoff = (
                min_score
                if thresholds is None
                else np.maximum(thresholds[batch] - tolerance, min_score)
            )
            rows, columns = top_k_candidates(approx_scores, self.k, tolerance, cutoff)
            scores = product.exact(query_matrix, rows, columns).clip(*self.score_range)
            top_idx, ranks = top_k_per_group(rows, scores, self.k)
            matches = [
                query_ids[batch][rows[top_idx]],
                ranks,
                item_ids[columns[top_idx]],
                scores[top_idx],
            ]
            results.append(pa.table(matches, schema=MATCH_SCHEMA))
        return pa.concat_tables(results)

    def _barred_cells(
        self, query_rows: pa.Table, query_ids: np.ndarray, item_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row (ascending) and column indices of the excluded pairs in the tile's score matrix."""
        pairs = (
            np.tile(query_ids, (2, 1)) if self.skip_self else np.empty((2, 0), np.int64)
        )
        if "match_id" in query_rows.schema.names:
            excluded = query_rows.select(["id", "match_id"]).drop_null()
            pairs = np.hstack(
                [pairs, [column.to_numpy() for column in excluded.columns]]
            )
        pairs = pairs[:, np.argsort(pairs[0])]
        (rows, has_query), (columns, has_item) = lookup_sorted(
            query_ids, pairs[0]
        ), lookup_sorted(item_ids, pairs[1])
        return rows[has_query & has_item], columns[has_query & has_item]


def _norm_band() -> Column:
    """Return the log of the norm in base ``BAND_RATIO``, rounded to nearest so that unit vectors share a band."""
    return floor(log(BAND_RATIO, greatest(norm("vector"), lit(MIN_NORM))) + 0.5)


def _split_into_norm_tiers(
    items: DataFrame, block_size: int
) -> list[tuple[DataFrame, int, float]]:
    """Split items into a few tiers by descending norm, each with its row count and an upper bound on its norms.

    The first tier is about one block, and each later tier is about three times all previous tiers combined.
    """
    band_counts = sorted(items.groupBy(_norm_band()).count().collect(), reverse=True)
    tiers, n_previous = [[]], 0
    for band, count in band_counts:
        tier_size = sum(n for _, n in tiers[-1])
        if tier_size >= block_size / 2 and tier_size + count > max(
            block_size, 3 * n_previous
        ):
            tiers, n_previous = [*tiers, []], n_previous + tier_size
        tiers[-1].append((band, count))
    if len(tiers) == 1:
        return [(items, sum(n for _, n in band_counts), np.inf)]
    return [
        (
            items.where(_norm_band().between(bands[-1], bands[0])),
            sum(counts),
            BAND_RATIO ** (bands[0] + 0.501),
        )
        for bands, counts in (zip(*tier) for tier in tiers)
    ]


def as_recommendations(matches: DataFrame) -> DataFrame:
    """Rename the columns of user-to-book matches to the recommendations schema."""
    return matches.selectExpr("id as user_id", "rank", "match_id as book_id", "score")


def as_similar_books(matches: DataFrame) -> DataFrame:
    """Rename the columns of book-to-book matches to the similar-books schema."""
    return matches.selectExpr(
        "id as book_id", "rank", "match_id as similar_book_id", "score as similarity"
    )
