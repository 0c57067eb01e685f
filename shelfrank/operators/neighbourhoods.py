"""Compare target (user, book) pairs with the books in each user's rating history.

Targets and histories include each book's ``centre`` (see ``corating``), which determines the similarity of two
books that have no user in common.

For a persisted model, the similarity rows are shuffled to the targets. A model that still has its ``blocks`` avoids
that shuffle: targets and histories are attached to the blocks, and each tile computes the similarities it needs.
A target then gets rows from many tiles, so targets are processed in sequential waves, each aggregated to one row per
target before the next starts. Only the aggregated rows are retained.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when
from pyspark.sql.pandas.types import from_arrow_schema

from shelfrank import limits
from shelfrank.functions.arrays import (
    top_k_per_group,
    flatten_list_array,
    lengths,
    lookup_sorted,
    weighted_batch_slices,
)
from shelfrank.functions.numeric import order_by_score_desc, clip_rating
from shelfrank.operators.blocks import (
    COMPARISONS_PER_STEP,
    Block,
    RatingPairs,
    TileBlock,
    map_block_pairs,
)
from shelfrank.operators.cleaning import PAIR_KEYS
from shelfrank.operators.corating import SimilarityRows, compute_split_book_rows
from shelfrank.operators.ordering import top_k
from shelfrank.operators.partitioning import (
    Groups,
    bucket,
    materialize_in_waves,
    n_pieces,
    estimate_tasks,
)
from shelfrank.operators.visits import VisitPlan, get_comparison_indices
from shelfrank.sources.scratch import ScratchArea, dropping_shuffles

# No prediction is made when the absolute value of the similarity sum is at or below this threshold.
MIN_DIVISOR = 1e-12

# Maximum number of rows emitted by the tiles of one wave, as a multiple of ``limits.TILE_PAIRS``.
WAVE_TILES = 25

PAIR_FIELDS = [("user_id", pa.int64()), ("book_id", pa.int64())]
NEIGHBOUR_SCHEMA = pa.schema(
    [
        *PAIR_FIELDS,
        ("place", pa.int32()),
        ("other_id", pa.int64()),
        ("similarity", pa.float64()),
        ("rating", pa.float64()),
    ]
)
SCORE_SCHEMA = pa.schema([*PAIR_FIELDS, ("score", pa.float64())])


def aggregate_nearest_rated(
    targets: DataFrame,
    history: DataFrame,
    model: SimilarityRows,
    scales: DataFrame,
    k: int,
    *agg_exprs: Column,
    related_only: bool = False,
) -> DataFrame:
    """For each target, evaluate ``agg_exprs`` over the ``k`` most similar books in the user's history.

    Each neighbour is a row with its rank (``place``), its ``other_id``, the ``similarity`` and the user's ``rating``.
    ``related_only`` drops neighbours with similarity 0. They have no weight and, provided no similarity is negative,
    do not displace other neighbours from the top k.
    """

    def select_neighbours(
        target_idx: np.ndarray,
        similarities: np.ndarray,
        other_ids: np.ndarray,
        ratings: np.ndarray,
    ):
        top_idx, ranks = top_k_per_group(target_idx, similarities, k)
        if related_only:
            top_idx, ranks = (
                array[similarities[top_idx] != 0] for array in (top_idx, ranks)
            )
        return (
            target_idx[top_idx],
            ranks,
            other_ids[top_idx],
            similarities[top_idx],
            ratings[top_idx],
        )

    def merge(neighbours: DataFrame) -> DataFrame:
        if model.blocks is not None or model.n_parts > 1:
            neighbours = top_k(
                neighbours,
                PAIR_KEYS,
                order_by_score_desc("similarity", "other_id"),
                k,
                "place",
            )
        return neighbours.groupBy(*PAIR_KEYS).agg(*agg_exprs)

    return _compute_similarities(
        targets, history, model, scales, select_neighbours, NEIGHBOUR_SCHEMA, k, merge
    )


def weighted_rating(k: int) -> Column:
    """Return an aggregate for the similarity-weighted mean rating of the top ``k`` neighbours; null if undefined."""
    weight = when(col("place") <= k, col("similarity"))
    mean = try_divide(F.sum(weight * col("rating")), F.sum(weight))
    return when(F.abs(F.sum(weight)) > MIN_DIVISOR, clip_rating(mean))


def sum_similarities(
    targets: DataFrame, history: DataFrame, model: SimilarityRows, scales: DataFrame
) -> DataFrame:
    """Compute each target's ``similarity_sum`` over the user's full history."""

    def sum_by_target(target_idx: np.ndarray, similarities: np.ndarray, *_: np.ndarray):
        sums = np.bincount(target_idx, similarities)
        return np.arange(len(sums)), sums

    def merge(partial_sums: DataFrame) -> DataFrame:
        return partial_sums.groupBy(*PAIR_KEYS).agg(
            F.sum("score").alias("similarity_sum")
        )

    return _compute_similarities(
        targets,
        history.withColumn("rating", lit(0.0)),
        model,
        scales,
        sum_by_target,
        SCORE_SCHEMA,
        1,
        merge,
    )


def _compute_similarities(
    targets: DataFrame,
    history: DataFrame,
    model: SimilarityRows,
    scales: DataFrame,
    condense: Callable,
    schema: pa.Schema,
    rows_per_tile: int,
    merge: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute the similarity of each (target, rated book) pair and pre-aggregate per tile with ``condense``.

    ``condense`` returns the target index of each output row, followed by the remaining columns, with at most
    ``rows_per_tile`` rows per target. ``merge`` receives all such rows for a subset of targets and returns their result.
    """
    blocks = model.blocks
    if blocks is None:
        return merge(
            _compare_with_stored_rows(targets, history, model, condense, schema)
        )
    book_groups = Groups(
        "book_id", blocks.n_ratings, history, hot_keys=blocks.divided_books
    )
    target_groups, history_groups = (
        book_groups.of(df.dropna(subset="user_id")) for df in (targets, history)
    )
    scratch = ScratchArea(targets.sparkSession).keep_until_exit()
    left, n_targets = blocks.attach(
        target_groups.ordinary.selectExpr(*PAIR_KEYS, "false as value"),
        Block.of,
        scratch.materialize,
    )
    right, _ = blocks.attach(
        history_groups.ordinary.selectExpr(*PAIR_KEYS, "double(rating) as value"),
        Block.of,
        scratch.materialize,
    )
    estimated_rows = n_targets * min(
        blocks.typical_history, rows_per_tile * blocks.n_blocks
    )
    n_waves = min(
        blocks.n_whole,
        n_pieces(estimated_rows, WAVE_TILES * limits.TILE_PAIRS.of(targets)),
    )
    split_results = None
    if blocks.divided_books is not None:
        # A slice holds at most two split books, and each appears on both sides of its pairs.
        n_entries = min(model.max_entries, 4 * blocks.n_slices * blocks.n_books)
        split_rows = SimilarityRows(
            scratch.materialize(compute_split_book_rows(blocks, blocks, scales)),
            n_entries,
            model.n_parts,
        )
        input_pairs = (target_groups.hot, history), (
            target_groups.ordinary,
            history_groups.hot,
        )
        split_results = DataFrame.union(
            *(
                _compare_with_stored_rows(*inputs, split_rows, condense, schema)
                for inputs in input_pairs
            )
        )
        if n_waves > 1:
            split_results = scratch.materialize(split_results)
            scratch.release(split_rows.rows)

    def compute_wave(wave_idx: int) -> DataFrame:
        start, end = (blocks.n_whole * n // n_waves for n in (wave_idx, wave_idx + 1))
        wave_blocks = left.where(col("block").between(start, end - 1))
        tile_results = map_block_pairs(
            wave_blocks, right, partial(_compare_in_blocks, condense=condense), schema
        )
        if split_results is not None:
            tile_results = tile_results.union(
                split_results.where(
                    bucket("book_id", blocks.n_whole).between(start, end - 1)
                )
            )
        return merge(
            tile_results.repartition(
                estimate_tasks(tile_results, estimated_rows / n_waves), *PAIR_KEYS
            )
        )

    if n_waves == 1:
        return compute_wave(0)
    with scratch:
        return materialize_in_waves(n_waves, compute_wave)


def _compare_in_blocks(
    left: TileBlock, right: TileBlock, condense: Callable
) -> Iterator[list]:
    targets = Block(*left.attached)
    history = Block(*right.attached)
    training_pairs = RatingPairs(left.ratings, right.ratings)
    target_pairs = RatingPairs(targets, history)
    user_ids = np.repeat(targets.user_ids, targets.sizes)
    for book_slice in weighted_batch_slices(
        training_pairs.per_book + target_pairs.per_book, COMPARISONS_PER_STEP
    ):
        target_idx, rated_idx = target_pairs.of(book_slice)
        if len(target_idx) == 0:
            continue
        rated_books = history.books[rated_idx]
        similarities = (
            -targets.centres[targets.books[target_idx]] * history.centres[rated_books]
        )
        cells, _, sums = training_pairs.sums(book_slice)
        if len(cells):
            position, found = lookup_sorted(
                cells, target_pairs.cells(target_idx, rated_idx)
            )
            similarities = np.where(
                found, (sums[position] + similarities).clip(-1, 1), similarities
            )
        unique_targets, inverse_idx = np.unique(target_idx, return_inverse=True)
        selected_idx, *columns = condense(
            inverse_idx,
            similarities,
            history.book_ids[rated_books],
            history.values[rated_idx],
        )
        yield [
            user_ids[unique_targets[selected_idx]],
            targets.book_ids[targets.books[unique_targets[selected_idx]]],
            *columns,
        ]


def _compare_with_stored_rows(
    targets: DataFrame,
    history: DataFrame,
    model: SimilarityRows,
    condense: Callable,
    schema: pa.Schema,
) -> DataFrame:
    def compare_tile(visits: pa.Table, tile_rows: pa.Table) -> pa.Table:
        if visits.num_rows == 0:
            return schema.empty_table()
        target_idx, rated_idx = get_comparison_indices(visits)
        other_ids, ratings = (
            flatten_list_array(visits[name])[rated_idx]
            for name in ("rated_book_id", "rated_rating")
        )
        selected_idx, *columns = condense(
            target_idx,
            _look_up(visits, tile_rows, target_idx, rated_idx),
            other_ids,
            ratings,
        )
        user_ids = np.repeat(
            visits["user_id"].to_numpy(), lengths(visits["target_book_id"])
        )
        return pa.table(
            [
                user_ids[selected_idx],
                flatten_list_array(visits["target_book_id"])[selected_idx],
                *columns,
            ],
            schema=schema,
        )

    with dropping_shuffles(targets.sparkSession):
        plan = VisitPlan.measure(targets, history, model.n_parts, model.max_entries)
    rows_by_tile = plan.deliveries(
        model.rows.select("book_id", "part", "other_ids", "similarities")
    )
    return (
        plan.visits(targets, history)
        .cogroup(rows_by_tile)
        .applyInArrow(compare_tile, from_arrow_schema(schema))
    )


def _look_up(
    visits: pa.Table, rows: pa.Table, target_idx: np.ndarray, rated_idx: np.ndarray
) -> np.ndarray:
    defaults = (
        -flatten_list_array(visits["target_centre"])[target_idx]
        * flatten_list_array(visits["rated_centre"])[rated_idx]
    )
    book_ids, row_idx = np.unique(
        flatten_list_array(visits["target_book_id"]), return_inverse=True
    )
    other_ids, column_idx = np.unique(
        flatten_list_array(visits["rated_book_id"]), return_inverse=True
    )
    stored_rows, stored_columns, stored_values = _lookup_stored_similarities(
        rows, book_ids, other_ids
    )
    if len(stored_values) == 0:
        return defaults
    cells = stored_rows * len(other_ids) + stored_columns
    order = np.argsort(cells, kind="stable")
    position, found = lookup_sorted(
        cells[order], row_idx[target_idx] * len(other_ids) + column_idx[rated_idx]
    )
    return np.where(found, stored_values[order][position], defaults)


def _lookup_stored_similarities(
    rows: pa.Table, book_ids: np.ndarray, other_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the stored similarities between two sorted sets of books as (row indices, column indices, values)."""
    sizes = lengths(rows["other_ids"])
    row_idx, has_row = (
        np.repeat(array, sizes)
        for array in lookup_sorted(book_ids, rows["book_id"].to_numpy())
    )
    column_idx, has_column = lookup_sorted(
        other_ids, flatten_list_array(rows["other_ids"])
    )
    mask = has_row & has_column
    return (
        row_idx[mask],
        column_idx[mask],
        flatten_list_array(rows["similarities"])[mask],
    )
