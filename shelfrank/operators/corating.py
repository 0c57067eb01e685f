"""Item-item similarity between books, treating missing ratings as 0.

Cosine and Pearson similarity share one formula. Each book has a ``scale`` and a ``centre``, and

    similarity(a, b) = sum over users of (scale_a * rating_a) * (scale_b * rating_b) - centre_a * centre_b

where the centres are 0 for cosine. Only users who rated both books contribute to the sum, so it is a sparse
matrix product. It is computed tile by tile (see ``blocks``) and aggregated within each task.

The result is stored as *similarity rows*: a ``book_id``, its ``centre``, a catalogue partition ``part``,
and the arrays ``other_ids``, ``n_common`` and ``similarities`` for the books in that partition that have a user
in common with it, including the book itself. A book may have several rows for the same partition.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from shelfrank.functions.arrays import (
    to_list_array,
    top_k_per_group,
    lookup_sorted,
    quantize_scores,
    weighted_batch_slices,
)
from shelfrank.functions.numeric import order_by_score_desc
from shelfrank.operators.blocks import (
    COMPARISONS_PER_STEP,
    Block,
    BookBlocks,
    RatingPairs,
    TileBlock,
    map_block_pairs,
)
from shelfrank.operators.ordering import top_k
from shelfrank.operators.partitioning import n_pieces, estimate_tasks
from shelfrank.sources.scratch import materialize

METRICS = ("cosine", "pearson")

# For top-k search: the maximum number of blocks compared in the first wave, and the growth factor for later waves.
FIRST_WAVE_BLOCKS, WAVE_GROWTH = 8, 4

SIMILARITY_ROW_SCHEMA = pa.schema(
    [
        ("book_id", pa.int64()),
        ("centre", pa.float64()),
        ("part", pa.int64()),
        ("other_ids", pa.list_(pa.int64())),
        ("n_common", pa.list_(pa.int64())),
        ("similarities", pa.list_(pa.float64())),
    ]
)


class SimilarityRows(NamedTuple):
    """Similarity rows, an upper bound on their number of entries, and the number of catalogue partitions.

    All-pairs results also carry the ``blocks`` they are computed from, until the rows are persisted.
    """

    rows: DataFrame
    max_entries: float
    n_parts: int
    blocks: BookBlocks | None = None


def compute_book_scales(ratings: DataFrame, metric: str) -> DataFrame:
    """Return ``n_readers``, ``scale`` and ``centre`` per rated book. For Pearson, zero variance gives scale 0."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {', '.join(METRICS)}, not '{metric}'")
    n_readers = count("*")
    rating_sum = F.sum("rating")
    sum_squares = F.sum(col("rating") * col("rating"))
    scale = 1 / sqrt(sum_squares)
    centre = lit(0.0)
    if metric == "pearson":
        n_users = ratings.select("user_id").distinct().count()
        scaled_variance = sum_squares * n_users - rating_sum * rating_sum
        has_variance = ((n_readers < n_users) | (F.min("rating") < F.max("rating"))) & (
            scaled_variance > 0
        )
        scale = when(
            has_variance, sqrt(try_divide(lit(n_users), scaled_variance))
        ).otherwise(0.0)
        centre = when(
            has_variance, try_divide(rating_sum, sqrt(scaled_variance))
        ).otherwise(0.0)
    return ratings.groupBy("book_id").agg(
        n_readers.alias("n_readers"), scale.alias("scale"), centre.alias("centre")
    )


def scale_ratings(ratings: DataFrame, scales: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each rating's scaled ``value``, its book's ``centre`` and any ``extra_cols``."""
    return ratings.join(scales, "book_id").selectExpr(
        "user_id", "book_id", "rating * scale as value", "centre", *extra_cols
    )


def compute_similarity_rows(
    targets: DataFrame,
    history: DataFrame,
    scales: DataFrame,
    n_parts: int,
    keep: int | None = None,
) -> SimilarityRows:
    """Compute similarity rows between the books in ``targets`` and ``history``, both outputs of ``scale_ratings``.

    If ``keep`` is set, each task prunes the similarities that cannot be in a book's top ``keep``.
    """
    left = BookBlocks.of(targets, n_parts)
    right = left if history is targets else BookBlocks.of(history, n_parts)
    n_comparisons = max(1.0, left.n_ratings * right.typical_history)
    multiply = partial(_multiply_tile, n_parts=n_parts, keep=keep, upwards_only=False)
    if keep is None:
        rows = map_block_pairs(left.whole, right.whole, multiply, SIMILARITY_ROW_SCHEMA)
    else:
        n_entries = min(
            n_comparisons,
            left.n_books * min(right.n_whole, FIRST_WAVE_BLOCKS) * (keep + 1),
        )
        n_tasks = estimate_tasks(targets, n_entries)
        rows = _compute_top_k_candidate_rows(
            left, right, scales, multiply, keep + 1, n_tasks
        )
    if left.n_slices or right.n_slices:
        rows = rows.unionByName(compute_split_book_rows(left, right, scales, keep))
    if keep is not None:
        # Few entries remain per book. Repartition them while packed in arrays so ranking needs no further shuffle.
        rows = rows.repartition(n_tasks, "book_id")
    return SimilarityRows(rows, n_comparisons, n_parts, left if left is right else None)


def whole_rows(blocks: BookBlocks, lower_id: float, upper_id: float) -> DataFrame:
    """Similarity rows of the undivided books with ids ``after`` one bound and ``up_to`` another, with all undivided."""
    multiply = partial(
        _multiply_tile,
        n_parts=blocks.n_parts,
        upwards_only=False,
        id_range=(lower_id, upper_id),
    )
    return map_block_pairs(blocks.whole, blocks.whole, multiply, SIMILARITY_ROW_SCHEMA)


def compute_split_book_pairs(
    block_pairs: Iterable[tuple[DataFrame, DataFrame]],
    scales: DataFrame,
    n_parts: int = 1,
    upwards_only: bool = False,
) -> DataFrame:
    """Compute pairwise similarities for (left, right) block tables by summing partial products across tiles.

    Returns one row per pair, as in ``explode_similarity_rows``. With ``upwards_only``, each book is compared
    only with books that have a higher id.
    """
    multiply = partial(
        _multiply_tile, n_parts=n_parts, upwards_only=upwards_only, is_whole=False
    )
    return (
        explode_similarity_rows(
            DataFrame.union(
                *(
                    map_block_pairs(*blocks, multiply, SIMILARITY_ROW_SCHEMA)
                    for blocks in block_pairs
                )
            )
        )
        .groupBy("book_id", "centre", "part", "other_id")
        .agg(F.sum("n_common").alias("n_common"), F.sum("similarity").alias("product"))
        .join(
            scales.selectExpr("book_id as other_id", "centre as other_centre"),
            "other_id",
        )
        .withColumn(
            "similarity",
            expr("greatest(-1d, least(1d, product - centre * other_centre))"),
        )
    )


def compute_split_book_rows(
    left: BookBlocks, right: BookBlocks, scales: DataFrame, keep: int | None = None
) -> DataFrame:
    """Compute similarity rows for pairs involving a split book, aggregating the partial sums of its slices."""
    pairs = compute_split_book_pairs(
        [(left.divided, right.packed), (left.whole, right.divided)],
        scales,
        right.n_parts,
    )
    if keep is not None:
        pairs = top_k(
            pairs, ["book_id"], order_by_score_desc("similarity", "other_id"), keep + 1
        )
    entries = map(F.array, ("other_id", "n_common", "similarity"))
    return pairs.select("book_id", "centre", "part", *entries).toDF(
        *SIMILARITY_ROW_SCHEMA.names
    )


def explode_similarity_rows(rows: DataFrame) -> DataFrame:
    """Explode similarity rows into one row per book pair, with ``other_id``, ``n_common`` and ``similarity``."""
    entries = arrays_zip(
        col("other_ids").alias("other_id"),
        "n_common",
        col("similarities").alias("similarity"),
    )
    return rows.select("book_id", "centre", "part", inline(entries))


def nearest_books(pairs: DataFrame, top_n: int) -> DataFrame:
    """Return each book's ``top_n`` nearest neighbours with a positive ``similarity``, excluding itself."""
    neighbours = pairs.filter(
        (col("book_id") != col("other_id")) & (col("similarity") > 0)
    )
    return top_k(
        neighbours, ["book_id"], order_by_score_desc("similarity", "other_id"), top_n
    ).selectExpr("book_id", "rank", "other_id as similar_book_id", "similarity")


def _compute_top_k_candidate_rows(
    left: BookBlocks,
    right: BookBlocks,
    scales: DataFrame,
    multiply: Callable,
    k: int,
    n_tasks: int,
) -> DataFrame:
    """Compute similarity rows for unsplit blocks, pruned to a superset of each book's top ``k`` a few times its size.

    Blocks are compared in growing waves. A book's k-th entry so far is the threshold (``bar``) later entries must beat.
    """
    wave_ends = [right.n_whole]
    while wave_ends[0] > FIRST_WAVE_BLOCKS:
        wave_ends.insert(0, n_pieces(wave_ends[0], WAVE_GROWTH))
    rows = map_block_pairs(
        left.whole,
        right.whole.filter(col("block") < wave_ends[0]),
        multiply,
        SIMILARITY_ROW_SCHEMA,
    )
    for start, end in pairwise(wave_ends):
        pairs = explode_similarity_rows(rows.repartition(n_tasks, "book_id"))
        entry = struct("other_id", "n_common", "similarity")
        top_entries = materialize(
            top_k(pairs, ["book_id"], order_by_score_desc("similarity", "other_id"), k)
            .groupBy("book_id", "centre", "part")
            .agg(
                collect_list(entry).alias("entries"),
                F.max(when(col("rank") == k, entry)).alias("bar"),
            )
        )
        thresholds = scales.select("book_id").join(
            top_entries.select("book_id", "bar.*").dropna(), "book_id", "left"
        )
        left_with_thresholds = left.attach(thresholds, _build_threshold_arrays)[
            0
        ].filter(col("block") < left.n_whole)
        wave_rows = map_block_pairs(
            left_with_thresholds,
            right.whole.filter(col("block").between(start, end - 1)),
            multiply,
            SIMILARITY_ROW_SCHEMA,
        )
        entry_cols = "entries.other_id", "entries.n_common", "entries.similarity"
        rows = wave_rows.union(
            top_entries.select("book_id", "centre", "part", *entry_cols)
        )
    return rows


def _build_threshold_arrays(bars: pa.Table, block: Block) -> list[np.ndarray]:
    """Return the quantized score and tie-breaking id that each book's entries must beat.

    A book missing from ``bars`` belongs to another replica of the block and gets an infinite threshold.
    """
    score_keys = np.full(len(block.book_ids), np.inf)
    other_ids = np.zeros(len(block.book_ids), np.int64)
    book_idx, in_block = lookup_sorted(block.book_ids, bars["book_id"].to_numpy())
    score_keys[book_idx[in_block]] = quantize_scores(
        bars["similarity"].fill_null(-np.inf).to_numpy()
    )[in_block]
    other_ids[book_idx[in_block]] = bars["other_id"].fill_null(0).to_numpy()[in_block]
    return [score_keys, other_ids]


def _multiply_tile(
    targets: TileBlock,
    history: TileBlock,
    n_parts: int,
    upwards_only: bool,
    keep: int | None = None,
    is_whole: bool = True,
    id_range: tuple[float, float] = (-np.inf, np.inf),
) -> Iterator[list]:
    """Yield the similarity rows of one tile. Unless both blocks are unsplit, the values are only partial sums."""
    left, right = targets.ratings, history.ratings
    comparisons = RatingPairs(left, right)
    start, end = (
        int(np.searchsorted(left.book_ids, bound, side="right")) for bound in id_range
    )
    for batch in weighted_batch_slices(
        comparisons.per_book[start:end], COMPARISONS_PER_STEP
    ):
        book_slice = slice(start + batch.start, start + batch.stop)
        flat_idx, n_common, values = comparisons.sums(book_slice, upwards_only)
        if len(flat_idx) == 0:
            continue
        rows, columns = np.divmod(flat_idx, len(right.book_ids))
        if is_whole:
            values = (values - left.centres[rows] * right.centres[columns]).clip(-1, 1)
        if targets.attached:
            score_keys, (threshold_keys, threshold_ids) = quantize_scores(values), (
                array[rows] for array in targets.attached
            )
            beats_threshold = (score_keys > threshold_keys) | (
                (score_keys == threshold_keys)
                & (right.book_ids[columns] < threshold_ids)
            )
            rows, columns, n_common, values = (
                array[beats_threshold] for array in (rows, columns, n_common, values)
            )
        if keep is not None:
            # Keep one extra entry because the results include the book itself.
            top_idx = top_k_per_group(rows - book_slice.start, values, keep + 1)[0]
            rows, columns, n_common, values = (
                array[top_idx] for array in (rows, columns, n_common, values)
            )
        book_idx, sizes = np.unique(rows, return_counts=True)
        entries = (
            to_list_array(array, sizes)
            for array in (right.book_ids[columns], n_common, values)
        )
        yield [
            left.book_ids[book_idx],
            left.centres[book_idx],
            np.full(len(book_idx), history.number % n_parts),
            *entries,
        ]
