"""Recommend from short neighbour lists: each rated book votes for its neighbours.

Each rating produces one vote per neighbour, so votes are aggregated within tasks to avoid shuffling them.
A task receives a partition of users and one copy of each neighbour list they need, however popular the book.
It processes the users in small batches, so that many users can share those copies.
Users with too many ratings for this (hot keys) fall back to regular joins, which are distributed across the cluster.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, lit, size, struct
from pyspark.sql.pandas.types import from_arrow_schema

from shelfrank import limits
from shelfrank.functions.arrays import (
    top_k_per_group,
    flatten_list_array,
    lengths,
    lookup_sorted,
    ranges,
    quantize_scores,
    weighted_batch_slices,
    starts,
)
from shelfrank.functions.numeric import MIN_RATING, order_by_score_desc
from shelfrank.operators.cleaning import PAIR_KEYS
from shelfrank.operators.lists import select_top_books
from shelfrank.operators.ordering import top_k
from shelfrank.operators.partitioning import (
    bucket,
    by_tile,
    find_hot_keys,
    n_pieces,
    parallelism,
    salted_join,
    split_hot_keys,
)
from shelfrank.sources.scratch import materialize

# Votes per batch, and total votes per task as a multiple of ``limits.TILE_PAIRS``.
VOTES_PER_STEP, TILE_GROWTH = 500_000, 4

LIST_SCHEMA = pa.schema(
    [
        ("user_id", pa.int64()),
        ("rank", pa.int32()),
        ("book_id", pa.int64()),
        ("score", pa.float64()),
    ]
)


@dataclass(frozen=True)
class VotingRule:
    """A rule for aggregating votes into a score: the sum of their values divided by the sum of their weights.

    ``vote`` maps a similarity and a rating to a value and a weight, and must accept both Spark columns and
    NumPy arrays. Only books rated at least ``min_rating`` vote. If ``n_nearest`` is set, each candidate
    counts only that many votes, from the most similar books.
    """

    vote: Callable
    n_nearest: int | None = None
    min_rating: float = MIN_RATING
    min_score: float = 0.0


def aggregate_votes(
    rule: VotingRule,
    history: DataFrame,
    neighbours: DataFrame,
    top_n: int,
    exclude_seen: bool,
) -> DataFrame:
    """Build top-N lists from ``neighbours``, which must have a bounded number of rows per ``book_id``."""
    entries = collect_list(struct("similar_book_id", "similarity"))
    neighbour_lists = materialize(
        neighbours.groupBy("book_id").agg(entries.alias("entries"))
    )
    history_split = split_hot_keys(history.select(*PAIR_KEYS, "rating"), "user_id")
    n_votes = history_split.n_rows * (
        neighbour_lists.agg(F.max(size("entries"))).first()[0] or 0
    )
    n_tiles = max(
        parallelism(history),
        n_pieces(n_votes, TILE_GROWTH * limits.TILE_PAIRS.of(history)),
    )

    tiled_history = history_split.ordinary.withColumn(
        "tile", bucket("user_id", n_tiles)
    )
    required_books = (
        tiled_history.where(col("rating") >= rule.min_rating)
        .select("tile", "book_id")
        .distinct()
    )
    tiled_neighbours = required_books.join(neighbour_lists, "book_id").select(
        "tile", "book_id", "entries.similar_book_id", "entries.similarity"
    )
    recommendations = (
        by_tile(tiled_history, n_tiles)
        .cogroup(by_tile(tiled_neighbours, n_tiles))
        .applyInArrow(
            lambda left, right: _aggregate_tile_votes(
                rule, left, right, top_n, exclude_seen
            ),
            from_arrow_schema(LIST_SCHEMA),
        )
    )
    if history_split.hot is None:
        return recommendations
    exploded = neighbour_lists.select("book_id", inline("entries"))
    return recommendations.unionByName(
        aggregate_votes_with_joins(
            rule, history_split.hot, exploded, top_n, exclude_seen
        )
    )


def aggregate_votes_with_joins(
    rule: VotingRule,
    history: DataFrame,
    neighbours: DataFrame,
    top_n: int,
    exclude_seen: bool,
) -> DataFrame:
    """Build top-N lists using joins, with one row per vote. Supports histories and neighbour lists of any length."""
    voters = history.where(col("rating") >= rule.min_rating)
    votes = salted_join(
        voters,
        neighbours,
        "book_id",
        find_hot_keys(voters, ["book_id"]),
        deal_by="user_id",
    )
    votes = votes.selectExpr(
        "user_id",
        "similar_book_id as book_id",
        "book_id as voter",
        "similarity",
        "rating",
    )
    if rule.n_nearest:
        votes = top_k(
            votes, PAIR_KEYS, order_by_score_desc("similarity", "voter"), rule.n_nearest
        )
    value, weight = rule.vote(col("similarity"), col("rating"))
    scores = votes.groupBy(*PAIR_KEYS).agg(
        (F.sum(value) / F.sum(lit(weight))).alias("score")
    )
    return select_top_books(
        scores.where(col("score") >= rule.min_score),
        top_n,
        history if exclude_seen else None,
    )


def _aggregate_tile_votes(
    rule: VotingRule,
    history: pa.Table,
    neighbours: pa.Table,
    top_n: int,
    exclude_seen: bool,
) -> pa.Table:
    if neighbours.num_rows == 0:
        return LIST_SCHEMA.empty_table()
    history = history.sort_by("user_id")
    neighbours = neighbours.sort_by("book_id")
    results = []
    n_ratings = np.unique(history["user_id"].to_numpy(), return_counts=True)[1]
    offsets = np.append(0, np.cumsum(n_ratings))
    book_ids = neighbours["book_id"].to_numpy()
    for user_slice in weighted_batch_slices(
        n_ratings * lengths(neighbours["similarity"]).max(), VOTES_PER_STEP
    ):
        batch = history[offsets[user_slice.start] : offsets[user_slice.stop]]
        list_idx, has_list = lookup_sorted(book_ids, batch["book_id"].to_numpy())
        if has_list.any():
            results.append(
                _aggregate_batch_votes(
                    rule,
                    batch,
                    neighbours.take(np.unique(list_idx[has_list])),
                    top_n,
                    exclude_seen,
                )
            )
    return pa.concat_tables([LIST_SCHEMA.empty_table(), *results])


def _aggregate_batch_votes(
    rule: VotingRule,
    history: pa.Table,
    neighbours: pa.Table,
    top_n: int,
    exclude_seen: bool,
) -> pa.Table:
    """Build top-N lists for a batch of complete user histories. ``neighbours`` must be sorted by ``book_id``."""
    sizes = lengths(neighbours["similarity"])
    similarities = flatten_list_array(neighbours["similarity"])
    book_ids, candidate_idx = np.unique(
        flatten_list_array(neighbours["similar_book_id"]), return_inverse=True
    )
    user_ids, user_idx = np.unique(history["user_id"].to_numpy(), return_inverse=True)
    rated_ids = history["book_id"].to_numpy()
    ratings = history["rating"].to_numpy()

    list_idx, has_list = lookup_sorted(neighbours["book_id"].to_numpy(), rated_ids)
    votes_per_rating = np.where(
        has_list & (ratings >= rule.min_rating), sizes[list_idx], 0
    )
    rating_idx, entry_idx = np.repeat(
        np.arange(len(ratings)), votes_per_rating
    ), ranges(starts(sizes)[list_idx], votes_per_rating)
    # Sort votes by user, then by candidate book, then by descending similarity.
    entry_rank = np.argsort(np.lexsort((-quantize_scores(similarities), candidate_idx)))
    order = np.argsort(
        user_idx[rating_idx] * len(candidate_idx) + entry_rank[entry_idx]
    )
    rating_idx, entry_idx = rating_idx[order], entry_idx[order]
    pair_keys, n_votes = np.unique(
        user_idx[rating_idx] * len(book_ids) + candidate_idx[entry_idx],
        return_counts=True,
    )

    is_nearest = ranges(np.zeros_like(n_votes), n_votes) < (rule.n_nearest or np.inf)
    value, weight = (
        np.add.reduceat(terms * is_nearest, starts(n_votes))
        for terms in rule.vote(similarities[entry_idx], ratings[rating_idx])
    )
    scores = value / weight
    eligible = scores >= rule.min_score
    if exclude_seen:
        seen_idx, is_candidate = lookup_sorted(book_ids, rated_ids)
        pair_idx, is_scored = lookup_sorted(
            pair_keys, user_idx * len(book_ids) + seen_idx
        )
        eligible[pair_idx[is_candidate & is_scored]] = False
    (rows, columns), scores = (
        np.divmod(pair_keys[eligible], len(book_ids)),
        scores[eligible],
    )
    top_idx, rank = top_k_per_group(rows, scores, top_n)
    return pa.table(
        [user_ids[rows[top_idx]], rank, book_ids[columns[top_idx]], scores[top_idx]],
        schema=LIST_SCHEMA,
    )
