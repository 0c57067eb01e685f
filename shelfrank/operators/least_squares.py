"""One half step of alternating least squares (ALS): solve for one side's factors with the other side's held fixed."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, collect_list, explode, struct

from shelfrank import limits
from shelfrank.functions.arrays import (
    CACHE_BLOCK_CELLS,
    flatten_list_array,
    batch_groups_by_size,
    matrix_to_list_array,
    batch_slices,
)
from shelfrank.operators.partitioning import (
    bucket,
    by_tile,
    n_pieces,
    parallelism,
    split_hot_keys,
    with_salt_counts,
)
from shelfrank.sources.scratch import ScratchArea

# Each row holds either an id's factor vector or the partial normal equations [A | b] for one chunk of its ratings.
_RESULT_DDL = "id long, solved boolean, vector array<double>"


@dataclass(frozen=True)
class RidgeProblems:
    """Ratings tiled by the ``id`` to solve for. ``needs`` lists the ``other`` ids whose factors each tile requires.

    Hot ids are salted across several tiles. Normal equations are sums over ratings, so the partial equations are
    added up and solved once, which gives the same vector as solving without salting.
    """

    ratings: DataFrame
    needs: DataFrame
    n_tiles: int
    has_pieces: bool
    scratch: ScratchArea

    @classmethod
    def build(
        cls, ratings: DataFrame, key: str, other_key: str, scratch: ScratchArea
    ) -> "RidgeProblems":
        """Partition and materialize the ratings once, for reuse in every half step of one side."""
        keyed_ratings = ratings.select(key, other_key, "rating").toDF(
            "id", "other", "rating"
        )
        skew_split = split_hot_keys(keyed_ratings, "id")
        n_tiles = max(
            parallelism(keyed_ratings),
            n_pieces(skew_split.n_rows, limits.SHARD_RATINGS.of(keyed_ratings)),
        )
        tile = (bucket("id", n_tiles) + bucket("other", col("pieces"))) % n_tiles
        tiled_ratings = with_salt_counts(
            keyed_ratings, skew_split.hot_keys, "id"
        ).withColumn("tile", tile)
        packed = by_tile(tiled_ratings, n_tiles).agg(
            collect_list(struct(*keyed_ratings.columns, "pieces")).alias("cells")
        )
        packed = scratch.materialize(
            packed.select(
                "tile", "cells.id", "cells.other", "cells.rating", "cells.pieces"
            )
        )
        required_ids = packed.select(
            "tile", explode(array_distinct("other")).alias("id")
        )
        return cls(packed, required_ids, n_tiles, skew_split.hot is not None, scratch)

    def solve(self, fixed_factors: DataFrame, reg_param: float) -> DataFrame:
        """Solve for each id's ``vector``, minimizing squared error plus ``reg_param * n_ratings * ||vector||^2``."""
        factors_by_tile = by_tile(self.needs.join(fixed_factors, "id"), self.n_tiles)
        tiles = by_tile(self.ratings, self.n_tiles).cogroup(factors_by_tile)
        results = tiles.applyInArrow(
            lambda ratings, factors: _solve_tile(ratings, factors, reg_param),
            _RESULT_DDL,
        )
        results = self.scratch.materialize(results)
        if self.has_pieces:
            hot_key_results = (
                results.filter("not solved")
                .groupBy("id")
                .applyInArrow(_solve_partial_equations, _RESULT_DDL)
            )
            results = results.filter("solved").union(
                self.scratch.materialize(hot_key_results)
            )
        return results.drop("solved")


def _solve_tile(
    ratings: pa.Table, fixed_factors: pa.Table, reg_param: float
) -> pa.Table:
    fixed_factors = fixed_factors.sort_by("id")
    factor_matrix = flatten_list_array(fixed_factors["vector"]).reshape(
        len(fixed_factors), -1
    )
    factor_idx = np.searchsorted(
        fixed_factors["id"].to_numpy(), flatten_list_array(ratings["other"])
    )
    values = flatten_list_array(ratings["rating"])
    ids, first_idx, group_idx = np.unique(
        flatten_list_array(ratings["id"]), return_index=True, return_inverse=True
    )
    is_unsplit = flatten_list_array(ratings["pieces"])[first_idx] == 1
    n_factors = factor_matrix.shape[1]
    results = []
    for batch, rating_idx in batch_groups_by_size(group_idx):
        n_ratings = rating_idx.shape[1]
        for sub_batch in batch_slices(
            len(batch), CACHE_BLOCK_CELLS // (max(n_ratings, n_factors) * n_factors)
        ):
            design_matrices = factor_matrix[factor_idx[rating_idx[sub_batch]]]
            equations = design_matrices.mT @ np.dstack(
                [design_matrices, values[rating_idx[sub_batch]]]
            )
            equations += reg_param * n_ratings * np.eye(n_factors, n_factors + 1)
            batch_ids = ids[batch[sub_batch]]
            unsplit_mask = is_unsplit[batch[sub_batch]]
            results.append(
                _results(
                    batch_ids[unsplit_mask],
                    True,
                    _solve_normal_equations(equations[unsplit_mask]),
                )
            )
            results.append(
                _results(
                    batch_ids[~unsplit_mask],
                    False,
                    equations[~unsplit_mask].reshape(-1, equations[0].size),
                )
            )
    return pa.Table.from_batches(results).combine_chunks()


def _solve_partial_equations(
    pieces: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in pieces:
        total = total + flatten_list_array(batch["vector"]).reshape(len(batch), -1).sum(
            axis=0
        )
    n_factors = int(np.sqrt(len(total)))
    yield _results(
        batch["id"][:1],
        True,
        _solve_normal_equations(total.reshape(1, n_factors, n_factors + 1)),
    )


def _solve_normal_equations(equations: np.ndarray) -> np.ndarray:
    return np.linalg.solve(equations[..., :-1], equations[..., -1:])[..., 0]


def _results(
    ids: np.ndarray | pa.Array, solved: bool, vectors: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "id": ids,
            "solved": np.full(len(ids), solved),
            "vector": matrix_to_list_array(vectors),
        }
    )
