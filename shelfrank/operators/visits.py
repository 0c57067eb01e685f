"""Co-partition user histories with the target books that those users are paired with.

Item-based filtering compares a *target* book with every book in a user's history. A plain join would
produce one row per comparison. Instead, targets are hash-partitioned into blocks and the catalogue into
parts, and a history is sent once, as arrays, to each block that holds one of the user's targets (a *visit*).
A tile is a (block, part) pair, sized by the number of comparisons it has to make:

- histories are split by part, which bounds the size of every array;
- a target with too many users is salted across several blocks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from shelfrank import limits
from shelfrank.functions.arrays import flatten_list_array, lengths, ranges, starts
from shelfrank.operators.activity import rating_counts
from shelfrank.operators.partitioning import (
    bucket,
    by_tile,
    each_of,
    find_hot_keys,
    n_pieces,
    parallelism,
    salted_join,
    with_salt_counts,
)


@dataclass(frozen=True)
class VisitPlan:
    """A plan for partitioning the comparisons between targets and histories into tiles."""

    n_comparisons: float
    n_blocks: int
    n_parts: int
    divided_books: DataFrame | None
    long_histories: DataFrame | None

    @classmethod
    def measure(
        cls,
        targets: DataFrame,
        history: DataFrame,
        n_parts: int,
        n_extra_values: float = 0,
    ) -> "VisitPlan":
        """Size the tiles with a single aggregation over two tables of ``user_id`` and ``book_id``.

        ``n_extra_values`` is the number of values that ``deliveries`` will send to the tiles, which must also fit.
        """
        count = col("n_ratings").cast("double")
        per_book, per_user = (
            when(col("entity") == entity, count) for entity in ("book", "user")
        )
        stats = (
            rating_counts(targets, ["book"])
            .unionByName(rating_counts(history, ["user"]))
            .agg(
                F.sum(per_book),
                F.max(per_book),
                F.sum(per_user * count) / F.sum(per_user),
                F.max(per_user),
            )
        )
        n_targets, max_book_users, typical_history_size, max_history_size = (
            value or 1.0 for value in stats.first()
        )
        budget = limits.TILE_PAIRS.of(history) * n_parts
        n_comparisons = n_targets * typical_history_size
        n_blocks = max(
            n_pieces(max(n_comparisons, n_extra_values), budget),
            n_pieces(parallelism(history), n_parts),
        )
        user_limit = n_pieces(budget / 4, typical_history_size)
        history_limit = n_pieces(budget, n_blocks)
        return cls(
            n_comparisons,
            n_blocks,
            n_parts,
            (
                find_hot_keys(targets, ["book_id"], user_limit)
                if max_book_users > user_limit
                else None
            ),
            (
                find_hot_keys(history, ["user_id"], history_limit)
                if max_history_size > history_limit
                else None
            ),
        )

    def visits(self, targets: DataFrame, history: DataFrame) -> GroupedData:
        """Group by tile, with one row per user. Other columns become ``target_*`` and ``rated_*`` arrays.

        The arrays are sorted by ``book_id``. ``target_divided`` flags books that are salted across several blocks.
        """
        target_blocks = (
            with_salt_counts(targets, self.divided_books, "book_id")
            .withColumn("block", self._block(bucket("user_id", col("pieces"))))
            .withColumn("divided", col("pieces") > 1)
            .drop("pieces")
        )
        history_parts = history.withColumn("part", bucket("book_id", self.n_parts))
        packed = _pack(target_blocks, "block", "target"), _pack(
            history_parts, "part", "rated"
        )
        return self._by_tile(
            salted_join(*packed, "user_id", self.long_histories, deal_by="block")
        )

    def deliveries(self, df: DataFrame) -> GroupedData:
        """Group rows with a target ``book_id`` and a ``part`` by tile, replicating salted books to all their blocks."""
        with_salts = with_salt_counts(df, self.divided_books, "book_id")
        replicated = with_salts.withColumn(
            "piece", each_of(least("pieces", lit(self.n_blocks)))
        )
        return self._by_tile(replicated.withColumn("block", self._block(col("piece"))))

    def _block(self, salt: Column) -> Column:
        return (bucket("book_id", self.n_blocks) + salt) % self.n_blocks

    def _by_tile(self, df: DataFrame) -> GroupedData:
        tile = col("block") * self.n_parts + col("part")
        return by_tile(df.withColumn("tile", tile), self.n_blocks * self.n_parts)


def get_comparison_indices(visits: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into the flattened target and rated book arrays for every comparison in a tile."""
    n_targets = lengths(visits["target_book_id"])
    n_rated = lengths(visits["rated_book_id"])
    offsets, sizes = (
        np.repeat(array, n_targets) for array in (starts(n_rated), n_rated)
    )
    return np.repeat(np.arange(len(offsets)), sizes), ranges(offsets, sizes)


def _pack(df: DataFrame, key: str, prefix: str) -> DataFrame:
    fields = [
        "book_id",
        *(name for name in df.columns if name not in ("user_id", "book_id", key)),
    ]
    return (
        df.groupBy("user_id", key)
        .agg(sort_array(collect_list(struct(*fields))).alias("packed"))
        .selectExpr(
            "user_id", key, *(f"packed.{name} as {prefix}_{name}" for name in fields)
        )
    )
