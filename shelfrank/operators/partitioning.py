"""Partitioning and salting utilities for data with skewed keys."""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfrank import limits
from shelfrank.sources.scratch import materialize

# Above this many tiles, each task processes several tiles sequentially.
MAX_TASKS = 100_000

# Number of narrow rows, such as ratings, that one task can comfortably sort.
ROWS_PER_TASK = 4_000_000

# Operators pipelined after a shuffle by key, such as aggregates and sorts, hold about this many copies of a partition.
PIPELINED_STEPS = 4

# Tables with up to this many narrow rows, such as hot keys, are broadcast; larger ones use a shuffle join.
MAX_BROADCAST_KEYS = 500_000


def parallelism(rows: DataFrame) -> int:
    """Return the number of tasks needed to use every core in the cluster."""
    return rows.sparkSession.sparkContext.defaultParallelism


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the partition count for a shuffle before expensive work. AQE does not coalesce an explicit count."""
    return max(
        parallelism(rows),
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def n_pieces(size: float, limit: float) -> int:
    """Return the number of chunks of at most ``limit`` needed to hold ``size``, with a minimum of one."""
    return max(1, math.ceil(size / limit))


def estimate_tasks(rows: DataFrame, n_rows: float) -> int:
    """Estimate the number of tasks needed to use all cores and process ``n_rows`` narrow rows."""
    return min(MAX_TASKS, max(parallelism(rows), n_pieces(n_rows, ROWS_PER_TASK)))


def estimate_pipelined_tasks(rows: DataFrame, n_rows: float) -> int:
    """Like ``estimate_tasks``, for rows that pass through several aggregates and sorts in one task."""
    return estimate_tasks(rows, PIPELINED_STEPS * n_rows)


def bucket(key: Column | str, n_buckets: Column | int) -> Column:
    """Hash the key to a bucket from 0 to ``n_buckets - 1``. The result is deterministic across task retries."""
    return pmod(xxhash64(key), lit(n_buckets))


def assign_wave(key: str, n_waves: int) -> Column:
    """Hash an id to a wave independently of its ``bucket``, so that every wave covers all tiles."""
    return pmod(xxhash64(lit("wave"), col(key).try_cast("long")), lit(n_waves))


def materialize_in_waves(n_waves: int, wave: Callable[[int], DataFrame]) -> DataFrame:
    """Union all waves. Each is materialized, and its shuffle files are released, before the next starts."""
    return reduce(
        DataFrame.union,
        (materialize(wave(wave_index)) for wave_index in range(n_waves)),
    )


def each_of(n: Column | int) -> Column:
    """Return a generator expression that replicates the row once for each index from 0 to ``n - 1``."""
    return explode(sequence(lit(0).cast("long"), lit(n) - 1))


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a table of narrow, fixed-width rows if its row count is small enough."""
    return broadcast(rows) if n_rows <= MAX_BROADCAST_KEYS else rows


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], limit: int | None = None
) -> DataFrame | None:
    """Return the keys with too many rows for one task, or None if there are none.

    The ``pieces`` column is the number of salt buckets needed to split each key into at most ``limit`` rows each.
    """
    return _measure_key_skew(rows, keys, limit or limits.GROUP_ROWS.of(rows))[1]


class Groups(NamedTuple):
    """A DataFrame split by key skew into ``ordinary`` rows and, if any keys are skewed, ``hot`` rows."""

    key: str
    n_rows: int
    ordinary: DataFrame
    hot: DataFrame | None = None
    hot_keys: DataFrame | None = None

    @property
    def n_tasks(self) -> int:
        """The number of tasks needed to use all cores and process all rows."""
        return estimate_pipelined_tasks(self.ordinary, self.n_rows)

    def of(self, rows: DataFrame) -> "Groups":
        """Split another DataFrame with the same key column by the same hot keys."""
        if self.hot_keys is None:
            return self._replace(ordinary=rows)
        ordinary, hot = (
            rows.join(self.hot_keys, self.key, how)
            for how in ("left_anti", "left_semi")
        )
        return self._replace(ordinary=ordinary, hot=hot)

    def gathered(self) -> "Groups":
        """Repartition the ordinary rows by key, so that later operations on that key need no shuffle."""
        return self._replace(ordinary=self.ordinary.repartition(self.n_tasks, self.key))

    def map(self, step: Callable[[DataFrame], DataFrame]) -> "Groups":
        """Apply a transformation to both parts. It must be safe for groups of any size."""
        return self._replace(
            ordinary=step(self.ordinary),
            hot=None if self.hot is None else step(self.hot),
        )

    def united(self) -> DataFrame:
        """Union the ordinary and hot rows into one DataFrame."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )


def split_hot_keys(rows: DataFrame, key: str) -> Groups:
    """Separate the rows whose keys are too frequent for one task from the rest."""
    n_rows, hot_keys = _measure_key_skew(rows, [key], limits.GROUP_ROWS.of(rows))
    return Groups(key, n_rows, rows, hot_keys=hot_keys).of(rows)


def with_salt_counts(rows: DataFrame, hot: DataFrame | None, key: str) -> DataFrame:
    """Add ``pieces``, the key's salt bucket count from ``find_hot_keys``, defaulting to 1 for other keys."""
    if hot is None:
        return rows.withColumn("pieces", lit(1))
    return rows.join(hot, key, "left").fillna(1, "pieces")


def salted_join(
    salted_df: DataFrame,
    replicated_df: DataFrame,
    key: str,
    hot: DataFrame | None,
    deal_by: str,
) -> DataFrame:
    """Inner join with salting, so that a hot key's output is spread over many tasks even if its input is small.

    A hot key's rows in ``salted_df`` are salted by a hash of ``deal_by``; its rows in ``replicated_df`` are
    replicated to every salt bucket.
    """
    if hot is None:
        return salted_df.join(replicated_df, key)
    sides = (
        with_salt_counts(df, hot, key).withColumn("salt", salt).drop("pieces")
        for df, salt in (
            (salted_df, bucket(deal_by, col("pieces"))),
            (replicated_df, each_of(col("pieces"))),
        )
    )
    salted_df, replicated_df = (
        df.repartition(get_shuffle_partitions(df), key, "salt") for df in sides
    )
    # Force a sort-merge join: Spark's size estimate ignores the replication, so it could wrongly choose a broadcast.
    return salted_df.join(replicated_df.hint("merge"), [key, "salt"]).drop("salt")


def salted_many_to_many_join(
    salted_df: DataFrame, replicated_df: DataFrame, key: str, deal_by: str
) -> DataFrame:
    """Run a many-to-many ``salted_join``, detecting hot keys by output row count instead of input row count."""
    key_counts = (
        salted_df.groupBy(key)
        .count()
        .join(replicated_df.groupBy(key).agg(count("*").alias("n_copied")), key)
    )
    n_salts = least(
        "count", ceil(col("count") / limits.TILE_PAIRS.of(salted_df) * col("n_copied"))
    )
    hot_keys = materialize(
        key_counts.select(key, n_salts.alias("pieces")).filter("pieces > 1")
    )
    n_hot = hot_keys.count()
    return salted_join(
        salted_df,
        replicated_df,
        key,
        broadcast_if_small(hot_keys, n_hot) if n_hot else None,
        deal_by,
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregated lookup table to rows whose join key may be skewed.

    Spark broadcasts the lookup if it is small, and otherwise splits hot keys with an AQE skew join. That
    only applies if both sides come directly from a shuffle, and an aggregate that is already partitioned
    by the join key would not be shuffled again. The rebalance hint discards that partitioning.
    """
    return rows.join(lookup.hint("rebalance"), on, how)


def by_tile(rows: DataFrame, n_tiles: int | None, column: str = "tile") -> GroupedData:
    """Repartition with ``deal_tiles`` and group by tile."""
    return deal_tiles(rows, n_tiles, column).groupBy(column)


def deal_tiles(rows: DataFrame, n_tiles: int | None, column: str = "tile") -> DataFrame:
    """Repartition by tile for work that is far more expensive than the data size suggests.

    The partition count is explicit so that AQE does not coalesce it. Tiles numbered from 0 to
    ``n_tiles - 1`` each get their own partition, since hash collisions would leave some tasks idle.
    """
    # Assign new expression ids: a cogroup drops columns that both sides inherit from the same DataFrame.
    rows = rows.toDF(*rows.columns)
    if n_tiles is None or n_tiles > MAX_TASKS:
        return rows.repartition(
            MAX_TASKS if n_tiles else get_shuffle_partitions(rows), column
        )
    int_keyed_df = rows.withColumn(column, col(column).cast("int"))
    return int_keyed_df.repartitionById(n_tiles, column)


def spread(rows: DataFrame, key: str, n_output_rows: float | None = None) -> DataFrame:
    """Repartition before expensive per-row work if the input has too few files to use all cores.

    If the estimated ``n_output_rows`` of that work is given, always repartition, so that the output can be grouped
    by the key in bounded partitions without another shuffle.
    """
    if n_output_rows is not None:
        return rows.repartition(estimate_tasks(rows, n_output_rows), key)
    n_tasks = parallelism(rows)
    return rows.repartition(n_tasks, key) if len(rows.inputFiles()) < n_tasks else rows


def _measure_key_skew(
    rows: DataFrame, keys: Sequence[str], limit: int
) -> tuple[int, DataFrame | None]:
    key_counts = rows.dropna(subset=list(keys)).groupBy(*keys).count()
    is_hot = col("count") > limit
    n_rows, n_hot = key_counts.agg(F.sum("count"), count_if(is_hot)).first()
    if n_hot == 0:
        return n_rows or 0, None
    hot_keys = materialize(
        key_counts.filter(is_hot).select(
            *keys, ceil(col("count") / limit).alias("pieces")
        )
    )
    return n_rows, broadcast_if_small(hot_keys, n_hot)
