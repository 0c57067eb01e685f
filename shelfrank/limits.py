"""Per-task size limits.

Limits control how work is partitioned, never which rows are processed. Each is a Spark config setting, so it
can be tuned to the cluster's executor size with ``--conf``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    """A default size limit and the Spark config key that overrides it."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the effective limit for the Spark session of ``df``."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Maximum rows per key in a single window or array; keys with more rows are treated as hot and split.
GROUP_ROWS = Limit("spark.shelfrank.groupRows", 100_000)

# Maximum values to collect and inline in a query plan as a literal, such as stop words.
LITERAL_VALUES = Limit("spark.shelfrank.literalValues", 2_000)

# Ratings per shard of an iterative fit. SVD shards may hold more if they reference at most this many ids.
SHARD_RATINGS = Limit("spark.shelfrank.shardRatings", 200_000)

# Ratings per task when computing exact item-based recommendations.
TILE_RATINGS = Limit("spark.shelfrank.tileRatings", 1_000_000)

# Pairwise rating products, or stored similarities, per collaborative-filtering task.
TILE_PAIRS = Limit("spark.shelfrank.tilePairs", 4_000_000)

# Books per catalogue partition; bounds the size of packed histories and similarity rows.
PARTITION_BOOKS = Limit("spark.shelfrank.partBooks", 250_000)

# Vector elements on each side of a nearest-neighbour task.
TILE_CELLS = Limit("spark.shelfrank.tileCells", 8_000_000)

# Rows per bucket directory of a table that is hash-partitioned by key.
BUCKET_ROWS = Limit("spark.shelfrank.bucketRows", 2_000_000)

# State keys per shuffle partition of a rating stream. Each key should grow to hold a few hundred current ratings.
STATE_SLOTS = Limit("spark.shelfrank.stateSlots", 256)
