"""Parquet tables hash-partitioned by key, so that looking up a few keys reads only a few files.

Buckets are regular partition directories, so Spark's partition pruning applies. Files are sorted by key, so for
small lookups predicate pushdown also skips most pages within the matching files.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64
from pyspark.sql.types import DataType, StructType

from shelfrank import limits

BUCKET_COLUMN = "key_bucket"

# Bucket counts are powers of two, so a key's bucket under MAX_BUCKETS determines its bucket under any smaller count.
MIN_BUCKETS, MAX_BUCKETS = 16, 4096

# Maximum number of key values to push down to the Parquet reader.
MAX_PUSHDOWN_KEYS = 10


class WantedKeys(NamedTuple):
    """The lookup keys' ``buckets`` (out of ``MAX_BUCKETS``), plus their ``values`` if few enough to push down."""

    buckets: list[int]
    values: list | None

    @classmethod
    def of(cls, keys_df: DataFrame, key: str, dtype: DataType) -> "WantedKeys":
        """Aggregate any number of keys to one row per bucket. ``dtype`` is the key type in the stored table."""
        key_col = col(key).cast(dtype)
        bounds = (
            keys_df.filter(key_col.isNotNull())
            .groupBy(_hash_bucket(key_col, MAX_BUCKETS))
            .agg(F.min(key_col), F.max(key_col))
        )
        bounds = bounds.collect()
        can_push_down = len(bounds) <= MAX_PUSHDOWN_KEYS and all(
            min_key == max_key for _, min_key, max_key in bounds
        )
        return cls(
            [row[0] for row in bounds],
            [row[1] for row in bounds] if can_push_down else None,
        )


class HashLayout(NamedTuple):
    """The key column and bucket count of a hash-partitioned table."""

    key: str
    n_buckets: int

    @classmethod
    def fitting(cls, df: DataFrame, key: str) -> "HashLayout":
        """Choose a layout sized for ``df``. Triggers a count."""
        target_buckets = df.count() // limits.BUCKET_ROWS.of(df)
        return cls(
            key, min(max(MIN_BUCKETS, 1 << target_buckets.bit_length()), MAX_BUCKETS)
        )

    def write(self, df: DataFrame, path: str, within: Sequence[str] = ()) -> None:
        """Write ``df`` partitioned by ``within``, then by bucket. Spark splits skewed buckets across tasks."""
        partition_cols = [*within, BUCKET_COLUMN]
        bucketed_df = df.withColumn(
            BUCKET_COLUMN, _hash_bucket(col(self.key), self.n_buckets)
        ).hint("rebalance", *partition_cols)
        bucketed_df.sortWithinPartitions(*partition_cols, self.key).write.parquet(
            path, partitionBy=partition_cols
        )


class WrittenTable:
    """A Parquet directory exposed as the DataFrame ``rows``, with an optional hash ``layout``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: Sequence | None,
    ):
        self.layout = layout and HashLayout(*layout)
        stored_schema = (
            StructType([*schema]).add(BUCKET_COLUMN, "integer") if layout else schema
        )
        self._files = spark.read.schema(stored_schema).parquet(path)
        self.rows = self._files.select(*schema.names)

    def holding(self, lookup: WantedKeys | None) -> DataFrame:
        """Prune the table to the lookup keys' buckets. The result may also include rows for other keys."""
        if self.layout is None or lookup is None:
            return self.rows
        pruned_df = self._files.filter(
            col(BUCKET_COLUMN).isin(
                sorted({bucket % self.layout.n_buckets for bucket in lookup.buckets})
            )
        )
        if lookup.values is not None:
            pruned_df = pruned_df.filter(col(self.layout.key).isin(lookup.values))
        return pruned_df.select(*self.rows.columns)


def filter_by_keys(
    tables: Sequence[WrittenTable], keys_df: DataFrame
) -> list[DataFrame]:
    """Semi-join each table with ``keys_df``. All tables that have a layout must use the same key."""
    bucket_keys = [
        table.layout.key
        for table in tables
        if table.layout and table.layout.key in keys_df.columns
    ]
    lookup = (
        WantedKeys.of(
            keys_df, bucket_keys[0], tables[0].rows.schema[bucket_keys[0]].dataType
        )
        if bucket_keys
        else None
    )
    return [
        table.holding(lookup).join(keys_df, keys_df.columns, "left_semi")
        for table in tables
    ]


def _hash_bucket(key_col: Column, n_buckets: int) -> Column:
    # Use the high bits: tasks and tiles are assigned by the low bits of this hash and must not correlate with buckets.
    return (shiftrightunsigned(xxhash64(key_col), 40) % n_buckets).cast("int")
