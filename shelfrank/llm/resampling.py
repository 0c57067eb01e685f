"""Select documents similar to a target dataset using importance resampling (Xie et al., 2023).

Both datasets are represented by hashed n-gram counts over a fixed number of buckets. A bucket's gain is its log
probability ratio of target to corpus, and a document's weight is the mean gain of its n-grams. Adding Gumbel noise and
taking the top scores samples without replacement, in proportion to the exponential of the weights. All values are
fixed-point integers (thousandths), so the sample does not depend on summation order.

The gains are a small array shipped to every task. Texts are scanned twice and never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    desc,
    floor,
    lit,
    log,
    sha2,
    struct,
    substring,
    when,
)

from shelfrank.llm.phrase_checksums import phrase_checksums
from shelfrank.llm.rows import Columns, with_computed_columns, text_batch_slices
from shelfrank.llm.selection import key_to_literal, select_kth_key
from shelfrank.llm.words import PUNCTUATION_LOWERCASE_TABLE, TokenizedTexts
from shelfrank.operators.ordering import with_row_numbers
from shelfrank.sources.scratch import materialize

UNITS_PER_NAT = 1000

# Capped because all bucket counts are collected to the driver and their gains are shipped to every task.
MAX_BUCKETS = 2**22


class NgramHasher(NamedTuple):
    """Hashes every n-gram of 1 to ``max_words`` words to a bucket, using its CRC-32 modulo ``n_buckets``.

    Words are split on non-alphanumeric ASCII characters, and A-Z is lowercased.
    """

    max_words: int = 2
    n_buckets: int = 10_000

    def of(self, words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the text index and bucket of every n-gram."""
        for start_indices, checksums in phrase_checksums(words, self.max_words):
            yield words.owner[start_indices], checksums % self.n_buckets


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log probability ratios (``gains``), in thousandths of a nat."""

    buckets: NgramHasher
    gains: np.ndarray

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        target: DataFrame,
        buckets: NgramHasher = NgramHasher(),
        text: str = "text",
    ) -> "ImportanceModel":
        """Fit on the feature counts of all rows in both DataFrames, with add-one smoothing. Either may be empty."""
        if buckets.max_words < 1 or not 1 <= buckets.n_buckets <= MAX_BUCKETS:
            raise ValueError(
                f"Features need at least one word and 1 to {MAX_BUCKETS} buckets"
            )
        corpus_counts, target_counts = (
            _count_features(df, text, buckets) + 1.0 for df in (corpus, target)
        )
        ratios = (
            target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
        )
        return cls(
            buckets,
            np.array([math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios]),
        )

    def weigh(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace the columns ``n_words``, ``n_features`` and ``weight`` (the mean gain, rounded down).

        Null or empty text has no features and weight 0. Each text is processed in a single task, regardless of length.
        """
        compute_weights = partial(_compute_importance_weights, self.buckets, self.gains)
        return with_computed_columns(
            docs,
            compute_weights,
            "n_words bigint, n_features bigint, weight bigint",
            text,
        )


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Sample ``percent`` percent (rounded down) of the documents that have at least ``min_words`` words.

    Returns the id, ``n_features``, ``weight``, ``score`` and ``rank`` of every row. ``rank`` starts at 1, is ordered by
    descending score and then ascending id, and is null for unsampled rows. The noise in a score depends only on
    ``seed`` and the id. Rows with a null id have a null score and are never sampled. Duplicate rows are ranked
    consecutively, empty input returns no rows, and other columns are ignored.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must lie between 0 and 100, not {percent}")
    weighted = model.weigh(docs.select(id_column, text).toDF("id", "text"))
    score = col("weight") + _gumbel_noise(col("id"), seed)
    is_eligible = (col("n_words") >= min_words) & col("id").isNotNull()
    scored = materialize(
        weighted.withColumns({"score": score, "entered": is_eligible}).drop(
            "text", "n_words"
        )
    )

    sort_keys = [
        (-col("score")).alias("major"),
        col("id").cast("bigint").alias("minor"),
    ]
    candidates = scored.filter("entered").select(*sort_keys)
    sample_size = int(percent * candidates.count() // 100)
    ranked = scored.withColumn("rank", lit(None).cast("bigint"))
    if sample_size:
        is_sampled = col("entered") & (
            struct(*sort_keys)
            <= key_to_literal(select_kth_key(candidates, sample_size))
        )
        sampled = with_row_numbers(
            scored.filter(is_sampled), [desc("score"), "id", "n_features"], "rank"
        )
        # Duplicates of the cutoff row share its sort key and may exceed the sample size.
        sampled = sampled.withColumn(
            "rank", when(col("rank") <= sample_size, col("rank"))
        )
        ranked = sampled.unionByName(ranked.filter(~is_sampled))
    return ranked.select(
        col("id").alias(id_column), "n_features", "weight", "score", "rank"
    )


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    hash_prefix = substring(
        sha2(concat(lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8
    )
    uniform = (conv(hash_prefix, 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-UNITS_PER_NAT * log(-log(uniform)))


def _count_features(df: DataFrame, text: str, buckets: NgramHasher) -> np.ndarray:
    partial_counts = df.select(col(text).cast("string")).mapInArrow(
        partial(_count_buckets, buckets), "bucket bigint, n bigint"
    )
    bucket_ids, counts = (
        column.to_numpy()
        for column in partial_counts.groupBy("bucket").sum("n").toArrow().columns
    )
    return np.bincount(bucket_ids, counts, buckets.n_buckets)


def _count_buckets(
    buckets: NgramHasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the features in one partition, emitting one row per non-empty bucket."""
    counts = np.zeros(buckets.n_buckets, np.int64)
    for texts in (
        batch[0][row_slice]
        for batch in batches
        for row_slice in text_batch_slices(batch[0])
    ):
        for _, bucket_ids in buckets.of(
            TokenizedTexts(texts, PUNCTUATION_LOWERCASE_TABLE)
        ):
            counts += np.bincount(bucket_ids, minlength=len(counts))
    yield pa.record_batch({"bucket": np.flatnonzero(counts), "n": counts[counts > 0]})


def _compute_importance_weights(
    buckets: NgramHasher, gains: np.ndarray, texts: pa.Array
) -> Columns:
    words = TokenizedTexts(texts, PUNCTUATION_LOWERCASE_TABLE)
    n_features, total_gains = np.zeros((2, len(texts)), np.int64)
    for text_indices, bucket_ids in buckets.of(words):
        n_features += np.bincount(text_indices, minlength=len(texts))
        total_gains += np.bincount(text_indices, gains[bucket_ids], len(texts)).astype(
            np.int64
        )
    return {
        "n_words": words.counts,
        "n_features": n_features,
        "weight": total_gains // np.maximum(n_features, 1),
    }
