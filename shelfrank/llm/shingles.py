"""Executor-side helpers for word shingle sets, MinHash signatures and exact intersection sizes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfrank.functions.arrays import ranges, batch_slices
from shelfrank.llm.words import (
    WHITESPACE_LOWERCASE_TABLE,
    TokenizedTexts,
    to_binary_array,
    hash_spans,
    get_bytes_and_offsets,
    run_starts,
    mix64,
)

# Shingles that occur in at least this many sets are counted by matrix multiplication; rarer ones are counted pairwise.
COMMON_SHINGLE_THRESHOLD = 24


class ShingleSets(NamedTuple):
    """Concatenated sets of 64-bit shingle hashes, with their offsets in ``bounds``. Each set is sorted ascending."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, size: int) -> "ShingleSets":
        """Build each text's set of ``size``-word shingles. A shorter text has one shingle, or none if it has no words."""
        words = TokenizedTexts(texts, WHITESPACE_LOWERCASE_TABLE)
        if not len(words):
            return cls(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
        rolling_hashes = words.rolling_hashes(size)
        short_rows = np.flatnonzero((words.counts > 0) & (words.counts < size))
        start = words.offsets[words.bounds[short_rows]]
        end = words.offsets[words.bounds[short_rows + 1]]
        if len(short_rows):
            rolling_hashes[words.bounds[short_rows]] = mix64(
                hash_spans(words.data, start, end - start)
            )
        counts = np.maximum(words.counts - size + 1, words.counts > 0)
        hashes = rolling_hashes[ranges(words.bounds[:-1], counts)]
        bounds = np.append(0, np.cumsum(counts))
        for text_hashes in np.split(hashes, bounds[1:-1]):
            text_hashes.sort()
        is_first_occurrence = hashes != np.roll(hashes, 1)
        is_first_occurrence[bounds[:-1][counts > 0]] = True
        return cls(
            hashes[is_first_occurrence],
            np.append(0, np.cumsum(is_first_occurrence))[bounds],
        )

    @classmethod
    def of_column(cls, packed: pa.Array) -> "ShingleSets":
        """Deserialize the sets from a binary array produced by ``as_column``."""
        data, bounds = get_bytes_and_offsets(packed)
        return cls(data.view(np.uint64), bounds // 8)

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def as_column(self) -> pa.Array:
        """Serialize each set to a binary value."""
        return to_binary_array(self.hashes, self.bounds)

    def digests(self) -> pa.Array:
        """Return a 128-bit digest of each set. Equal sets have equal digests."""
        prefix_sums = [
            np.append(np.uint64(0), np.cumsum(terms))
            for terms in (self.hashes, mix64(self.hashes))
        ]
        digest_halves = np.column_stack(
            [np.diff(prefix_sum[self.bounds]) for prefix_sum in prefix_sums]
        )
        return to_binary_array(digest_halves, 2 * np.arange(len(self.bounds)))

    def signatures(self, n_hashes: int) -> np.ndarray:
        """Return each set's MinHash signature under ``n_hashes`` fixed permutations, or zeros for an empty set."""
        signatures = np.zeros((n_hashes, len(self.sizes)), np.uint32)
        is_nonempty = self.sizes > 0
        multipliers = (
            mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        hashes32 = self.hashes.astype(np.uint32)
        set_starts = self.bounds[:-1][is_nonempty]
        for row, multiplier in zip(signatures, multipliers):
            row[is_nonempty] = np.minimum.reduceat(hashes32 * multiplier, set_starts)
        return np.ascontiguousarray(signatures.T)

    def paired_overlaps(self, others: "ShingleSets") -> np.ndarray:
        """Return the size of each set's intersection with the set at the same index in ``others``."""
        pairs = zip(
            np.split(self.hashes, self.bounds[1:-1]),
            np.split(others.hashes, others.bounds[1:-1]),
        )
        return np.array(
            [
                len(np.intersect1d(left, right, assume_unique=True))
                for left, right in pairs
            ],
            np.int64,
        )

    def mutual_overlaps(self) -> np.ndarray:
        """Return a matrix with the intersection size of every pair of sets above its diagonal."""
        n_sets = len(self.sizes)
        order = np.argsort(self.hashes, kind="stable")
        hashes = self.hashes[order]
        set_ids = np.repeat(np.arange(n_sets), self.sizes)[order]
        shingle_starts = run_starts(hashes)
        frequencies = np.diff(shingle_starts, append=len(hashes))
        overlaps = np.zeros((n_sets, n_sets), np.int32)

        common = np.flatnonzero(frequencies >= COMMON_SHINGLE_THRESHOLD)
        for batch in batch_slices(len(common), 1024):
            counts = frequencies[common[batch]]
            incidence = np.zeros((n_sets, len(counts)), np.float32)
            incidence[
                set_ids[ranges(shingle_starts[common[batch]], counts)],
                np.repeat(np.arange(len(counts)), counts),
            ] = 1
            overlaps += (incidence @ incidence.T).astype(np.int32)

        is_rare = frequencies < COMMON_SHINGLE_THRESHOLD
        for offset in range(1, COMMON_SHINGLE_THRESHOLD - 1):
            has_pair = is_rare & (frequencies > offset)
            left_indices = ranges(
                shingle_starts[has_pair], frequencies[has_pair] - offset
            )
            np.add.at(
                overlaps.ravel(),
                set_ids[left_indices] * n_sets + set_ids[left_indices + offset],
                np.int32(1),
            )
        return overlaps


def meets_jaccard_threshold(
    overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray, min_percent: int
) -> np.ndarray:
    """Whether the intersection of two sets is at least ``min_percent`` of their union, in whole numbers."""
    return (100 + min_percent) * overlap.astype(np.int64) >= min_percent * (
        size + other_size
    )
