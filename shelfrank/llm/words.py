"""Tokenize a batch of texts into flat word arrays, and hash words and n-grams."""

import string
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.functions.arrays import to_list_array, ranges, starts

SPACE = 0x20

# Spans of consecutive words, with zero-based word positions relative to their text.
SPANS_TYPE = "array<struct<start: bigint, length: bigint>>"

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def build_translation_table(separators: bytes, fold_case: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes(SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if fold_case else table


WHITESPACE_TABLE = build_translation_table(string.whitespace.encode(), fold_case=False)
WHITESPACE_LOWERCASE_TABLE = build_translation_table(
    string.whitespace.encode(), fold_case=True
)
PUNCTUATION_LOWERCASE_TABLE = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), fold_case=True
)


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of an array that has no nulls."""
    _, offsets_buffer, data_buffer = texts.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose rows hold the raw bytes of ``values`` between consecutive offsets."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values.tobytes())],
    )


def run_starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows with identical keys."""
    is_start = np.ones(len(sorted_keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in sorted_keys])
    return np.flatnonzero(is_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(data: bytes, start_offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, eight bytes at a time."""
    uint64_windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    n_lanes = sizes // 8 + 1
    lane_indices = ranges(np.zeros_like(start_offsets), n_lanes)
    values = uint64_windows[np.repeat(start_offsets, n_lanes) + 8 * lane_indices]
    values[np.cumsum(n_lanes) - 1] &= ((1 << 8 * (sizes & 7)) - 1).view(np.uint64)
    sums = np.add.reduceat(
        mix64(values + (lane_indices + 1).view(np.uint64) * _GOLDEN_RATIO),
        starts(n_lanes),
    )
    return sums + sizes.view(np.uint64)


class TokenizedTexts:
    """The words of a batch of texts, indexed from 0 across the batch. ``data`` stores each word followed by a space."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, translation_table: bytes):
        self.texts = to_utf8_bytes(texts)
        raw = np.frombuffer(
            b" ".join([*self.texts, b""]).translate(translation_table), np.uint8
        )
        in_word = raw != SPACE
        follows_word = np.roll(in_word, 1) & ~in_word
        self._raw_ends = np.flatnonzero(follows_word)
        self._raw_bounds = np.cumsum([0, *(len(text) + 1 for text in self.texts)])
        packed = raw[in_word | follows_word]
        self.data = packed.tobytes()
        self.offsets = np.append(0, np.flatnonzero(packed == SPACE) + 1)
        self.bounds = np.searchsorted(self._raw_ends, self._raw_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def dictionary(self) -> tuple[pa.Array, np.ndarray]:
        """The dictionary encoding of the words: the distinct values and each word's index into them."""
        encoded = to_binary_array(
            np.frombuffer(self.data, np.uint8), self.offsets
        ).dictionary_encode()
        return (
            pc.ascii_rtrim(encoded.dictionary.cast(pa.string()), " "),
            encoded.indices.to_numpy(),
        )

    def echoes(self) -> np.ndarray:
        """Return the indices of words that repeat the previous word in the same text."""
        word_ids = self.dictionary[1]
        bigram_starts = self.phrase_starts(2)
        return bigram_starts[word_ids[bigram_starts] == word_ids[bigram_starts + 1]] + 1

    def phrase_starts(self, size: int) -> np.ndarray:
        """Return the start index of every ``size``-word n-gram that lies within a single text."""
        return ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def phrases(
        self, start_indices: np.ndarray, size: np.ndarray | int
    ) -> Iterator[bytes]:
        """Iterate over the ``size``-word n-grams at ``start_indices``, with words joined by single spaces."""
        data = self.data
        byte_starts = self.offsets[start_indices]
        byte_ends = self.offsets[start_indices + size] - 1
        return (
            data[i:j] for i, j in zip(memoryview(byte_starts), memoryview(byte_ends))
        )

    def rolling_hashes(self, size: int) -> np.ndarray:
        """Hash the ``size``-word n-gram starting at each word. Hashes are valid only at ``phrase_starts``."""
        hashes = self._hashes.copy()
        for shift in range(1, size):
            hashes *= _GOLDEN_RATIO
            hashes[:-shift] += self._hashes[shift:]
        return mix64(hashes)

    def byte_positions(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the byte offset of each given word in its original text."""
        sizes = self.offsets[word_indices + 1] - self.offsets[word_indices] - 1
        return (
            self._raw_ends[word_indices]
            - sizes
            - self._raw_bounds[self.owner[word_indices]]
        )

    def merge(
        self, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent word ranges within each text, and return them sorted by start."""
        order = np.argsort(start)
        start = start[order]
        max_stop = np.maximum.accumulate(stop[order])
        is_new_span = np.ones(len(start), bool)
        is_new_span[1:] = (start[1:] > max_stop[:-1]) | (
            self.owner[start[1:]] != self.owner[start[:-1]]
        )
        return start[is_new_span], max_stop[np.roll(is_new_span, -1)]

    def spans(self, start: np.ndarray, stop: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Convert merged ranges to a ``SPANS_TYPE`` column, and count the words they cover in each text."""
        text_indices = self.owner[start]
        n_texts = len(self.counts)
        spans = pa.StructArray.from_arrays(
            [start - self.bounds[text_indices], stop - start], ["start", "length"]
        )
        covered_counts = np.bincount(text_indices, stop - start, n_texts).astype(
            np.int64
        )
        return (
            to_list_array(spans, np.bincount(text_indices, minlength=n_texts)),
            covered_counts,
        )

    @cached_property
    def _hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.offsets[:-1], np.diff(self.offsets) - 1)
