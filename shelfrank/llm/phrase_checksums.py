"""Compute the CRC-32 of every word n-gram in a batch of texts from the CRCs of its distinct words.

CRC is linear: ``crc(a + b)`` is ``crc(a)`` shifted by the length of ``b``, XORed with ``crc(b)``. The n-gram strings
are therefore never built, and each word costs only a few table lookups.
"""

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np

from shelfrank.llm.words import TokenizedTexts, to_utf8_bytes


def phrase_checksums(
    words: TokenizedTexts, max_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n up to ``max_words``, yield the start indices and checksums of all space-joined n-grams."""
    if not len(words):
        return
    vocab, word_ids = words.dictionary
    vocab = to_utf8_bytes(vocab)
    as_array = partial(np.fromiter, dtype=np.uint32, count=len(vocab))
    space_crc = zlib.crc32(b" ")
    space_prefixed_crcs = as_array(zlib.crc32(word, space_crc) for word in vocab)
    sizes, size_idx = np.unique(as_array(map(len, vocab)), return_inverse=True)
    shift_tables = np.stack(
        [_build_crc_shift_table(size + 1) for size in sizes.tolist()], axis=1
    )

    checksums = as_array(map(zlib.crc32, vocab))[word_ids]
    yield words.phrase_starts(1), checksums.copy()
    for n_words in range(2, max_words + 1):
        starts = words.phrase_starts(n_words)
        last_word_ids = word_ids[starts + n_words - 1]
        prefix_crcs = checksums[starts]
        ngram_crcs = space_prefixed_crcs[last_word_ids]
        table_offsets = 256 * size_idx[last_word_ids]
        for byte, table in enumerate(shift_tables):
            ngram_crcs ^= table.ravel()[table_offsets + (prefix_crcs >> 8 * byte & 255)]
        checksums[starts] = ngram_crcs
        yield starts, ngram_crcs


def _build_crc_shift_table(n_bytes: int) -> np.ndarray:
    """Build a 4x256 lookup table of each CRC byte value's contribution to the CRC after ``n_bytes`` more bytes."""
    zeros = bytes(n_bytes)
    bit_terms = np.array(
        [zlib.crc32(zeros, 1 << bit) ^ zlib.crc32(zeros) for bit in range(32)],
        np.uint32,
    ).reshape(4, 8)
    table = np.zeros((4, 1), np.uint32)
    for bit in range(8):
        table = np.hstack([table, table ^ bit_terms[:, [bit]]])
    return table
