"""Fuzzy join keys for 64-bit fingerprints, based on the binary Golay code.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096 codewords. A word's
*neighbours* are the codewords within distance 4 of it; there are either one or six. It follows that

* if two words differ in at most two bits, they share a neighbour: the codeword nearest to a word between them;
* if they differ in at most one bit, the nearest codeword of each is a neighbour of the other.

A fingerprint is split into three segments. Four differing bits either leave one segment equal and another
within two bits, or leave two segments within one bit and the third within two. Similar fingerprints therefore share a
*routing key*, built from one exact segment or from neighbours of two, and also a neighbour of a segment outside that
key. Rows are shuffled by routing key; the rest of the join key is computed inside the task.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 4

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, and the code's dimensions.
_GENERATOR = 0xC75
_WORD_BITS = 23
_CHECK_BITS = 11
_INDEX_BITS = 12

# Bit offset and width of each segment. Segments are zero-padded to the code's word length.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))

# Maximum routing keys per fingerprint: one per segment, plus eleven neighbour combinations per pair of segments.
MAX_ROUTES = 3 + 3 * 11


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words


def _build_error_table() -> np.ndarray:
    """Map each syndrome to its error patterns of at most four bits, sorted by Hamming weight and padded with -1."""
    error_positions = (
        bits for weight in range(5) for bits in combinations(range(_WORD_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
    table = np.full((2**_CHECK_BITS, 6), -1, np.int32)
    counts = np.zeros(2**_CHECK_BITS, int)
    for pattern, syndrome in zip(patterns, _compute_syndromes(patterns)):
        table[syndrome, counts[syndrome]] = pattern
        counts[syndrome] += 1
    return table


_ERROR_TABLE = _build_error_table()


def neighbours(words: np.ndarray) -> np.ndarray:
    """Return the codeword indices of each word's neighbours in six columns, nearest first and padded with -1."""
    errors = _ERROR_TABLE[_compute_syndromes(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> _CHECK_BITS)


def compute_routing_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices into ``fingerprints`` and their routing keys. A key's lowest three bits flag its segments."""
    segments = _segments(fingerprints)
    segment_neighbours = [neighbours(segment) for segment in segments]
    keys = [segment << 3 | 1 << i for i, segment in enumerate(segments)]
    for i, j in combinations(range(3), 2):
        # Each of two similar fingerprints contributes its nearest codeword for one of the two segments.
        for a, b in [
            (0, 0),
            *((0, k) for k in range(1, 6)),
            *((k, 0) for k in range(1, 6)),
        ]:
            keys.append(
                (
                    segment_neighbours[i][:, a] << _INDEX_BITS
                    | segment_neighbours[j][:, b]
                )
                << 3
                | 1 << i
                | 1 << j
            )
    return _filter_valid_keys(np.column_stack(keys))


def expand_routing_keys(
    fingerprints: np.ndarray, routing_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and full join keys: the routing key combined with each neighbour of each segment it omits."""
    results = []
    for i, segment in enumerate(_segments(fingerprints)):
        rows = np.flatnonzero(routing_keys >> i & 1 == 0)
        indices, keys = _filter_valid_keys(
            (routing_keys[rows, None] << 2 | i) << _INDEX_BITS
            | neighbours(segment[rows])
        )
        results.append((rows[indices], keys))
    return tuple(np.concatenate(parts) for parts in zip(*results))


def _segments(fingerprints: np.ndarray) -> list[np.ndarray]:
    return [fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS]


def _filter_valid_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and values of the valid keys. Keys built from a missing neighbour are negative."""
    rows, columns = np.nonzero(keys >= 0)
    return rows, keys[rows, columns]
