"""Split texts at boundaries no token can span, so each task can tokenize a distinct segment once and cache it."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.words import to_binary_array

# Per-task limit on the combined size of cached segments and results.
CACHE_BYTES = 24 * 2**20


class SegmentCache:
    """Applies ``compute``, which maps an array of texts to an array of results, to segments and caches the results.

    ``can_split`` takes the concatenated bytes of all texts and returns whether to split between each adjacent pair.
    """

    def __init__(
        self,
        can_split: Callable[[np.ndarray], np.ndarray],
        compute: Callable[[pa.Array], pa.Array],
    ):
        self._may_cut, self._compute = can_split, compute
        self._segments = pa.array([], pa.string())
        self._results = compute(self._segments)

    def apply(self, texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return the per-segment results in order and each text's offsets into them. Empty texts have no segments."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut(data)
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        encoded = to_binary_array(data, segment_offsets).dictionary_encode()
        results = self._look_up(encoded.dictionary.cast(pa.string()))
        return results.take(encoded.indices), np.searchsorted(
            segment_offsets, text_offsets
        )

    def _look_up(self, segments: pa.Array) -> pa.Array:
        # Build the hash table on the few incoming segments and probe with the many cached ones, so it fits in CPU cache.
        matches = pc.index_in(self._segments, segments)
        cache_indices = np.full(len(segments), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._segments) + np.arange(len(misses))
        self._segments = pa.concat_arrays([self._segments, misses])
        self._results = pa.concat_arrays([self._results, self._compute(misses)])
        results = self._results.take(cache_indices)
        if self._segments.nbytes + self._results.nbytes > CACHE_BYTES:
            # Evict all but the current batch's segments, which are a good proxy for the most frequent ones.
            self._segments, self._results = segments, results
        return results


def encode_byte_pairs(data: np.ndarray) -> np.ndarray:
    """Encode each pair of adjacent bytes as a uint16 index into a flattened 256 x 256 lookup table."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]
