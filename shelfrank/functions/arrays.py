"""NumPy helpers for tasks that process a single tile or shard of a matrix."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.functions.numeric import SCORE_SCALE

# Number of elements to gather per batch, sized to fit in the CPU cache.
CACHE_BLOCK_CELLS = 100_000


def flatten_list_array(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def lengths(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Return the length of each list in a list column."""
    return pc.list_value_length(column).to_numpy().astype(np.int64)


def starts(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes (an exclusive prefix sum)."""
    return np.cumsum(sizes) - sizes


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into a list column with the given list sizes."""
    return pa.ListArray.from_arrays(
        np.append(starts(sizes), len(values)).astype(np.int32), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def ranges(offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``offsets[i] .. offsets[i] + sizes[i] - 1``."""
    return np.arange(sizes.sum()) + np.repeat(offsets - starts(sizes), sizes)


def batch_slices(n: int, batch_size: int) -> Iterator[slice]:
    """Split ``n`` indices into consecutive slices of up to ``batch_size``, which is clamped to at least 1."""
    batch_size = max(1, batch_size)
    return (
        slice(start, min(start + batch_size, n)) for start in range(0, n, batch_size)
    )


def weighted_batch_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split all indices into consecutive slices, each with a weight of about ``limit`` excluding its first element."""
    offsets = np.flatnonzero(np.diff(np.cumsum(weights) // limit, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*offsets, len(weights)]))


def lookup_sorted(
    sorted_ids: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each id in ``sorted_ids`` and a mask of the ids found. ``sorted_ids`` must not be empty."""
    indices = np.searchsorted(sorted_ids, ids).clip(max=len(sorted_ids) - 1)
    return indices, sorted_ids[indices] == ids


def quantize_scores(scores: np.ndarray) -> np.ndarray:
    """Quantize scores to whole numbers that sort in the same order as ``numeric.settled``."""
    return np.floor(scores * SCORE_SCALE + 0.5)


def top_k_per_group(
    groups: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of the top ``k`` scores in each group, breaking ties by lowest index."""
    order = np.lexsort((-quantize_scores(scores), groups))
    sizes = np.bincount(groups)
    rank = ranges(np.ones_like(sizes), sizes)
    return order[rank <= k], rank[rank <= k].astype(np.int32)


def top_k_candidates(
    scores: np.ndarray, k: int, slack: np.ndarray | float, above: np.ndarray | float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of a small set of top-k candidates with scores greater than ``above``.

    The set includes every such score that is within ``slack`` of its row's top ``k``.
    """
    n_rows, n_columns = scores.shape
    # The k-th largest maximum over a few column groups is a cheap lower bound on the top k scores.
    n_groups = min(n_columns, 8 * k)
    maxima = (
        scores[:, : n_columns - n_columns % n_groups]
        .reshape(n_rows, -1, n_groups)
        .max(axis=1)
    )
    threshold = (np.sort(maxima, axis=1)[:, max(0, n_groups - k)] - slack).astype(
        scores.dtype
    )
    # Ties must pass the threshold even when the slack is below the floating-point precision of the scores.
    threshold = np.maximum(np.nextafter(threshold, -np.inf), above)
    return np.divmod(np.flatnonzero(scores > threshold[:, None]), n_columns)


def rowwise_dot(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of ``left[left_rows[i]]`` and ``right[right_rows[i]]`` for each ``i``."""
    dots = np.empty(len(left_rows))
    for batch in batch_slices(len(dots), CACHE_BLOCK_CELLS // (2 * left.shape[1])):
        dots[batch] = np.vecdot(left[left_rows[batch]], right[right_rows[batch]])
    return dots


def batch_groups_by_size(groups: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-sized groups as group ids and a matrix of member indices with one row per group."""
    order = np.argsort(groups, kind="stable")
    sizes = np.bincount(groups)
    offsets = starts(sizes)
    for size in np.unique(sizes[sizes > 0]):
        group_ids = np.flatnonzero(sizes == size)
        yield group_ids, order[offsets[group_ids, None] + np.arange(size)]


def sparse_dense_matmul(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, dense: np.ndarray
):
    """Multiply a sparse matrix in coordinate (COO) format by a dense matrix."""
    product = np.zeros((rows.max() + 1, dense.shape[1]))
    for row_ids, entries in batch_groups_by_size(rows):
        for batch in batch_slices(
            len(row_ids), CACHE_BLOCK_CELLS // (entries.shape[1] * dense.shape[1])
        ):
            product[row_ids[batch]] = (
                values[entries[batch]][:, None, :] @ dense[columns[entries[batch]]]
            )[:, 0]
    return product


def seeded_normal_vectors(ids: np.ndarray, width: int, seed: int) -> np.ndarray:
    """Generate a standard normal vector for each id, deterministically across tasks.

    Each byte of the id indexes its own lookup table of uniform samples. The selected rows are summed modulo 1,
    which keeps them uniform, then converted to normal samples with the Box-Muller transform.
    """
    tables = np.random.default_rng(seed).random((8, 256, 2 * width))
    id_bytes = ids.astype("<i8").view(np.uint8).reshape(-1, 8)
    total = sum(table[byte] for table, byte in zip(tables, id_bytes.T))
    radius, angle = np.hsplit(total - np.floor(total), 2)
    return np.sqrt(-2 * np.log1p(-radius)) * np.cos(
        2 * np.pi * angle.astype(np.float32)
    )
