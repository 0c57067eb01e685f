"""Compact, lossless encoding for shuffling sparse vectors. Runs on the executors.

A TF-IDF weight is the product of a small count, a per-term *unit* and a per-vector *scale*. Stored as a double it takes
eight incompressible bytes. Instead, the count and a rounding correction are packed into the low byte of the term
index. ``vector`` holds only the scale, followed by any raw weights that cannot be encoded this way.
"""

import numpy as np
import pyarrow as pa

from shelfrank.functions.arrays import (
    to_list_array,
    flatten_list_array,
    lengths,
    starts,
)

# A count of 0 marks a weight that is stored raw. Corrections are in ULPs (units in the last place).
N_COUNTS, N_CORRECTIONS = 32, 8

# The maximum number of terms whose codes fit in a 32-bit index.
MAX_TERMS = 2**31 // (N_COUNTS * N_CORRECTIONS)


def encode(units: np.ndarray, vectors: pa.RecordBatch) -> pa.RecordBatch:
    """Encode the ``indices`` and ``vector`` columns in the compact format."""
    sizes = lengths(vectors["indices"])
    terms = flatten_list_array(vectors["indices"])
    weights = flatten_list_array(vectors["vector"])
    rows = np.repeat(np.arange(len(sizes)), sizes)
    scales = np.full(len(sizes), np.inf)
    with np.errstate(all="ignore"):
        ratios = weights / units[terms]
        np.minimum.at(scales, rows, ratios)
        counts = (
            np.nan_to_num(np.rint(ratios / scales[rows]))
            .clip(1, N_COUNTS - 1)
            .astype(np.int32)
        )
    corrections = weights.view(np.int64) - _compute_base_bits(
        counts, units[terms], scales[rows]
    )
    is_encodable = (corrections >= 0) & (corrections < N_CORRECTIONS)
    codes = (terms * N_COUNTS + counts * is_encodable) * N_CORRECTIONS + (
        corrections * is_encodable
    ).astype(np.int32)
    n_raw_weights = np.bincount(rows[~is_encodable], minlength=len(sizes))
    stored = np.insert(weights[~is_encodable], starts(n_raw_weights), scales)
    return _replace_columns(
        vectors,
        indices=to_list_array(codes, sizes),
        vector=to_list_array(stored, n_raw_weights + 1),
    )


def decode(units: np.ndarray, coded: pa.Table) -> pa.Table:
    """Invert ``encode``, bit for bit. Rows whose arrays are both empty are left unchanged."""
    if coded.num_rows == 0:
        return coded
    sizes = lengths(coded["indices"])
    n_stored = lengths(coded["vector"])
    stored = flatten_list_array(coded["vector"])
    term_count_codes, corrections = np.divmod(
        flatten_list_array(coded["indices"]), N_CORRECTIONS
    )
    terms, counts = np.divmod(term_count_codes, N_COUNTS)
    scales = stored[np.repeat(starts(n_stored), sizes)]
    weights = (_compute_base_bits(counts, units[terms], scales) + corrections).view(
        np.float64
    )
    weights[counts == 0] = np.delete(stored, starts(n_stored)[n_stored > 0])
    return _replace_columns(
        coded, indices=to_list_array(terms, sizes), vector=to_list_array(weights, sizes)
    )


def _compute_base_bits(
    counts: np.ndarray, units: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Return the bit patterns of the weights at correction 0, a few ULPs below ``counts * units * scales``."""
    return (counts * units * scales).view(np.int64) - N_CORRECTIONS // 2


def _replace_columns(
    table: pa.Table | pa.RecordBatch, **columns: pa.Array
) -> pa.Table | pa.RecordBatch:
    for name, column in columns.items():
        table = table.set_column(table.schema.names.index(name), name, column)
    return table
