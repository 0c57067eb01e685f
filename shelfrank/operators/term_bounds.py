"""Prefix filtering for sparse vectors (Bayardo, Ma and Srikant, 2007; Anastasiu and Karypis, 2014).

Terms are ordered by ascending document frequency, and a vector's *suffix* at a term is its entries from that term on.
If two vectors share no rarer term, their score equals that of their suffixes. It has two upper bounds: the product of
the suffix norms, and the dot product of the query's suffix with each term's maximum weight over all items.

A query with a *threshold* (the ``bar`` column), a lower bound on its k-th best score, therefore only needs the terms
at which both bounds reach it. Frequent terms, which would match nearly every pair, come last and are pruned. Long
posting lists are split into bands by suffix norm, and a query probes only the bands whose norm is large enough.

Only suffixes are shuffled. A pair gets its full score at its rarest shared term, and at most that at any other.

Thresholds come from a cheap first pass that compares vectors sharing their highest-weighted terms.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, inline, size

from shelfrank.functions.arrays import (
    to_list_array,
    flatten_list_array,
    lengths,
    ranges,
    starts,
)
from shelfrank.functions.vectors import norm
from shelfrank.operators.cells import (
    MAX_CELLS,
    RoutedRows,
    CellAssignments,
    assign_cells,
)
from shelfrank.operators.partitioning import n_pieces
from shelfrank.operators.term_codes import MAX_TERMS, decode, encode

# A posting list gets one band per BAND_ITEMS items, up to MAX_BANDS.
BAND_ITEMS, MAX_BANDS = 40, 16

# The first pass assigns a vector to a cell for each of its top HEAVY_TERMS terms, with about LIKELY_ITEMS items per cell.
HEAVY_TERMS, LIKELY_ITEMS = 3, 30

# Slack added to a bound to absorb rounding error, as a fraction of the maximum possible score.
ROUNDING_TOLERANCE = 1e-5

_ROWS_PER_BATCH = 2_000


class TermStatistics(NamedTuple):
    """Per-term frequency rank (``place``, rarest first), maximum weight and band count, plus the maximum item norm."""

    place: np.ndarray
    greatest_weight: np.ndarray
    n_bands: np.ndarray
    greatest_length: float


class TermBoundsIndex:
    """Inverted index over sparse items, for searches that exclude items sharing no term with the query.

    If per-term ``units`` are given, vectors are shuffled in the compact encoding from ``term_codes``.
    """

    def __init__(self, items: DataFrame, n_dims: int, units: np.ndarray | None = None):
        entries = items.select(
            norm("vector").alias("length"),
            size("vector").alias("size"),
            "indices",
            "vector",
        )
        per_term = entries.select(
            "length", "size", inline(arrays_zip("indices", "vector"))
        ).groupBy("indices")
        agg_exprs = (
            count("*"),
            F.max(F.abs("vector")),
            F.max("length"),
            F.sum(1 / col("size")),
        )
        term_ids, *columns = (
            column.to_numpy() for column in per_term.agg(*agg_exprs).toArrow().columns
        )
        doc_freqs, max_weights, max_norms, n_items = (
            np.bincount(term_ids, column, n_dims) for column in columns
        )
        term_ranks = np.argsort(np.argsort(doc_freqs, kind="stable"))
        cells_per_term = max(1, MAX_CELLS // max(n_dims, 1))
        n_bands = (
            np.ceil(doc_freqs / BAND_ITEMS)
            .clip(max=min(MAX_BANDS, cells_per_term))
            .astype(np.int64)
        )
        self._items = items
        self._units = units if n_dims <= MAX_TERMS else None
        self._terms = TermStatistics(
            term_ranks, max_weights, n_bands, max_norms.max(initial=0) or 1.0
        )
        self._n_likely_cells = min(
            n_pieces(HEAVY_TERMS * n_items.sum(), LIKELY_ITEMS), MAX_CELLS
        )

    def likely(self, queries: DataFrame) -> CellAssignments:
        """Assign cells for an approximate search, which has roughly linear cost but may miss the best matches."""
        assign_fn = partial(
            _assign_heavy_term_cells, self._n_likely_cells, len(self._terms.place)
        )
        return CellAssignments(
            *(self._routed(df, assign_fn) for df in (queries, self._items))
        )

    def possible(self, queries: DataFrame) -> CellAssignments:
        """Assign cells that pair each query with all items that reach its ``bar``, or share a term if it is null."""
        trim = partial(_trim_to_suffixes, self._terms)
        return CellAssignments(
            self._routed(queries, partial(_find_candidate_bands, self._terms))._replace(
                trim=trim
            ),
            self._routed(
                self._items, partial(_assign_item_bands, self._terms)
            )._replace(trim=trim),
        )

    def _routed(self, df: DataFrame, assign_fn: Callable) -> RoutedRows:
        routed = assign_cells(df, assign_fn, _ROWS_PER_BATCH)
        if self._units is None:
            return routed
        return routed._replace(
            encode=partial(encode, self._units), decode=partial(decode, self._units)
        )


class _Entries(NamedTuple):
    """Flattened entries of a batch of sparse vectors, sorted by row and then rarest term first."""

    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, vectors: pa.RecordBatch, term_ranks: np.ndarray) -> "_Entries":
        rows = np.repeat(np.arange(len(vectors)), lengths(vectors["vector"]))
        terms = flatten_list_array(vectors["indices"])
        order = np.lexsort((term_ranks[terms], rows))
        return cls(
            rows, terms[order], np.abs(flatten_list_array(vectors["vector"]))[order]
        )

    def tail_sums(self, values: np.ndarray) -> np.ndarray:
        """Return inclusive suffix sums per vector. Values are normalised first so small vectors keep their precision."""
        totals = np.bincount(self.rows, values)[self.rows]
        reverse_cumsum = np.append(
            np.cumsum((values / np.where(totals > 0, totals, 1))[::-1])[::-1], 0
        )
        return (
            reverse_cumsum[:-1]
            - reverse_cumsum[np.searchsorted(self.rows, self.rows, side="right")]
        ) * totals


def _assign_heavy_term_cells(
    n_cells: int, n_dims: int, vectors: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each vector to a cell for each of its highest-weighted terms.

    With few cells, terms share them. With several cells per term, the vector's highest-weighted other term selects one.
    """
    sizes = lengths(vectors["vector"])
    rows = np.repeat(np.arange(len(sizes)), sizes)
    terms = flatten_list_array(vectors["indices"])[
        np.lexsort((-flatten_list_array(vectors["vector"]), rows))
    ].astype(np.int64)
    top_idx = ranges(starts(sizes), np.minimum(sizes, HEAVY_TERMS))
    first_idx = starts(sizes)[rows[top_idx]]
    secondary_idx = first_idx + ((top_idx == first_idx) & (sizes[rows[top_idx]] > 1))
    cells_per_term = max(1, n_cells // n_dims)
    cells = (
        terms[top_idx] * cells_per_term + terms[secondary_idx] % cells_per_term
    ) % n_cells
    return np.divmod(np.unique(rows[top_idx] * n_cells + cells), n_cells)


def _assign_item_bands(
    statistics: TermStatistics, items: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    entries = _Entries.of(items, statistics.place)
    return entries.rows, _get_band_cell(
        statistics, entries.terms, np.sqrt(entries.tail_sums(entries.weights**2))
    )


def _find_candidate_bands(
    statistics: TermStatistics, queries: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    entries = _Entries.of(queries, statistics.place)
    suffix_norms = np.sqrt(entries.tail_sums(entries.weights**2))
    slack = (
        ROUNDING_TOLERANCE
        * statistics.greatest_length
        * np.sqrt(np.bincount(entries.rows, entries.weights**2))
    )
    thresholds = (
        queries["bar"].fill_null(0.0).to_numpy()[entries.rows] - slack[entries.rows]
    )
    weight_bounds = entries.tail_sums(
        entries.weights * statistics.greatest_weight[entries.terms]
    )
    upper_bounds = np.minimum(weight_bounds, suffix_norms * statistics.greatest_length)
    in_prefix = (
        (upper_bounds >= thresholds)
        & (upper_bounds > 0)
        & (statistics.n_bands[entries.terms] > 0)
    )

    terms = entries.terms[in_prefix]
    first_cells = _get_band_cell(
        statistics, terms, thresholds[in_prefix] / suffix_norms[in_prefix]
    )
    counts = np.cumsum(statistics.n_bands)[terms] - first_cells
    return np.repeat(entries.rows[in_prefix], counts), ranges(first_cells, counts)


def _trim_to_suffixes(
    statistics: TermStatistics, copies: pa.RecordBatch
) -> pa.RecordBatch:
    """Trim each copy of a vector to the suffix that starts at the rarest term among its assigned cells."""
    cell_terms = np.searchsorted(
        np.cumsum(statistics.n_bands), flatten_list_array(copies["cells"]), side="right"
    )
    min_ranks = np.minimum.reduceat(
        statistics.place[cell_terms], starts(lengths(copies["cells"]))
    )
    rows = np.repeat(np.arange(len(copies)), lengths(copies["indices"]))
    in_suffix = (
        statistics.place[flatten_list_array(copies["indices"])] >= min_ranks[rows]
    )
    sizes = np.bincount(rows[in_suffix], minlength=len(copies))
    for name in ("indices", "vector"):
        copies = copies.set_column(
            copies.schema.names.index(name),
            name,
            to_list_array(flatten_list_array(copies[name])[in_suffix], sizes),
        )
    return copies


def _get_band_cell(
    statistics: TermStatistics, terms: np.ndarray, suffix_norms: np.ndarray
) -> np.ndarray:
    """Return the cell for each suffix norm within its term's posting list. Larger norms map to later cells."""
    n_bands = statistics.n_bands[terms]
    band_offsets = np.clip(
        suffix_norms / statistics.greatest_length * n_bands, 0, n_bands - 1
    ).astype(np.int64)
    return starts(statistics.n_bands)[terms] + band_offsets
