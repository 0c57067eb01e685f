"""Task-local dot products of queries with a block of items: approximate for all pairs, exact for selected ones."""

import numpy as np
import pyarrow as pa

from shelfrank.functions.arrays import (
    CACHE_BLOCK_CELLS,
    flatten_list_array,
    lengths,
    rowwise_dot,
    ranges,
    batch_slices,
    starts,
)

# For a dimension present in at least this fraction of items, dense multiplication is cheaper than scanning postings.
DENSITY_THRESHOLD = 0.06


def to_matrix(vectors: pa.Table | pa.RecordBatch, n_dims: int) -> np.ndarray:
    """Convert dense or sparse vectors to a dense matrix with one row per vector."""
    if "indices" not in vectors.schema.names:
        return flatten_list_array(vectors["vector"]).reshape(vectors.num_rows, n_dims)
    matrix = np.zeros((vectors.num_rows, n_dims))
    row_indices = np.repeat(np.arange(vectors.num_rows), lengths(vectors["vector"]))
    matrix[row_indices, flatten_list_array(vectors["indices"])] = flatten_list_array(
        vectors["vector"]
    )
    return matrix


class DenseProduct:
    """Scores queries against dense item vectors stored as one matrix."""

    def __init__(self, items: pa.Table, n_dims: int):
        self._matrix = to_matrix(items, n_dims)
        self._single = self._matrix.astype(np.float32)
        self.greatest_length = np.linalg.norm(self._matrix, axis=1).max()

    def rough(self, queries: np.ndarray) -> np.ndarray:
        """The scores of all queries and items in single precision."""
        return queries.astype(np.float32) @ self._single.T

    def exact(
        self, queries: np.ndarray, query_indices: np.ndarray, item_indices: np.ndarray
    ) -> np.ndarray:
        """The scores of the given pairs in double precision."""
        return rowwise_dot(queries, query_indices, self._matrix, item_indices)


class SparseProduct:
    """Scores sparse items with an inverted index, so a rare term's cost scales with the pairs that share it."""

    def __init__(self, items: pa.Table, n_dims: int):
        self._sizes = lengths(items["vector"])
        self._terms = flatten_list_array(items["indices"])
        self._values = flatten_list_array(items["vector"])
        self._starts, item_indices = starts(self._sizes), np.repeat(
            np.arange(len(items)), self._sizes
        )
        self.greatest_length = np.sqrt(
            np.bincount(item_indices, self._values**2).max(initial=0)
        )

        doc_freq = np.bincount(self._terms, minlength=n_dims)
        self._is_common = doc_freq >= DENSITY_THRESHOLD * len(items)
        common_mask = self._is_common[self._terms]
        self._common = np.zeros((self._is_common.sum(), len(items)), np.float32)
        self._common[
            starts(self._is_common)[self._terms[common_mask]], item_indices[common_mask]
        ] = self._values[common_mask]
        term_order = np.argsort(self._terms, kind="stable")
        self._holders, self._held = item_indices[term_order], self._values[
            term_order
        ].astype(np.float32)
        self._first_holder, self._n_holders = (
            starts(doc_freq),
            doc_freq * ~self._is_common,
        )

    def rough(self, queries: np.ndarray) -> np.ndarray:
        """The scores of all queries and items in single precision."""
        queries = queries.astype(np.float32)
        scores = queries[:, self._is_common] @ self._common
        query_indices, terms = np.divmod(
            np.flatnonzero((queries != 0) & (self._n_holders > 0)), queries.shape[1]
        )
        counts = self._n_holders[terms]
        postings = ranges(self._first_holder[terms], counts)
        flat_indices = (
            np.repeat(query_indices * scores.shape[1], counts) + self._holders[postings]
        )
        np.add.at(
            scores.reshape(-1),
            flat_indices,
            np.repeat(queries[query_indices, terms], counts) * self._held[postings],
        )
        return scores

    def exact(
        self, queries: np.ndarray, query_indices: np.ndarray, item_indices: np.ndarray
    ) -> np.ndarray:
        """The scores of the given pairs in double precision."""
        scores = np.empty(len(query_indices))
        for batch in batch_slices(
            len(query_indices), CACHE_BLOCK_CELLS // max(1, self._sizes.max())
        ):
            sizes = self._sizes[item_indices[batch]]
            pair_indices = np.repeat(np.arange(len(sizes)), sizes)
            entries = ranges(self._starts[item_indices[batch]], sizes)
            products = (
                queries[query_indices[batch][pair_indices], self._terms[entries]]
                * self._values[entries]
            )
            scores[batch] = np.bincount(pair_indices, products, len(sizes))
        return scores
