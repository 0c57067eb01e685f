"""Tests for the compact, lossless encoding used to shuffle sparse vectors. All vectors are synthetic."""

import numpy as np
import pandas as pd
import pyarrow as pa

from shelfrank.functions.arrays import to_list_array
from shelfrank.operators import cells
from shelfrank.operators.nearest import TopKSearch
from shelfrank.operators.term_codes import decode, encode
from tests.brute_force import brute_force_top_n, to_rank_tuples
from tests.test_pruned_search import make_excluded_pairs_df, make_sparse_df
from tests.traffic import record_calls

_random = np.random.default_rng(0)
IDF = 1 + 5 * _random.random(30)
COUNTS = _random.integers(1, 4, (50, 30)) * (_random.random((50, 30)) < 0.4)
COUNTS[:, 0] = 1
PROFILES = COUNTS * IDF / np.linalg.norm(COUNTS * IDF, axis=1, keepdims=True)


def test_encoding_round_trips_arbitrary_weights_exactly():
    matrix = np.vstack(
        [
            PROFILES,
            np.zeros(30),
            np.arange(30) * 7 * IDF,
            np.random.default_rng(1).normal(size=(5, 30)),
        ]
    )
    (rows, terms), sizes = np.nonzero(matrix), np.count_nonzero(matrix, axis=1)
    columns = {
        "indices": to_list_array(terms.astype(np.int32), sizes),
        "vector": to_list_array(matrix[rows, terms], sizes),
    }
    encoded = encode(IDF, pa.record_batch(columns))
    assert [len(vector) for vector in encoded["vector"][:50]] == [1] * 50
    assert decode(IDF, pa.table(encoded)).equals(pa.table(columns))


def test_search_shuffles_fewer_doubles_and_remains_exact(spark, monkeypatch):
    by_tile_calls = record_calls(monkeypatch, cells, "by_tile")
    vectors_df = make_sparse_df(spark, PROFILES)
    excluded = np.eye(50, dtype=bool)
    result_df = TopKSearch(30, 5, positive_only=True).run(
        vectors_df, vectors_df, make_excluded_pairs_df(spark, excluded), units=IDF
    )
    assert to_rank_tuples(result_df) == brute_force_top_n(
        pd.DataFrame(PROFILES @ PROFILES.T).mask(excluded), 5
    )
    n_doubles, n_entries = (
        by_tile_calls[-1][0]
        .selectExpr("sum(size(vector))", "sum(size(indices))")
        .first()
    )
    assert n_doubles < n_entries / 2
